import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnwell.llm.decontamination import _BenchmarkNgrams, decontaminate
from tarnwell.llm.fm_index import FMIndex
from tarnwell.llm.words import TokenizedTexts
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    assign_ids,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(text, items, ngram_size):
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_terms(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return words, hit_positions, sorted(matched_ids)


@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(-1, 9).filter(bool), min_size=1, max_size=3),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FMIndex(np.array(text, np.int64), sample_rate=5)
    (start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 900], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force(frame, block_bytes):
    rng = random.Random(2)
    questions = [generate_words(rng, length) for length in (30, 25, 12, 10, 4)]
    items = [
        (9 + i, " ".join(words))
        for i, words in enumerate([*questions, questions[0][5:20]])
    ]
    items += [(20, None), (21, "?!"), (None, "Two-Words"), (22, "ÉCOLE"), items[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(questions[3][:6]),
        " ".join(questions[3][6:]),
        " ".join(questions[4] * 3000),
    ]
    for _ in range(40):
        excerpts = [
            question[rng.randrange(3) :][: rng.randint(8, 30)]
            for question in rng.sample(questions, 2)
        ]
        parts = [
            *generate_words(rng, rng.randrange(9)),
            *excerpts[0],
            *generate_words(rng, rng.randrange(2)),
            *excerpts[1],
            "end",
        ]
        texts.append(rng.choice([" ", ", ", "_\n"]).join(parts).title())
    rows = assign_ids(texts)
    result = collect_by_id(
        decontaminate(
            frame(rows, DOCUMENTS_SCHEMA), frame(items, ITEMS_SCHEMA), 10, block_bytes
        )
    )
    for doc_id, text in rows:
        (words, hit_positions, matched_ids), actual = (
            brute_force(text, items, 10),
            result[doc_id],
        )
        assert (actual.n_words, actual.n_hit, actual.item_ids, actual.contaminated) == (
            len(words),
            len(hit_positions),
            matched_ids,
            bool(hit_positions),
        )
        assert [i for start, end in actual.spans for i in range(start, end)] == sorted(
            hit_positions
        )
        assert extract_terms(actual.text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or actual.text == text


def test_empty_benchmark_leaves_text_unchanged_without_shuffle(frame):
    result_df = decontaminate(
        frame(assign_ids(EDGE_CASE_TEXTS), DOCUMENTS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert [(row.text, row.n_hit) for row in result_df.collect()] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_indexes_only_spans_that_can_contain_a_benchmark_ngram():
    ngrams = _BenchmarkNgrams.of([("1", b"a b c d")], window=3)
    _, positions = ngrams.stretches_of(
        TokenizedTexts([b"a b x c b a y d", b"a b", b"b c d"])
    )
    assert positions.tolist() == [3, 4, 5, 6, 12, 13, 14, 15]
