import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tarnwell.llm.quality import QualityRules, assess_quality, longest_repeat_lengths
from tarnwell.llm.suffixes import build_lcp_array, build_suffix_array
from tarnwell.llm.words import TokenizedTexts
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_ids,
    generate_words,
    split_words,
)


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def count_repeated_ngram_words(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_and_lcp_arrays_match_naive_sort(values):
    values = [*values, 0]
    expected = sorted(range(len(values)), key=lambda i: values[i:])
    suffix_array = build_suffix_array(np.array(values))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        common_prefix_length(values[a:], values[b:])
        for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(np.array(values), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]


@given(st.lists(st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=5))
def test_repeats_are_maximal_and_do_not_cross_documents(texts):
    expected = [
        max(
            (
                common_prefix_length(text[i:], text[j:])
                for j in range(len(text))
                if j != i
            ),
            default=0,
        )
        for text in texts
        for i in range(len(text))
    ]
    assert (
        longest_repeat_lengths(
            TokenizedTexts([" ".join(text).encode() for text in texts])
        ).tolist()
        == expected
    )


def test_quality_metrics_match_brute_force(frame):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n \n \na #b\na #b\r\n<*>|&%$",
        *(" ".join(generate_words(rng, 300, n)) for n in (3, 9, 900)),
    ]
    rows = assign_ids(texts)
    result = collect_by_id(assess_quality(frame(rows, DOCUMENTS_SCHEMA)))
    for doc_id, text in rows:
        words, actual = split_words(text), result[doc_id]
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        assert (actual.text, actual.n_words, actual.word_chars) == (
            text,
            len(words),
            sum(map(len, words)),
        )
        assert actual.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
        assert actual.n_dup_lines == len(lines) - len(set(lines))
        assert (actual.n_repeat_words, actual.n_covered_words) == (
            count_repeated_ngram_words(words, 3),
            count_repeated_ngram_words(words, 8),
        )


def test_quality_thresholds_at_boundary_values(frame):
    def build_text(length, repeat_length):
        repeated_words = [f"r{i}" for i in range(repeat_length)]
        return " ".join(
            [
                *repeated_words,
                *(f"u{i}" for i in range(length - 2 * repeat_length)),
                *repeated_words,
            ]
        )

    cases = {
        (49, 0): (True, False),
        (50, 0): (False, True),
        (100, 15): (False, True),
        (100, 16): (False, False),
        (100, 25): (False, False),
        (100, 26): (True, False),
        (5000, 200): (False, True),
        (5000, 201): (False, False),
    }
    documents_df = frame(
        enumerate(build_text(*case) for case in cases), DOCUMENTS_SCHEMA
    )
    actual = (
        assess_quality(documents_df)
        .orderBy("doc_id")
        .select("base_failed", "kept")
        .collect()
    )
    assert actual == list(cases.values())
    assert (
        assess_quality(documents_df, QualityRules(min_words=1))
        .filter("doc_id = 0")
        .first()
        .kept
    )


def test_handles_long_text_of_one_repeated_word_without_shuffle(frame):
    result_df = assess_quality(frame([(1, "ha " * 500_000)], DOCUMENTS_SCHEMA))
    assert result_df.select("n_repeat_words", "longest_repeat").collect() == [
        (500_000, 499_999)
    ]
    assert "Exchange" not in get_physical_plan(result_df)
