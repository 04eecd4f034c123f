import random
from collections import Counter

import pytest

from tarnwell.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_ids,
    generate_words,
    split_words,
)


def brute_force(rows, ngram_size):
    """Return the expected (doc_id, word count, removed word count, remaining words) for each row."""
    tokenized_docs = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_per_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return expected


def assert_matches_brute_force(frame, rows, ngram_size, **options):
    result = remove_repeated_passages(
        frame(rows, DOCUMENTS_SCHEMA), ngram_size, **options
    ).collect()
    assert_rows(
        [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in result],
        brute_force(rows, ngram_size),
    )
    assert all(row.n_removed or (row.doc_id, row.text) in rows for row in result)
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in result
    )


@pytest.mark.parametrize("width", [1, 6, 35])
def test_removed_words_match_brute_force(frame, width):
    rng = random.Random(width)
    source_doc = generate_words(rng, 400)
    long_doc = generate_words(rng, 9000)
    texts = [
        long_doc,
        long_doc[1500:7000],
        ["ha"] * 5000,
        generate_words(rng, 900, vocabulary=3),
    ]
    for period in (1, 2, 3, 17, 18, 19):
        texts += [
            ([f"p{period}-{length_delta}-{i}" for i in range(period)] * 99)[
                : width + period + length_delta
            ]
            for length_delta in (-1, 0)
        ]
    for _ in range(30):
        excerpt = source_doc[rng.randrange(400) :][: rng.randint(width - 1, width + 9)]
        texts.append(
            generate_words(rng, rng.randrange(40))
            + excerpt
            + generate_words(rng, rng.randrange(3))
        )
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        ],
        seed=5,
    )
    duplicate_text = " ".join(generate_words(rng, 50))
    assert_matches_brute_force(
        frame,
        [
            *rows,
            (7, duplicate_text),
            (7, duplicate_text),
            (None, " ".join(long_doc[:60])),
            (None, "x"),
        ],
        width,
    )


def test_frequent_passage_with_small_shards_matches_brute_force(frame, either_route):
    rng = random.Random(10)
    passage = generate_words(rng, 70)
    texts = [
        " ".join(
            generate_words(rng, 15) + apply_random_edits(rng, passage, rng.randrange(4))
        )
        for _ in range(300)
    ]
    assert_matches_brute_force(
        frame, assign_ids(texts + texts[:1] * 60), 20, shard_words=300
    )


def test_preserves_whitespace_around_remaining_words(frame):
    rows = [(1, " keep\n\nthis a b c and\tthat\n"), (2, "a\nb  c")]
    result_df = remove_repeated_passages(frame(rows, DOCUMENTS_SCHEMA), 3).orderBy(
        "doc_id"
    )
    assert [row.text for row in result_df.collect()] == [
        " keep\n\nthis and\tthat\n",
        "",
    ]
