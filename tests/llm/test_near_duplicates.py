import random
from itertools import combinations

import numpy as np
import pytest

from tarnwell.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tarnwell.llm.set_sketch import estimate_jaccard, merge_sketches, sketch_sets
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    lower_ascii,
    assign_ids,
    generate_words,
    split_words,
)


def brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    )


def build_sketch(elements, num_registers=240):
    return sketch_sets(elements, np.array([0, len(elements)]), num_registers)[0]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    assert (
        merge_sketches(build_sketch(elements[:600]), build_sketch(elements[200:]))
        == build_sketch(elements)
    ).all()
    assert (
        merge_sketches(build_sketch(elements), build_sketch(elements[:0]))
        == build_sketch(elements)
    ).all()


@pytest.mark.parametrize(
    "only_left, shared, only_right",
    [(10, 80, 10), (0, 4, 1), (500, 300, 200), (9, 0, 9)],
)
def test_jaccard_likelihood_estimate_is_as_accurate_as_minhash(
    only_left, shared, only_right
):
    rng = np.random.default_rng(1)
    union_size = only_left + shared + only_right
    estimates = []
    for _ in range(300):
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        left = elements[: only_left + shared]
        right = elements[only_left:]
        estimates += [
            *estimate_jaccard(
                build_sketch(left),
                len(left),
                build_sketch(right)[None],
                np.array([len(right)]),
            )
        ]
    true_jaccard = shared / union_size
    assert abs(np.mean(estimates) - true_jaccard) < 0.006
    assert (
        np.std(estimates)
        < 1.15 * np.sqrt(true_jaccard * (1 - true_jaccard) / 240) + 0.002
    )


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(frame, width):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two  Words", "é b", "É b"]
    for length in (*range(6, 90, 2), 600, 150_000):
        words = generate_words(rng, length)
        for _ in range(3 if length > 1000 else 5):
            texts.append(" ".join(words))
            words = apply_random_edits(
                rng, words, rng.randint(0, 1 + length // (6 * width))
            )
    rows = assign_ids(
        [*texts, "a b c d e f g h i", "a b c d e f g h i j k", "a b c d e f g h"],
        seed=3,
    )
    result_df = near_duplicate_groups(
        frame(rows, DOCUMENTS_SCHEMA), SimilarityConfig(shingle_words=width)
    )
    assert sorted(result_df.collect()) == brute_force(rows, width)


def test_finds_matches_across_tiles_of_oversized_bucket(frame, either_route):
    rng = random.Random(9)
    base = generate_words(rng, 120, vocabulary=10**6)
    variants = [apply_random_edits(rng, base, rng.randint(0, 16)) for _ in range(160)]
    variants += [
        apply_random_edits(rng, words, rng.randint(8, 12)) for words in variants[:80]
    ] + [base] * 60
    rows = assign_ids([" ".join(words) for words in variants], seed=4)
    result_df = near_duplicate_groups(
        frame(rows, DOCUMENTS_SCHEMA),
        SimilarityConfig(shingle_words=2),
        tile_shingles=4000,
    )
    assert sorted(result_df.collect()) == brute_force(rows, 2)


def test_keeps_one_document_per_group(frame):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(frame(rows, DOCUMENTS_SCHEMA)).orderBy(
        "doc_id"
    )
    assert deduplicated_df.collect() == [
        (None, "a b"),
        (None, "a b"),
        (1, "A b"),
        (3, None),
        (4, None),
    ]
