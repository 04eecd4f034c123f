import random
import re

import pytest

from tarnwell.llm import line_dedup
from tarnwell.llm.line_dedup import remove_similar_lines
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    assign_ids,
    generate_words,
)


def brute_force(rows, percent):
    seen_word_sets, removed_lines = [], {}
    for doc_id, text in sorted(rows):
        removed_lines[doc_id] = []
        for line_number, line in enumerate((text or "").split("\n")):
            if words := set(re.findall(r"[^ \t\r]+", line)):
                if any(
                    100 * len(words & other) >= percent * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_lines[doc_id].append(line_number)
                seen_word_sets.append(words)
    return removed_lines


def assert_matches_brute_force(frame, rows, percent, **options):
    result = collect_by_id(
        remove_similar_lines(frame(rows, DOCUMENTS_SCHEMA), percent, **options)
    )
    expected = brute_force(rows, percent)
    assert {doc_id: row.removed_lines for doc_id, row in result.items()} == expected
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in expected[doc_id]
        )
        assert (result[doc_id].text, result[doc_id].n_lines) == (
            None if text is None else expected_text,
            len(lines),
        )


def make_documents(rng, lines):
    rng.shuffle(lines)
    line_texts = [rng.choice([" ", "\t", "  "]).join(words) for words in lines]
    return ["\n".join(line_texts[i : i + 7]) for i in range(0, len(line_texts), 7)]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_removed_lines_match_brute_force(frame, percent):
    rng = random.Random(percent)
    lines = [generate_words(rng, rng.randint(0, 9), vocabulary=12) for _ in range(200)]
    for length in (*range(3, 60), 400, 20_000):
        base = generate_words(rng, length, vocabulary=10**6)
        lines += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 4))
            for _ in range(4)
        ]
    assert_matches_brute_force(
        frame,
        assign_ids(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *make_documents(rng, lines)], 1
        ),
        percent,
    )


def test_large_cluster_with_outliers_matches_brute_force(frame, either_route):
    rng = random.Random(8)
    base = generate_words(rng, 40, vocabulary=10**6)
    lines = [apply_random_edits(rng, base, rng.randint(0, 12)) for _ in range(400)]
    lines += [apply_random_edits(rng, words, 1) for words in lines[:100]]
    assert_matches_brute_force(frame, assign_ids(make_documents(rng, lines), 2), 80)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(frame):
    rows = [
        (1, "a b c d\n\n\nd c b a e\nb c d e\nb c d"),
        (None, "a b c d"),
        (0, "p q"),
        (0, "p q"),
    ]
    result_df = remove_similar_lines(frame(rows, DOCUMENTS_SCHEMA)).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        "a b c d",
        "p q",
        "p q",
        "a b c d\n\n\nb c d",
    ]


def test_finds_pairs_at_threshold_regardless_of_line_length(frame):
    # Synthetic pairs that just reach the threshold. Their unshared words are rarer, so they fill the prefixes.
    lines = []
    for num_shared in range(4, 140, 4):
        for num_left_only in range(num_shared // 4 + 1):
            words = [
                f"w{num_shared}-{num_left_only}-{i}"
                for i in range(num_shared + num_shared // 4)
            ]
            lines += [
                words[: num_shared + num_left_only],
                words[:num_shared] + words[num_shared + num_left_only :],
            ]
    rows = [(i, " ".join(words)) for i, words in enumerate(lines)]
    empty_text_df = remove_similar_lines(frame(rows, DOCUMENTS_SCHEMA)).filter(
        "text = ''"
    )
    assert sorted(row.doc_id for row in empty_text_df.collect()) == list(
        range(1, len(rows), 2)
    )


@pytest.mark.parametrize("percent, rare_below", [(80, 0), (60, 40)])
def test_word_pair_join_keys_find_all_matches(frame, monkeypatch, percent, rare_below):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 8)
    rng = random.Random(percent)
    lines = [generate_words(rng, rng.randint(0, 9), vocabulary=12) for _ in range(300)]
    for length in [*range(1, 30)] * 10 + [130, 170, 400]:
        base = generate_words(rng, length)
        lines += [
            base[rng.randint(0, length // 5) :] + generate_words(rng, rng.randrange(3))
            for _ in range(3)
        ]
    rows = assign_ids(make_documents(rng, lines), 3)
    assert_matches_brute_force(frame, rows, percent, rare_below=rare_below)


def test_dissimilar_lines_without_rare_words_yield_few_candidate_pairs(frame):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(1000)]
    rows = [(i, 0, " ".join(rng.sample(words, 30))) for i in range(3000)]
    texts_df = frame(rows, "doc_id long, version int, text string")
    bounds = line_dedup._JaccardBounds(80, 16)
    signatures_df = line_dedup._build_line_signatures(
        line_dedup._explode_lines(texts_df),
        line_dedup._build_frequency_table(texts_df),
        bounds,
    )
    key_counts = (
        line_dedup._build_postings(signatures_df, bounds)
        .groupBy("key")
        .count()
        .collect()
    )
    assert sum(count * (count - 1) for _, count in key_counts) < 20 * len(rows)


def test_frequency_table_is_not_materialized_per_row(frame):
    texts_df = frame([(1, 0, "a b\nb c")], "doc_id long, version int, text string")
    bounds = line_dedup._JaccardBounds(80, 16)
    signatures_df = line_dedup._build_line_signatures(
        line_dedup._explode_lines(texts_df),
        line_dedup._build_frequency_table(texts_df),
        bounds,
    )
    assert (
        " AS rarity#"
        not in signatures_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_lines_just_below_threshold_yield_few_candidate_pairs(frame, monkeypatch):
    # A synthetic cluster in which any two lines share 38 of 48 words, plus some true near-duplicates.
    shared_words = [f"w{i}" for i in range(38)]
    lines = [
        shared_words + [f"x{line_number}-{i}" for i in range(5)]
        for line_number in range(300)
    ]
    lines += [words[1:] for words in lines[:20]]
    find_candidate_pairs = line_dedup._meetings
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = find_candidate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "_meetings", record_pair_count)
    assert_matches_brute_force(
        frame, assign_ids([" ".join(words) for words in [*lines, shared_words]]), 80
    )
    assert 0 < sum(pair_counts) < 10 * len(lines)
