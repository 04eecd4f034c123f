"""Removing every long word sequence that occurs more than once in a corpus.

1. Screen. Each window is anchored at its smallest short hash (winnowing: Schleimer et al., 2003).
   Equal windows have equal anchors, so a window whose anchor is unique cannot recur. About one
   position in ten is shuffled, and what is left of the documents are their suspect stretches.
2. Confirm. The stretches' windows are counted. Recurring windows that always follow one another
   are joined into a passage, so each recurring window lies in exactly one passage, and occurs only
   where that whole passage does.
3. Locate. Passages are dealt to shards of bounded size and compiled into Aho-Corasick automata.
   Each stretch is streamed through the automata that hold a passage opening with one of its
   windows; no other automaton could match it. The matches, on the words themselves, are removed.

Streaming every document through every shard would cost the corpus times the number of shards,
which itself grows with the corpus. Routing keeps the work in proportion to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tarnwell.errors import InvalidSetting
from tarnwell.llm.blocks import (
    Columns,
    iter_blocks,
    map_text_blocks,
    salted_lookup_join,
    map_batches,
    pack,
    get_utf8_texts,
    unpack,
)
from tarnwell.llm.words import TokenizedTexts, to_list_array
from tarnwell.operators.skew import find_hot_keys, prune_to_keys, salted_join
from tarnwell.session import get_shuffle_partitions
from tarnwell.sources.scratch import materialize

# Segments overlap so that every window is in exactly one. Capping their length also bounds passage length.
_WINDOWS_PER_SEGMENT = 2048
# A skewed shard's segments are salted across tasks once they exceed this multiple of the typical word count.
_LANE_FACTOR = 3
# Shards are hash-partitioned, so each partition needs several to balance the load.
_SHARDS_PER_PARTITION = 4
# Join key made of the id and text hashes. Unlike the id, it is never null and distinguishes rows.
_ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_words: int = 200_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and repeats within one document. Repeats are detected on the original input. The new
    columns are ``n_words``, ``n_removed`` and ``spans`` (word offsets, end-exclusive). Texts without
    repeats are returned unchanged. ``shard_words`` bounds automaton size and does not affect results.

    A null text stays null and has no words. Ids do not affect matching: a row with a null id is
    treated like any other, and duplicate rows count as repeats of each other.
    """
    if window < 1:
        raise InvalidSetting("a window has at least one word")
    keyed_df = pack(documents).withColumns(
        {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    )
    stretches = materialize(
        _find_candidate_segments(keyed_df.select(*_ROW_KEY_COLUMNS, "text"), window),
        "stretches",
    )
    passages = materialize(_extract_passages(stretches, window), "passages")
    matches_df = _locate_passages(passages, stretches, window, shard_words)
    spans_df = materialize(
        matches_df.groupBy(*_ROW_KEY_COLUMNS).agg(
            collect_set(struct("start", "end")).alias("spans")
        ),
        "repeats",
    )

    def remove_spans(block: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(get_utf8_texts(block))
        removed = words.cover_lists(block.column("spans"))
        cleaned = words.without(removed, block.column("text"))
        return [cleaned, words.counts, words.totals(removed), words.span_lists(removed)]

    schema = f"text string, n_words long, n_removed long, spans {_SPANS_TYPE}"
    return unpack(
        map_text_blocks(
            keyed_df.join(spans_df, _ROW_KEY_COLUMNS, "left"),
            remove_spans,
            schema,
            ["doc_id", "others"],
        ),
        documents,
    )


def _compute_minimizers(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start, its minimizer, and whether that is a new occurrence of the minimizer.

    The minimizer is the smallest n-gram hash in the window, where n is about half the window length.
    """
    hashes = rolling_min = words.window_hashes(window // 2 + 1)
    width, ngrams_per_window = 1, window - window // 2
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = np.flatnonzero(words.fits(window))
    minimizers = rolling_min[starts]
    is_text_start = starts == words.bounds[words.text_of[starts]]
    is_new = (
        is_text_start
        | (minimizers != np.roll(minimizers, 1))
        | (minimizers == hashes[starts + ngrams_per_window - 1])
    )
    return starts, minimizers.view(np.int64), is_new


def _find_candidate_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each run of windows with repeated minimizers: row key, ``offset``, ``n_words``, ``text`` and id."""

    def list_minimizers(block: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(get_utf8_texts(block))
        starts, minimizers, is_new = _compute_minimizers(words, window)
        return [
            to_list_array(
                np.searchsorted(starts[is_new], words.bounds), minimizers[is_new]
            )
        ]

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            words = TokenizedTexts(get_utf8_texts(block))
            starts, minimizers, _ = _compute_minimizers(words, window)
            is_repeated = pc.is_in(minimizers, block.column("anchors").flatten())
            candidates = starts[is_repeated.to_numpy(zero_copy_only=False)]
            offsets = candidates - words.bounds[words.text_of[candidates]]
            is_start = (np.diff(candidates, prepend=-2) != 1) | (
                offsets % _WINDOWS_PER_SEGMENT == 0
            )
            segment_starts, segment_ends = (
                candidates[is_start],
                candidates[np.roll(is_start, -1)] + window,
            )
            keys = (
                block.column(name).take(words.text_of[segment_starts])
                for name in _ROW_KEY_COLUMNS
            )
            yield [
                *keys,
                offsets[is_start],
                segment_ends - segment_starts,
                words.excerpts(segment_starts, segment_ends),
            ]

    minimizers_df = materialize(
        map_text_blocks(
            texts_df, list_minimizers, "anchors array<long>", _ROW_KEY_COLUMNS
        ),
        "anchors",
    )
    # Include the id hash so that duplicates of the same text get different salts.
    exploded_df = minimizers_df.select(
        *_ROW_KEY_COLUMNS, explode("anchors").alias("anchor")
    )
    repeated_df = materialize(
        exploded_df.groupBy("anchor").count().filter("count > 1").drop("count"),
        "recurring-anchors",
    )
    grouped = salted_lookup_join(exploded_df, repeated_df, "anchor").groupBy(
        "text_hash"
    )
    repeats_by_text_df = materialize(
        grouped.agg(collect_set("anchor").alias("anchors")), "suspect-texts"
    )
    candidates_df = salted_join(
        prune_to_keys(texts_df, repeats_by_text_df, "text_hash"),
        repeats_by_text_df,
        find_hot_keys("text_hash", minimizers_df),
    )
    stretches = map_batches(
        candidates_df,
        extract_segments,
        "id_hash long, text_hash long, offset long, n_words long, text binary",
    )
    # The caller materializes the ids before anything references them, so task retries are safe.
    return stretches.withColumn("stretch", monotonically_increasing_id())


def _hash_windows(stretches: DataFrame, window: int, with_context: bool) -> DataFrame:
    """Return each window's segment id (``stretch``) and ``hash``.

    ``with_context`` adds a second 64-bit hash (``check``), the window's ``position``, and the hash
    of the next word (``following``), which is 0 at the end of a segment.
    """

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            words = TokenizedTexts(get_utf8_texts(block))
            starts = np.flatnonzero(words.fits(window))
            text_indices = words.text_of[starts]
            columns = [
                block.column("stretch").to_numpy()[text_indices],
                words.window_hashes(window)[starts].view(np.int64),
            ]
            if with_context:
                next_word_hashes = (
                    words.window_hashes(1)
                    .take(starts + window, mode="clip")
                    .view(np.int64)
                )
                next_word_hashes[starts + window == words.bounds[text_indices + 1]] = 0
                check_hashes = words.window_hashes(window, seed=1)[starts].view(
                    np.int64
                )
                columns += [
                    check_hashes,
                    starts - words.bounds[text_indices],
                    next_word_hashes,
                ]
            yield columns

    schema = (
        "stretch long, hash long"
        + ", check long, position int, following long" * with_context
    )
    return map_batches(stretches.select("stretch", "text"), list_windows, schema)


def _extract_passages(stretches: DataFrame, window: int) -> DataFrame:
    """Return each passage's ``text``, ``n_words``, first-window ``hash`` and source segment (``owner``)."""
    window_counts_df = (
        _hash_windows(stretches, window, True)
        .groupBy("hash", "check")
        .agg(
            count("*").alias("count"),
            F.min("stretch").alias("stretch"),
            min_by("position", "stretch").alias("position"),
            (F.min("following") == F.max("following")).alias("one_sequel"),
        )
    )
    sorted_windows = sort_array(
        collect_list(struct("position", "count", "one_sequel"))
    ).alias("recurring")
    repeats_by_segment_df = (
        window_counts_df.filter("count > 1").groupBy("stretch").agg(sorted_windows)
    )

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            words = TokenizedTexts(get_utf8_texts(block))
            window_lists = block.column("recurring")
            positions, counts, has_unique_successor = map(
                np.asarray, window_lists.flatten().flatten()
            )
            text_indices = np.repeat(
                np.arange(len(block)), window_lists.value_lengths().to_numpy()
            )
            starts = words.bounds[text_indices] + positions
            # If a window has a unique successor with the same count, the two always occur together.
            can_merge = has_unique_successor[:-1] & (np.diff(counts) == 0)
            is_start = np.append(
                True,
                ~can_merge | (np.diff(positions) != 1) | (np.diff(text_indices) != 0),
            )
            passage_starts = starts[is_start]
            passage_ends = starts[np.roll(is_start, -1)] + window
            hashes = words.window_hashes(window)[passage_starts].view(np.int64)
            yield [
                block.column("stretch").take(text_indices[is_start]),
                hashes,
                passage_ends - passage_starts,
                words.excerpts(passage_starts, passage_ends),
            ]

    source_segments_df = stretches.select("stretch", "text").join(
        repeats_by_segment_df, "stretch"
    )
    return map_batches(
        source_segments_df,
        merge_windows,
        "owner long, hash long, n_words long, text binary",
    )


def _locate_passages(
    passages: DataFrame, stretches: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the row key, ``start`` and ``end`` of every span covered by the passages."""
    total_words = passages.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(
        math.ceil(total_words / shard_words),
        _SHARDS_PER_PARTITION * get_shuffle_partitions(passages.sparkSession),
    )
    # Co-locate passages from the same segment in one shard, so a duplicate document needs few automata.
    sharded_df = passages.withColumn("shard", pmod(xxhash64("owner"), lit(n_shards)))
    prefix_matches_df = prune_to_keys(
        _hash_windows(stretches, window, False), passages, "hash"
    ).join(sharded_df, "hash")
    segment_shards_df = prefix_matches_df.select("stretch", "shard").distinct()
    routes_df = materialize(
        segment_shards_df.join(stretches.select("stretch", "n_words"), "stretch"),
        "routes",
    )

    # Salt skewed shards, e.g. when a third of the corpus repeats one passage: replicate the shard's
    # passages for each salt value (``lane``) and split its segments among the replicas.
    typical_words = min(
        (routes_df.agg(F.sum("n_words")).first()[0] or 1) / n_shards, shard_words
    )
    n_salts = least(ceil(F.sum("n_words") / (typical_words * _LANE_FACTOR)), count("*"))
    salt_counts_df = materialize(
        routes_df.groupBy("shard").agg(n_salts.alias("lanes")), "lanes"
    )
    replicated_passages_df = sharded_df.join(salt_counts_df, "shard").selectExpr(
        "shard", "explode(sequence(0, lanes - 1)) lane", "text"
    )
    salted_routes_df = salted_lookup_join(
        routes_df, salt_counts_df, "shard"
    ).selectExpr("stretch", "shard", "pmod(hash(stretch), lanes) lane")
    salted_segments_df = salted_routes_df.join(stretches, "stretch").select(
        "shard", "lane", *_ROW_KEY_COLUMNS, "offset", "text"
    )
    cogrouped = replicated_passages_df.groupBy("shard", "lane").cogroup(
        salted_segments_df.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        _match_passages, "id_hash long, text_hash long, start long, end long"
    )


def _match_passages(passages: pa.Table, stretches: pa.Table) -> pa.Table:
    words = TokenizedTexts(get_utf8_texts(passages) + get_utf8_texts(stretches))
    # Encode each word id as fixed-width base-64 digits and flag the first digit. This keeps the
    # automaton small and its fan-out low, and prevents matches from starting inside a word.
    n_digits = max(1, math.ceil(len(words.vocabulary).bit_length() / 6))
    codes = (words.ids[:, None] >> 6 * np.arange(n_digits) & 63).astype(np.uint8) + 1
    codes[:, 0] += 64
    encoded = codes.tobytes().decode("latin-1")
    bounds = (words.bounds * n_digits).tolist()
    texts = [encoded[start:end] for start, end in zip(bounds, bounds[1:])]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in texts[: len(passages)]:
        automaton.add_word(passage)
    automaton.make_automaton()
    matches = (
        (text_start + end_index + 1 - length, text_start + end_index + 1)
        for text_start, text in zip(bounds[len(passages) :], texts[len(passages) :])
        for end_index, length in automaton.iter(text)
    )
    starts, ends = words.runs(
        words.cover(*(np.fromiter(matches, (np.int64, 2)) // n_digits).T)
    )

    segment_indices = words.text_of[starts] - len(passages)
    shift = (
        stretches["offset"].to_numpy()[segment_indices]
        - words.bounds[segment_indices + len(passages)]
    )
    keys = {name: stretches[name].take(segment_indices) for name in _ROW_KEY_COLUMNS}
    return pa.table(keys | {"start": starts + shift, "end": ends + shift})
