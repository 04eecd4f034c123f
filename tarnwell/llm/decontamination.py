"""Detect and remove evaluation benchmark contamination in training documents.

Each task splits its documents into shards and builds an FM-index per shard. Every benchmark n-gram
is looked up by backward search, matches are located using the sampled suffix array, and their
spans are merged. Words are compared by exact id, never by hash. A match cannot contain a word
outside the benchmark vocabulary, so runs of in-vocabulary words that are too short to contain an
n-gram are excluded from the index.

The benchmark is broadcast in size-bounded blocks. A single block, the usual case, takes one pass
over the corpus and no shuffle. Each additional block adds a pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tarnwell.errors import InvalidSetting
from tarnwell.llm.blocks import Columns, map_text_blocks, pack, get_utf8_texts, unpack
from tarnwell.llm.fm_index import FMIndex
from tarnwell.llm.words import NON_ALPHANUMERIC, TokenizedTexts, concat_ranges
from tarnwell.sources.scratch import materialize

_SHARD_BYTES = 2 << 20
_ITEM_OVERHEAD_BYTES = 64
# Symbol 0 is the FM-index end sentinel, 1 separates runs of words, and benchmark word ids start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"text string, n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"


def decontaminate(
    documents: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    benchmark_block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every occurrence of a benchmark n-gram from the document text.

    ``benchmark_df`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An n-gram is ``window`` consecutive words of an item,
    or the entire item if it is shorter. Adds the columns ``n_words``, ``n_hit`` (matched word
    count), ``item_ids`` (sorted distinct strings), ``spans`` (merged word offsets, end-exclusive)
    and ``contaminated``. Text with no matches is returned unchanged.

    Null document or item text has no words. A null item id is reported as an empty string. Rows
    are evaluated independently, so duplicates and null ids need no special handling.
    """
    if window < 1:
        raise InvalidSetting("a window has at least one word")
    keyed_df = pack(documents).withColumn(
        "row", struct("doc_id", xxhash64("text").alias("text"))
    )
    initial_df = keyed_df.withColumns(
        {
            "item_ids": lit(None).cast("array<string>"),
            "spans": lit(None).cast(_SPANS_TYPE),
        }
    )
    blocks = _iter_benchmark_blocks(benchmark_df, window, benchmark_block_bytes)
    ngrams, prior_hits_df = next(blocks), None
    for next_ngrams in blocks:
        searched_df = _search_benchmark_block(initial_df.drop("others"), ngrams)
        hits_df = searched_df.filter("n_hit > 0").select("row", "item_ids", "spans")
        prior_hits_df = materialize(
            _merge_hits(
                hits_df if prior_hits_df is None else hits_df.union(prior_hits_df)
            ),
            "benchmark-hits",
        )
        ngrams = next_ngrams
    result_df = _search_benchmark_block(
        (
            initial_df
            if prior_hits_df is None
            else keyed_df.join(prior_hits_df, "row", "left")
        ).drop("row"),
        ngrams,
    )
    return unpack(result_df.withColumn("contaminated", col("n_hit") > 0), documents)


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """N-grams of one benchmark block. N-gram ``i`` is ``words[starts[i]:ends[i]]``, from item ``items[i]``."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> _BenchmarkNgrams:
        words = TokenizedTexts(
            [text for _, text in items], NON_ALPHANUMERIC, lower=True
        )
        is_short = (words.counts > 0) & (words.counts < window)
        starts = np.append(
            np.flatnonzero(words.fits(window)), words.bounds[:-1][is_short]
        )
        item_indices = words.text_of[starts]
        ends = starts + np.minimum(words.counts[item_indices], window)
        vocabulary = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        return cls(
            vocabulary,
            words.ids,
            starts,
            ends,
            item_indices,
            [item_id for item_id, _ in items],
        )

    def stretches_of(self, shard: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols and positions of in-vocabulary runs long enough to contain an n-gram.

        Positions are word offsets within the shard, counting one separator after each document.
        """
        word_ids = np.fromiter(
            map(self.vocabulary.get, shard.vocabulary, repeat(-1)), np.int64
        )
        symbol_lookup = np.where(word_ids < 0, _SEPARATOR, word_ids + _FIRST_WORD)
        symbols = np.insert(symbol_lookup[shard.ids], shard.bounds[1:], _SEPARATOR)
        ends = np.flatnonzero(symbols == _SEPARATOR) + 1
        lengths = np.diff(ends, prepend=0)
        is_candidate = lengths > (self.ends - self.starts).min(initial=len(symbols))
        positions = concat_ranges(
            ends[is_candidate] - lengths[is_candidate], lengths[is_candidate]
        )
        return symbols[positions], positions


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkNgrams]:
    """Hash-partition benchmark items into blocks of about ``block_bytes``. Yields at least one block."""
    items_df = benchmark_df.filter(col("text").isNotNull()).select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        col("text").cast("binary"),
    )
    total_bytes = (
        items_df.agg(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for i in range(num_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i
        ).distinct()
        yield _BenchmarkNgrams.of(
            [(item_id, bytes(text)) for item_id, text in block_df.collect()], window
        )


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    agg_exprs = (
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in ("item_ids", "spans")
    )
    return hits_df.groupBy("row").agg(*agg_exprs)


def _search_benchmark_block(df: DataFrame, ngrams: _BenchmarkNgrams) -> DataFrame:
    """Merge one benchmark block's matches into each row's existing ``item_ids`` and ``spans``."""
    broadcast_ngrams = df.sparkSession.sparkContext.broadcast(ngrams)

    def decontaminate_shard(block: pa.RecordBatch) -> Columns:
        shard = TokenizedTexts(get_utf8_texts(block), NON_ALPHANUMERIC, lower=True)
        matched_items = [
            set(prior_ids or ()) for prior_ids in block.column("item_ids").to_pylist()
        ]
        hit_mask = _mark_occurrences(
            shard, broadcast_ngrams.value, matched_items
        ) | shard.cover_lists(block.column("spans"))
        cleaned_texts = shard.without(hit_mask, block.column("text"))
        return [
            cleaned_texts,
            shard.counts,
            shard.totals(hit_mask),
            [sorted(ids) for ids in matched_items],
            shard.span_lists(hit_mask),
        ]

    passthrough = [
        name for name in df.columns if name not in ("text", "item_ids", "spans")
    ]
    return map_text_blocks(
        df, decontaminate_shard, _MATCHES_SCHEMA, passthrough, _SHARD_BYTES
    )


def _mark_occurrences(
    shard: TokenizedTexts, ngrams: _BenchmarkNgrams, matched_items: list[set[str]]
) -> np.ndarray:
    """Return a mask of words in n-gram matches, updating each document's ``matched_items`` set in place."""
    symbols, shard_positions = ngrams.stretches_of(shard)
    index = FMIndex(symbols)
    first_rows, counts = index.search(
        ngrams.words + _FIRST_WORD, ngrams.starts, ngrams.ends
    )
    # Identical n-grams share a suffix array range and length, so locate them once for all their items.
    items_by_match: dict[tuple[int, int, int], set[str]] = {}
    matches = np.stack([first_rows, counts, ngrams.ends - ngrams.starts, ngrams.items])[
        :, counts > 0
    ]
    for first_row, count, length, item_index in matches.T.tolist():
        items_by_match.setdefault((first_row, count, length), set()).add(
            ngrams.item_ids[item_index]
        )
    first_rows, counts, lengths = (
        np.array(list(items_by_match), np.int64).reshape(-1, 3).T
    )

    positions = shard_positions[index.locate(concat_ranges(first_rows, counts))]
    doc_indices = (
        np.searchsorted(
            shard.bounds + np.arange(len(shard.bounds)), positions, side="right"
        )
        - 1
    )
    for item_ids, matched_docs in zip(
        items_by_match.values(), np.split(doc_indices, np.cumsum(counts))
    ):
        for doc_index in set(matched_docs.tolist()):
            matched_items[doc_index] |= item_ids
    starts = positions - doc_indices
    return shard.cover(starts, starts + np.repeat(lengths, counts))
