"""Quality rules based on within-document repetition, detected with a suffix array.

Suffixes that share a prefix are adjacent in a suffix array, so each longest-common-prefix (LCP)
interval represents one repeated word sequence and all its occurrences. The deepest interval
containing a suffix gives the longest repeat starting there, and the union of those spans is the
repetition coverage. One array handles repeats of every length, with no list of n-gram sizes.

Documents are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnwell.llm.blocks import Columns, map_text_blocks, pack, get_utf8_texts, unpack
from tarnwell.llm.suffixes import build_lcp_array, build_suffix_array
from tarnwell.llm.words import WHITESPACE, TokenizedTexts

# The characters that count as markup symbols.
SYMBOLS = b"#*$%&|<>"

_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_BLOCK_BYTES = 1 << 18
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Percentages count every occurrence of a repeat, including the first."""

    min_words: int = 50
    # The base repetition rule limits the percentage of words in short repeats.
    short_repeat_words: int = 3
    max_short_repeat_percent: int = 50
    # Long repeats rarely occur by chance, so their coverage threshold is stricter.
    long_repeat_words: int = 8
    max_covered_percent: int = 30
    max_repeat_words: int = 200


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to every document.

    Words are split on ASCII whitespace. The new columns are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words`` and ``n_covered_words`` (words in short and in long repeats),
    ``longest_repeat`` in words, ``base_failed`` (too short, or too many short repeats) and ``kept``.
    Occurrences of a repeat may overlap.

    A null or empty text gets zero for every metric and is not kept. Rows are evaluated
    independently, so duplicate rows and null ids need no special handling.
    """
    packed_df = pack(documents)
    metrics_df = map_text_blocks(
        packed_df,
        partial(_compute_metrics, rules=rules),
        _METRICS_SCHEMA,
        packed_df.columns,
        _BLOCK_BYTES,
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        col("n_repeat_words") * 100 > word_count * rules.max_short_repeat_percent
    )
    is_repetitive = (col("longest_repeat") > rules.max_repeat_words) | (
        col("n_covered_words") * 100 > word_count * rules.max_covered_percent
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )
    return unpack(flagged_df, documents)


def longest_repeat_lengths(words: TokenizedTexts) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    n_texts = len(words.counts)
    # End each text with a unique sentinel so repeats cannot cross text boundaries.
    symbols = np.insert(words.ids + n_texts, words.bounds[1:], np.arange(n_texts))
    text_indices = np.repeat(
        np.arange(n_texts, dtype=np.min_scalar_type(n_texts)), words.counts + 1
    )
    suffix_array = build_suffix_array(symbols)
    # A stable sort by text yields one suffix array per text, each starting with its sentinel suffix.
    suffix_array = suffix_array[np.argsort(text_indices[suffix_array], kind="stable")]
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lengths[symbols >= n_texts]


def _compute_metrics(block: pa.RecordBatch, rules: QualityRules) -> Columns:
    texts = get_utf8_texts(block)
    words = TokenizedTexts(texts)
    repeat_lengths = longest_repeat_lengths(words)

    def count_covered_words(min_length: int) -> np.ndarray:
        starts = np.flatnonzero(repeat_lengths >= min_length)
        return words.totals(words.cover(starts, starts + repeat_lengths[starts]))

    return [
        words.counts,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        count_covered_words(rules.short_repeat_words),
        count_covered_words(rules.long_repeat_words),
        np.maximum.reduceat(np.append(repeat_lengths, 0), words.bounds[:-1])
        * (words.counts > 0),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))
