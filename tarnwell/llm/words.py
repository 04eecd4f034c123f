"""Vectorised word tokenization, n-gram hashing and span operations for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Word separators: ASCII whitespace, or all ASCII bytes except digits and lowercase letters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = re.sub(rb"[0-9a-z]", b"", bytes(range(128)))

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words and stored as flat arrays.

    Word positions are global to the batch: text ``i`` spans ``bounds[i]`` (inclusive) to
    ``bounds[i + 1]`` (exclusive). If ``lower`` is set, A-Z are lowercased first.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        joined = b" ".join([b"", *texts, b""])
        self._joined = joined
        self._folded = joined.lower() if lower else joined
        self._separators = separators
        in_word = np.frombuffer(
            self._folded.translate(bytes(b not in separators for b in range(256))), bool
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(word_boundaries, self._text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        word_bytes = self._folded.translate(None, self._separators)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._ends - self._starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """The distinct words, ordered by ID."""
        return self._dictionary.dictionary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary ID of each word. Words share an ID if and only if they are equal."""
        return self._dictionary.indices.to_numpy().astype(np.int64)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )

    def vocabulary_endings(self) -> np.ndarray:
        """Return the last two bytes of each distinct word, packed into one integer."""
        _, offset_buffer, data_buffer = self._dictionary.dictionary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(self._dictionary.dictionary) + 1
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)
        penultimate_bytes = data[offsets[1:] - 2] * (np.diff(offsets) > 1)
        return (
            penultimate_bytes.astype(np.uint64) << np.uint64(8) | data[offsets[1:] - 1]
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def fits(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the start positions whose n-gram lies within a single text."""
        return np.arange(ngram_size, len(self) + ngram_size) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def window_hashes(self, ngram_size: int, seed: int = 0) -> np.ndarray:
        """Hash the n-gram starting at each position. Hashes are only valid where ``fits`` is true."""
        padded = np.append(
            self.vocabulary_hashes[self.ids], np.zeros(ngram_size, np.uint64)
        )
        return _ngram_hashes(padded, ngram_size, _GOLDEN + np.uint64(2 * seed))[
            : len(self)
        ]

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the half-open spans ``[start, end)``."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            ends, minlength=len(self) + 1
        )
        return np.cumsum(deltas[:-1]) > 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of masked words, split at text boundaries."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.diff(np.append(0, np.cumsum(values))[self.bounds])

    def span_lists(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to a list of spans per text, relative to that text's first word."""
        starts, ends = self.runs(mask)
        offsets = self.bounds[self.text_of[starts]]
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - offsets), pa.array(ends - offsets)], ["start", "end"]
        )
        return to_list_array(np.searchsorted(starts, self.bounds), spans)

    def cover_lists(self, spans: pa.ListArray) -> np.ndarray:
        """Convert per-text spans to a word mask (the inverse of ``span_lists``).

        Spans may overlap, and null lists are treated as empty.
        """
        flat = spans.flatten()
        offsets = np.repeat(
            self.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        return self.cover(
            flat.field("start").to_numpy() + offsets,
            flat.field("end").to_numpy() + offsets,
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the original text of each span."""
        return [
            self._joined[a:b]
            for a, b in zip(
                self._starts[starts].tolist(), self._ends[ends - 1].tolist()
            )
        ]

    def without(self, mask: np.ndarray, original_texts: pa.Array) -> pa.Array:
        """Remove masked words and their trailing separators from the texts, preserving nulls."""
        starts, ends = self.runs(mask)
        if not len(starts):
            return original_texts
        texts = original_texts.cast(pa.large_binary()).to_pylist()
        text_indices = self.text_of[starts]
        next_word_starts = np.append(self._starts, len(self._joined))[ends]
        for text_index, first, count in zip(
            *np.unique(text_indices, return_index=True, return_counts=True)
        ):
            slice_starts = [
                self._text_starts[text_index],
                *next_word_starts[first : first + count],
            ]
            slice_ends = [
                *self._starts[starts[first : first + count]],
                self._text_starts[text_index + 1] - 1,
            ]
            texts[text_index] = b"".join(
                self._joined[a:b] for a, b in zip(slice_starts, slice_ends)
            )
        return pa.array(texts, pa.binary()).view(pa.string())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def combine_hashes(
    left: np.ndarray, right: np.ndarray, multiplier: np.uint64 = _GOLDEN
) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into one 64-bit hash."""
    mixed = left * multiplier + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _STIR
    mixed ^= mixed >> np.uint64(27)
    return mixed


def _ngram_hashes(
    hashes: np.ndarray, ngram_size: int, multiplier: np.uint64
) -> np.ndarray:
    """Hash each n-gram by recursively combining its two halves, which overlap if its size is odd."""
    if ngram_size == 1:
        return hashes
    half_hashes = _ngram_hashes(hashes, (ngram_size + 1) // 2, multiplier)
    shift = ngram_size // 2
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:], multiplier)
