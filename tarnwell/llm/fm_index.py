"""An FM-index (Ferragina and Manzini, 2000) over integer symbols with vectorized batch search.

The Burrows-Wheeler transform is stored in a pointerless, level-wise wavelet tree
(Claude, Navarro and Ordóñez, 2015). Levels are partitioned by the least significant bit first, so
the last level is sorted by symbol. Following a symbol's bits down from a row therefore gives the count
of smaller symbols plus the symbol's rank at that row, which is one step of backward search.
"""

from __future__ import annotations

import numpy as np

from tarnwell.llm.suffixes import build_suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & np.uint64(1) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """An index over a sequence of positive integers that samples every ``sample_rate``-th position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        terminated = np.append(symbols, 0)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(terminated)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = terminated.astype(np.uint32)[suffix_array - 1]
        for level in range(int(terminated.max()).bit_length()):
            is_set = bwt & np.uint32(1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first row and the number of rows whose suffixes begin with ``symbols[start:end]``.

        A negative symbol represents one that does not occur in the indexed sequence.
        """
        rows = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._rows)]
        )
        active = np.flatnonzero(ends > starts)
        match_length = 0
        while len(active):
            match_length += 1
            query_symbols = symbols[ends[active] - match_length]
            bounds = rows[:, active]
            for level, bits in enumerate(self._levels):
                bounds = bits.descend(bounds, query_symbols >> level & 1 != 0)
            rows[:, active] = bounds = bounds * (
                query_symbols >> len(self._levels) == 0
            )
            active = active[
                (bounds[1] > bounds[0]) & (ends[active] - match_length > starts[active])
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.get(rows))
        return positions
