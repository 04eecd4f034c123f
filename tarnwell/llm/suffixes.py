"""Vectorized NumPy construction of suffix arrays and longest-common-prefix (LCP) arrays for integer sequences."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a non-negative integer sequence, in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane (2007): each pass sorts only the suffixes
    that are still tied, by the ranks of their two halves.
    """
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, int(rank.max())) + 1
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] * base + rank.take(starts + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        starts = starts[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each suffix in ``suffix_array`` shares with its predecessor.

    The sequence must end in a unique sentinel. Only irreducible LCP values are computed by comparing
    symbols (Kärkkäinen, Manzini and Puglisi, 2009); every other value is one less than that of the
    suffix starting one position earlier. This bounds the work to O(n log n) for any repeat length.
    """
    size = len(symbols)
    positions = np.arange(size)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    has_common_prefix = symbols == symbols[predecessors]
    has_common_prefix[suffix_array[:1]] = False
    is_reducible = np.append(
        False, has_common_prefix[:-1] & (predecessors[1:] == predecessors[:-1] + 1)
    )
    lengths = has_common_prefix.astype(np.int64)
    active, width = np.flatnonzero(has_common_prefix & ~is_reducible), 1
    while len(active):
        offsets = np.arange(width, 2 * width)
        current, previous = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (active, predecessors[active])
        )
        n_matched = np.logical_and.accumulate(current == previous, axis=1).sum(axis=1)
        lengths[active] += n_matched
        active, width = active[n_matched == width], 2 * width
    last_irreducible = np.maximum.accumulate(positions * ~is_reducible)
    return (lengths[last_irreducible] - (positions - last_irreducible))[suffix_array]
