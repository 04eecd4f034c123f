"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the minimum of an exponentially distributed hash over all elements, quantized
to an exponentially spaced grid. Sketches are merged by taking the register-wise maximum. On a fine
grid, the probability that two sets agree in a register approximates their Jaccard similarity, so
registers can be used for locality-sensitive hashing (LSH) at a quarter of the size of 64-bit minima.
"""

from __future__ import annotations

import math

import numpy as np

from tarnwell.llm.words import combine_hashes

# With this base and rate, 16-bit registers are enough for sets of up to 10^18 elements.
BASE, RATE = 1.001, 20.0

_LOG_BASE = math.log(BASE)
_VALUES_PER_STEP = 1 << 16
_BISECTION_STEPS = 10


def sketch_sets(
    hashes: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per set ``hashes[offsets[i]:offsets[i + 1]]``; zeros for an empty set."""
    sketches = np.zeros((len(offsets) - 1, n_registers), np.uint16)
    non_empty = np.flatnonzero(np.diff(offsets))
    if not len(non_empty):
        return sketches
    # The hashes are already random, so a single multiply-add permutes them well.
    seeds = combine_hashes(
        np.arange(1, n_registers + 1, dtype=np.uint64), np.uint64(0)
    )[:, None]
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    increments = (seeds >> np.uint64(32)).astype(np.uint32)
    elements = hashes.astype(np.uint32)
    chunk_size = max(1, _VALUES_PER_STEP // len(hashes))
    minima = np.empty((n_registers, len(non_empty)), np.uint32)
    for start in range(0, n_registers, chunk_size):
        uniform = multipliers[start : start + chunk_size] * elements
        uniform += increments[start : start + chunk_size]
        minima[start : start + chunk_size] = np.minimum.reduceat(
            uniform, offsets[non_empty], axis=1
        )
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / _LOG_BASE), 0, 2**16 - 1
    )
    return sketches


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of ``rows_per_band`` registers. Keys differ across bands."""
    bands = sketches.reshape(
        len(sketches), sketches.shape[1] // rows_per_band, rows_per_band
    ).astype(np.uint64)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of one set to each of the others, given their sizes.

    The counts of larger, smaller and equal registers are multinomial, with probabilities that
    depend on the set sizes and the similarity. The log-likelihood is concave, so its maximum is
    found by bisection on the derivative.
    """
    n_larger = (sketch > other_sketches).sum(axis=1)
    n_smaller = (sketch < other_sketches).sum(axis=1)
    n_unequal = np.stack([n_larger, n_smaller])
    n_equal = len(sketch) - n_larger - n_smaller
    scaled_sizes = (
        np.stack([np.full(len(other_sketches), size), other_sizes])
        / (size + other_sizes)
        * (1 - 1 / BASE)
    )
    step = np.minimum(size / other_sizes, other_sizes / size) / 2
    similarity = step.copy()
    for _ in range(_BISECTION_STEPS):
        log_args = 1 - scaled_sizes + scaled_sizes[::-1] * similarity
        probs = -np.log(log_args) / _LOG_BASE
        prob_slopes = -scaled_sizes[::-1] / log_args
        gradient = (
            prob_slopes * (n_unequal / probs - n_equal / (1 - probs.sum(axis=0)))
        ).sum(axis=0)
        step /= 2
        similarity += np.copysign(step, gradient)
    return similarity
