"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2017).

The leading bits of a hash select its bucket. For each bucket's minimum hash, a 16-bit register
stores the leading-zero count and the ten bits after the first set bit; 0 marks an empty bucket.
"""

from __future__ import annotations

import math

import numpy as np

from salesmart.llm.words import mix64

BUCKETS = 256
_BUCKET_BITS = 8
_FRACTION_BITS = 53
_MANTISSA_BITS = 10
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << 64 - _BUCKET_BITS


def _build_probe_order() -> np.ndarray:
    """Build a fixed pseudorandom probe sequence for each bucket, starting with that bucket."""
    sort_keys = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(sort_keys, 0)
    return np.argsort(sort_keys, axis=0)


_PROBE_ORDER = _build_probe_order()
_PROBE_RANKS = np.argsort(_PROBE_ORDER, axis=0).astype(np.uint8)


def build_sketch(sorted_hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a sorted set of 64-bit hashes."""
    offsets = sorted_hashes.searchsorted(_BUCKET_STARTS)
    non_empty = offsets < np.append(offsets[1:], len(sorted_hashes))
    min_hashes = (
        sorted_hashes[offsets[non_empty]] << _BUCKET_BITS >> 64 - _FRACTION_BITS | 1
    )
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(BUCKETS, "<u2")
    registers[non_empty] = (_FRACTION_BITS - exponent + 1) << _MANTISSA_BITS | mantissa
    return registers


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, that meets ``miss_rate`` at this similarity."""
    widths = range(1, 17)
    valid_widths = [
        width
        for width in widths
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit key per LSH band. Each input row must be the sketch of a non-empty set.

    An empty bucket copies the register of the first non-empty bucket in its probe sequence, so that
    the register match rate equals the similarity even for small sets (Shrivastava, "Optimal
    Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    probe_ranks = np.array(
        [_PROBE_RANKS[registers != 0].min(axis=0) for registers in sketches]
    )
    densified = np.take_along_axis(
        sketches, _PROBE_ORDER[probe_ranks, np.arange(BUCKETS)], axis=1
    )
    n_bands = BUCKETS // width
    keys = np.arange(n_bands, dtype=np.uint64) << 16
    for step in range(width):
        keys = mix64(keys + densified[:, step * n_bands : (step + 1) * n_bands])
    return keys.view(np.int64)


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of a register's leading-zero count for each set size."""
    limits = 2.0 ** -np.arange(_BUCKET_BITS, _BUCKET_BITS + _FRACTION_BITS + 1)
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-limits))), axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    zero_probs: np.ndarray,
    other_registers: np.ndarray,
    other_zero_probs: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, correcting for random collisions."""
    matches = ((other_registers == registers) & (registers != 0)).sum(axis=1)
    expected_collisions = other_zero_probs @ zero_probs * BUCKETS / 2**_MANTISSA_BITS
    return (matches - expected_collisions) / ((other_registers | registers) != 0).sum(
        axis=1
    )


def estimate_lower_bound(similarity: float) -> float:
    """Return a bound over six standard errors below ``similarity``; estimates are rarely lower."""
    return (
        similarity
        - 6 * math.sqrt(similarity * (1 - similarity) / BUCKETS)
        - 4 / BUCKETS
    )
