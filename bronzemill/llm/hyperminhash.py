"""Word shingling and HyperMinHash sketches (Yu and Weber, 2017) for batches of texts.

A sketch has one 16-bit register per bucket of the hash space. Each register encodes the bucket's
minimum hash like a floating-point number: six bits count its leading zeros, and ten store the bits
after the leading one. An empty bucket is encoded as 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bronzemill.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    hash_words,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_FRACTION_BITS = 53
N_BUCKETS = 1 << _BUCKET_BITS

# Probe order for filling each empty bucket: a fixed pseudorandom permutation of all buckets.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    .reshape(N_BUCKETS, -1)
    .argsort(axis=1)
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in a flat array, with per-text offsets.

    A text with fewer than ``n_words`` words yields one shingle, and a text with no words yields none.
    """
    words, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    padded = np.insert(words, np.repeat(word_offsets[1:], n_words - 1), 0)
    hashes = padded
    for shift in range(1, n_words):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:])
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = hashes[
        concat_ranges(
            word_offsets[:-1] + (n_words - 1) * np.arange(len(lengths)), counts
        )
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one sketch (a row of registers) for each sorted set of hashes."""
    n_sets = len(offsets) - 1
    buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
    register_indices = (
        np.repeat(np.arange(n_sets) * N_BUCKETS, np.diff(offsets)) + buckets
    )
    min_indices = np.flatnonzero(run_start_mask(register_indices))
    fraction, exponent = np.frexp(
        hashes[min_indices] << _BUCKET_BITS >> (64 - _FRACTION_BITS) | 1
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(n_sets * N_BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _FRACTION_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(n_sets, N_BUCKETS)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (N_BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers.

    Sketches are densified first: each empty bucket copies the first non-empty register in its probe
    order. Otherwise all short texts would collide on their empty bands.
    """
    densified = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    for attempt in range(N_BUCKETS):
        if not len(rows):
            break
        fill_values = registers[rows, _DENSIFICATION_ORDER[buckets, attempt]]
        densified[rows, buckets] = fill_values
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    n_bands = N_BUCKETS // width
    keys = np.arange(n_bands, dtype=np.uint64)
    for offset in range(width):
        keys = mix64(
            keys * GOLDEN_RATIO_64 + densified[:, offset : n_bands * width : width]
        )
    return keys.view(np.int64)


def expected_collisions(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Estimate the number of chance register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponential, with a rate equal to the set's elements per bucket.
    The probability that two minima fall in the same mantissa step is summed over leading-zero counts.
    """
    rate_a = sizes_a / N_BUCKETS
    rate_b = sizes_b / N_BUCKETS
    bounds = 0.5 ** np.arange(32)
    joint_survival = np.exp(-np.outer(rate_a + rate_b, bounds))
    steps = bounds[1:] / (1 << _MANTISSA_BITS)
    return (
        N_BUCKETS
        * rate_a
        * rate_b
        / (rate_a + rate_b)
        * (np.diff(joint_survival, axis=1) @ steps)
    )


def estimate_jaccard(
    registers_a: np.ndarray,
    registers_b: np.ndarray,
    sizes_a: np.ndarray,
    sizes_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied bucket count for pairs of non-empty sets."""
    n_occupied = _count_per_row((registers_a | registers_b) != 0)
    n_matching = n_occupied - _count_per_row(registers_a != registers_b)
    return (
        np.maximum(n_matching - expected_collisions(sizes_a, sizes_b), 0) / n_occupied,
        n_occupied,
    )


def _count_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )
