"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for 64-bit keys.

A count is quantised to its *level*, 1 + floor(log2(count)), and the key is inserted once for each
level up to its own. A lookup probes successive levels until one is absent. Levels are never
underestimated, and each level of overestimation requires another false positive. All bits of one
insertion are in the same machine word, so a probe costs one memory access.
"""

from __future__ import annotations

import numpy as np

from bronzemill.llm.arrays import GOLDEN_RATIO_64, mix64

_BITS_PER_PROBE = 5
_MAX_LEVEL = 63
_LEVEL_SALTS = np.arange(_MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_RATIO_64
_TYPICAL_COUNTS = np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to logarithmic levels, mapping a count of 0 to level 0."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return _TYPICAL_COUNTS[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a Bloom filter sized for the given counts and return it as an array of 64-bit words."""
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_word_index_and_mask(keys, level, len(words)))
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in the Bloom filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_idx = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_idx, mask = _get_word_index_and_mask(keys[active_idx], level, len(words))
        active_idx = active_idx[words[word_idx] & mask == mask]
        if not len(active_idx):
            break
        levels[active_idx] = level
    return levels


def _get_word_index_and_mask(
    keys: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + _LEVEL_SALTS[level])
    mask = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), mask
