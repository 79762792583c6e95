"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs.

Shard data is treated as if padded with an unlimited number of trailing zero bytes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

from bronzemill.llm.arrays import read_uint64_windows, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_LANE_BYTES = 127


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first ``depth`` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling: each pass doubles the sorted prefix length by ordering tied
    suffixes by the rank of the suffix that follows their common prefix. Suffixes with a unique rank
    are skipped in later passes.
    """
    prefixes = read_uint64_windows(data).byteswap()
    order = np.argsort(prefixes)
    rank = np.zeros(len(data) + depth, np.int32)
    slots = np.arange(len(data))
    suffixes = order.copy()
    keys = prefixes[order]
    sorted_bytes = 8
    while sorted_bytes < depth and len(slots):
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        rank[suffixes] = group_ranks
        tied_idx = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        rank_pairs = (
            group_ranks[tied_idx] << _POSITION_BITS | rank[suffixes + sorted_bytes]
        )
        packed = np.sort(rank_pairs << _POSITION_BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        keys = packed >> _POSITION_BITS
        order[slots] = suffixes
        sorted_bytes *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``depth`` bytes.

    Uses Kasai's algorithm, which scans the text and resumes each comparison at the previous LCP minus
    one, vectorised across fixed-size lanes of the text. Suffixes are unordered beyond ``depth``, so
    a capped LCP is reused only if the predecessor's position has also advanced by one byte.
    """
    chunks = read_uint64_windows(data, depth + 1)
    predecessors = np.empty(len(data), np.int64)
    predecessors[order] = np.append(len(data), order[:-1])
    lcp = np.zeros(len(data), np.int64)
    for step in range(min(_LANE_BYTES, len(data))):
        positions = np.arange(step, len(data), _LANE_BYTES)
        pred_positions = predecessors[positions]
        match_lengths = np.zeros(len(positions), np.int64)
        if step:
            prev_lcp = lcp[positions - 1]
            match_lengths = np.maximum(prev_lcp - 1, 0) * (
                (prev_lcp < depth) | (pred_positions == predecessors[positions - 1] + 1)
            )
        active_lanes = np.arange(len(positions))
        while len(active_lanes):
            n_matched = match_lengths[active_lanes]
            diff_bits = (
                chunks[positions[active_lanes] + n_matched]
                ^ chunks[pred_positions[active_lanes] + n_matched]
            )
            n_matched += np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
            match_lengths[active_lanes] = n_matched
            active_lanes = active_lanes[(diff_bits == 0) & (n_matched < depth)]
        lcp[positions] = np.minimum(match_lengths, depth)
    return lcp[order]


def merge_runs(sorted_runs: Iterable[np.ndarray], field: str) -> np.ndarray:
    """Merge record arrays sorted on ``field``, pairwise, using binary search."""
    queue = deque(sorted_runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        queue.append(np.insert(left, np.searchsorted(left[field], right[field]), right))
    return queue[0]
