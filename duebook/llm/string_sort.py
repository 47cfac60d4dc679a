"""Multikey quicksort (Bentley and Sedgewick, 1997) over slices of a single byte array.

All unsorted groups are partitioned in the same pass, so the work can be vectorized with NumPy.
"""

import numpy as np

from duebook.llm.arrays import (
    uint64_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Number of string bytes per sort key. The key's last byte stores the remaining string length, capped at 8.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * min(remaining, _KEY_BYTES)) for remaining in range(9)],
    np.uint64,
)

_BYTE_STEPS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings ``data[start : start + length]`` bytewise, prefixes first.

    Each group is partitioned three ways around a random pivot. Only strings whose key equals the
    pivot advance to their next key, so bytes known to be equal are never compared again.
    """
    windows = uint64_windows(data, ">")
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    group_starts, group_sizes, depth = np.array([[0], [len(starts)], [0]])
    while (unsorted := group_sizes > 1).any():
        group_starts = group_starts[unsorted]
        group_sizes = group_sizes[unsorted]
        depth = depth[unsorted]
        group_ids = parent_indices(group_sizes)
        offsets = lengths_to_offsets(group_sizes)
        string_ids = order[concat_ranges(group_starts, group_sizes)]
        remaining = np.minimum(lengths[string_ids] - depth[group_ids], 8)
        keys = windows[starts[string_ids] + depth[group_ids]] & _KEY_MASKS[
            remaining
        ] | remaining.astype(np.uint64)
        pivots = keys[offsets[:-1] + rng.integers(group_sizes)]
        partition_sizes, write_offsets = [], group_starts
        for compare in (np.less, np.equal, np.greater):
            selected = np.flatnonzero(compare(keys, pivots[group_ids]))
            partition_sizes.append(np.diff(selected.searchsorted(offsets)))
            order[concat_ranges(write_offsets, partition_sizes[-1])] = string_ids[
                selected
            ]
            write_offsets = write_offsets + partition_sizes[-1]
        n_less, n_equal, n_greater = partition_sizes
        has_more_bytes = (pivots & 0xFF) > _KEY_BYTES
        group_starts = np.concatenate(
            [group_starts, group_starts + n_less, group_starts + n_less + n_equal]
        )
        group_sizes = np.concatenate([n_less, n_equal * has_more_bytes, n_greater])
        depth = np.concatenate([depth, depth + _KEY_BYTES, depth])
    return order


def common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the byte length of each string's longest common prefix (LCP) with its predecessor; 0 for the first."""
    windows = uint64_windows(data, ">")
    lcp = np.zeros(len(starts), np.int64)
    max_lcp = np.minimum(lengths, np.roll(lengths, 1))
    active, depth = np.arange(1, len(starts)), 0
    while len(active):
        diff_bits = (
            windows[starts[active] + depth] ^ windows[starts[active - 1] + depth]
        )
        depth += 8
        lcp[active] = depth - _BYTE_STEPS.searchsorted(diff_bits, "right")
        active = active[(diff_bits == 0) & (max_lcp[active] > depth)]
    return np.minimum(lcp, max_lcp)
