"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[Hashable], target: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in ``source`` of a longest common subsequence with ``target``."""
    item_to_id = {
        item: item_id for item_id, item in enumerate(set(source).intersection(target))
    }
    source_indices = [index for index, item in enumerate(source) if item in item_to_id]
    left = [item_to_id[source[index]] for index in source_indices]
    right = [item_to_id[item] for item in target if item in item_to_id]
    if left == right:
        return source_indices
    return [
        source_indices[position]
        for position in _align(np.array(left), np.array(right), 0)
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.argmax(np.append(left[:size] != right[:size], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    start = offset + prefix_len
    end = offset + prefix_len + len(left)
    mid = len(left) // 2
    if mid == 0 or len(right) == 0:
        inner_indices = [start] if np.isin(left, right).any() else []
    else:
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        inner_indices = _align(left[:mid], right[:split], start) + _align(
            left[mid:], right[split:], start + mid
        )
    return [*range(offset, start), *inner_indices, *range(end, end + suffix_len)]
