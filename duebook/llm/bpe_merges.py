"""Vectorised BPE merging of many pre-tokens at once, using a pair occurrence index.

The index maps the rank of each mergeable pair to the positions where it occurs. Ranks with occurrences
are applied in ascending order, each to all its positions in one step, and only the position lists of
newly created pairs are updated. Cost scales with the number of merges applied, not the vocabulary size.
"""

import heapq
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_sums,
)

_NO_PAIR = -1
_JUST_MERGED = -2


class MergeTable(NamedTuple):
    """Lookup table of a vocabulary's merge rules. ``boundary`` is a sentinel id not used by any token."""

    boundary: int
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    results: list[int]
    is_doubling: list[bool]

    @classmethod
    def of(cls, merges: np.ndarray, boundary: int) -> "MergeTable":
        """Build the table from rows of (left, right, merged) token ids, ordered by rank."""
        left, right, merged_ids = merges.T
        creation_ranks = np.full(boundary, -1)
        creation_ranks[merged_ids] = np.arange(len(merges))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("A merge uses a token that a later merge makes.")
        keys = left * (boundary + 1) + right
        order = np.argsort(keys)
        # Append a maximum-value sentinel key so that searchsorted always returns a valid index.
        pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        pair_ranks = np.append(order, _NO_PAIR)
        return cls(
            boundary,
            pair_keys,
            pair_ranks,
            merged_ids.tolist(),
            (left == right).tolist(),
        )


class _PairIndex:
    """Pair occurrence index over pre-tokens, stored as doubly linked token lists that share one sentinel node."""

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        size, self._table = len(symbols), table
        self.tokens = np.append(symbols, table.boundary).astype(np.int64)
        self._next = np.arange(1, size + 2)
        self._previous = np.arange(-1, size)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = size
        self._rank_at = np.full(size + 1, _JUST_MERGED, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, size, 1 << 18):
            self._register(np.arange(start, min(start + (1 << 18), size)))

    def merge_all(self) -> None:
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            candidates = np.concatenate(self._positions.pop(rank))
            # An entry is stale if an earlier merge consumed either of its tokens.
            positions = candidates[self._rank_at[candidates] == rank]
            if self._table.is_doubling[rank]:
                positions = self._without_overlaps(positions)
            if len(positions):
                self._merge(positions, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        positions = np.sort(positions)
        run_ids = np.cumsum(self._previous[positions] != np.roll(positions, 1))
        return positions[concat_ranges(0, find_runs(run_ids)[1]) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        following = self._next[right_positions]
        self.tokens[positions], self.tokens[right_positions] = (
            self._table.results[rank],
            self._table.boundary,
        )
        self._next[positions], self._previous[following] = following, positions
        self._rank_at[positions], self._rank_at[right_positions] = (
            _JUST_MERGED,
            _NO_PAIR,
        )
        preceding = self._previous[positions]
        self._register(
            np.concatenate(
                [positions, preceding[self._rank_at[preceding] != _JUST_MERGED]]
            )
        )

    def _register(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions``."""
        table = self._table
        keys = (
            self.tokens[positions] * (table.boundary + 1)
            + self.tokens[self._next[positions]]
        )
        key_indices = table.pair_keys.searchsorted(keys)
        (mergeable,) = (table.pair_keys[key_indices] == keys).nonzero()
        self._rank_at[positions] = _NO_PAIR
        if not len(mergeable):
            return
        packed = table.pair_ranks[key_indices[mergeable]] << 32 | positions[mergeable]
        packed.sort()
        ranks = packed >> 32
        positions = packed & 0xFFFFFFFF
        self._rank_at[positions] = ranks
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])


def apply_merges(
    table: MergeTable, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to each non-empty pre-token in ``symbols`` and return the flattened token ids and offsets."""
    index = _PairIndex(table, symbols, offsets)
    index.merge_all()
    is_token = index.tokens != table.boundary
    return index.tokens[is_token].astype(np.int32), lengths_to_offsets(
        segment_sums(is_token, offsets)
    )
