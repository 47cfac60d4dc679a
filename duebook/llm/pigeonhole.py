"""Partition signatures for a Jaccard join (Deng, Li, Wen and Feng, 2015).

Tokens are hash-partitioned into segments. Similar sets differ in few tokens, so by the pigeonhole
principle some of their segments must match. A set allocates 1 to a segment by probing for exact matches
of its subset, or 2 by also probing the 1-deletion neighbourhood on either side. Once the total allocation
exceeds the number of differences that the threshold allows, every similar set has been found. Any
segments can be used, so those with the shortest inverted lists are chosen.

The number of segments depends on the size band of the larger set. Band ``b`` covers sizes of bit length ``b``.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    rolling_hashes,
    argsort_rows,
    segment_sums,
)
from duebook.llm.text import Words

# Segments per allowed token difference. The extra segments let a set avoid probing frequent subsets.
_SEGMENT_HEADROOM_FACTOR = 1.25


class TokenSets(NamedTuple):
    """Sets of 64-bit tokens concatenated into one array, each sorted in ascending order."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, words: Words, shingle_size: int) -> "TokenSets":
        """Hash each text's distinct word shingles. A non-empty text shorter than ``shingle_size`` is one shingle."""
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
        )
        lengths = np.repeat(np.minimum(words.counts, shingle_size), counts)
        tokens = rolling_hashes(
            words.hashes(), concat_ranges(words.offsets[:-1], counts), lengths
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        unique_indices, _ = find_runs(tokens, parent_indices(counts))
        return cls(
            tokens[unique_indices], np.diff(unique_indices.searchsorted(offsets))
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_token_differences(
    threshold: Fraction, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the largest symmetric difference that the threshold allows for sets of these sizes."""
    ratio = (1 - threshold) / (1 + threshold)
    return (sizes + other_sizes) * ratio.numerator // ratio.denominator


@dataclass(frozen=True)
class Signatures:
    """Segment signatures of each set, in its own size band and every band that may hold a larger similar set.

    A *placement* is a (set, band) pair, and a *slot* is one segment of a placement.
    """

    placed_set: np.ndarray
    slot_offsets: np.ndarray
    subsets: np.ndarray
    needed_for_any: np.ndarray
    needed_for_smaller: np.ndarray
    token_offsets: np.ndarray
    _tokens: np.ndarray
    _totals: np.ndarray

    @classmethod
    def of(cls, sets: TokenSets, threshold: Fraction) -> "Signatures":
        """Partition the sets into segments and compute their signatures. Empty sets have no placement."""
        base_band = _size_band(sets.sizes)
        max_sizes = sets.sizes * threshold.denominator // threshold.numerator
        n_bands = np.where(sets.sizes > 0, _size_band(max_sizes) - base_band + 1, 0)
        set_ids = parent_indices(n_bands)
        band = concat_ranges(base_band, n_bands)
        sizes = sets.sizes[set_ids]
        band_max = (1 << band) - 1
        n_segments = np.ceil(
            _SEGMENT_HEADROOM_FACTOR
            * (_max_token_differences(threshold, band_max, band_max) + 1)
        ).astype(int)
        slot_offsets = lengths_to_offsets(n_segments)

        tokens = sets.tokens[
            concat_ranges(lengths_to_offsets(sets.sizes)[set_ids], sizes)
        ]
        segment_ids = (tokens >> 32).view(np.int64) * np.repeat(n_segments, sizes) >> 32
        slot_ids = np.repeat(slot_offsets[:-1], sizes) + segment_ids
        token_offsets = lengths_to_offsets(
            np.bincount(slot_ids, minlength=slot_offsets[-1])
        )
        hash_sums = segment_sums(tokens, token_offsets) + mix64(
            concat_ranges(band << 32, n_segments)
        )
        return cls(
            placed_set=set_ids,
            slot_offsets=slot_offsets,
            subsets=mix64(hash_sums),
            needed_for_any=_max_token_differences(
                threshold, sizes, np.minimum(max_sizes[set_ids], band_max)
            )
            + 1,
            needed_for_smaller=(_max_token_differences(threshold, sizes, sizes) + 1)
            * (band == base_band[set_ids]),
            token_offsets=token_offsets,
            _tokens=tokens,
            _totals=hash_sums,
        )

    @property
    def slot_sets(self) -> np.ndarray:
        """The set index of each slot."""
        return np.repeat(self.placed_set, np.diff(self.slot_offsets))

    def per_token(self, slot_values: np.ndarray) -> np.ndarray:
        """Repeat each slot's value once per token, in the same order as ``deletions``."""
        return np.repeat(slot_values, np.diff(self.token_offsets))

    def deletions(self) -> np.ndarray:
        """Return the 1-deletion signatures: for each token, the hash of its slot's subset without it."""
        return mix64(self.per_token(self._totals) - self._tokens)

    def may_have_partner(self, is_shared: np.ndarray) -> np.ndarray:
        """Return the candidate sets, pruning those with too many unshared subsets to match any other set."""
        return self.placed_set[
            segment_sums(~is_shared, self.slot_offsets) < self.needed_for_any
        ]

    def allocate(self, exact_cost: np.ndarray, deletion_cost: np.ndarray) -> np.ndarray:
        """Allocate 0, 1 or 2 probes to each slot to find all similar sets of equal or smaller size.

        Probes are chosen greedily by cost. A slot's deletion probe is never chosen before its exact probe.
        """
        n_probes = 2 * np.diff(self.slot_offsets)
        costs = np.column_stack(
            [exact_cost, np.maximum(exact_cost, deletion_cost)]
        ).ravel()
        selected = argsort_rows(parent_indices(n_probes), costs)[
            concat_ranges(2 * self.slot_offsets[:-1], self.needed_for_smaller)
        ]
        return np.bincount(selected // 2, minlength=len(self.subsets))
