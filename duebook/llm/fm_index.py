"""An FM-index (Ferragina and Manzini, 2000) over one shard of symbols, with batched phrase search."""

import numpy as np

from duebook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    argsort_rows,
)

# End-of-text sentinel. It is also used to left-pad phrases, and must not occur anywhere else.
END = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    order = np.arange(len(symbols))
    ranks = lengths_to_offsets(np.bincount(symbols))[symbols]
    tied, prefix_length = np.arange(len(symbols)), 1
    while len(tied):
        suffixes = order[tied]
        left_ranks = ranks[suffixes]
        right_ranks = ranks.take(suffixes + prefix_length, mode="clip")
        tied_order = argsort_rows(left_ranks, right_ranks)
        starts, lengths = find_runs(left_ranks[tied_order], right_ranks[tied_order])
        order[tied] = suffixes = suffixes[tied_order]
        ranks[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        prefix_length = 2 * prefix_length
    return order


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block = positions >> 6
        word = self._words[block]
        bit_mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return word & bit_mask != 0, self._ones_before[block] + np.bitwise_count(
            word & bit_mask - np.uint64(1)
        )


class WaveletTree:
    """Answers rank and access queries over a symbol sequence, using one bit vector per tree level.

    Uses the pointerless wavelet matrix layout: each level stores its nodes contiguously, with all left
    children before all right children.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(goes_right)))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            goes_right, ones = level.read(positions)
            symbols = symbols << 1 | goes_right
            positions = np.where(goes_right, level.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            _, ones = level.read(positions)
            positions = np.where(
                symbols & (1 << shift), level.zeros + ones, positions - ones
            )
        return positions


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled every ``sample_rate`` text positions."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 8):
        text = np.append(symbols, END).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._first_rows = lengths_to_offsets(
            np.bincount(text, minlength=alphabet_size)
        )
        self._transform = WaveletTree(text[suffixes - 1], alphabet_size)
        is_sampled = suffixes % sample_rate == 0
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each row of ``phrases``, using backward search."""
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            active = active[
                (column[active] != END) & (bounds[0, active] < bounds[1, active])
            ]
            symbols = column[active]
            bounds[:, active] = self._first_rows[symbols] + self._transform.rank(
                symbols, bounds[:, active]
            )
        return bounds[0], bounds[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._sampled_rows.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._first_rows[symbols] + ranks
            steps = steps + 1
        return positions

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match."""
        low, high = self.search(phrases)
        return parent_indices(high - low), self.locate(concat_ranges(low, high - low))
