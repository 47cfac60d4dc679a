"""A chunk of texts as one byte array, and its words as positions in that array."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    spans_to_mask,
    uint64_windows,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPACE = 0x20

# ASCII white space, and all of ASCII but its letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# How operators report stretches of a text. A span includes its start and excludes its end.
SPANS_TYPE = "array<struct<start: long, end: long>>"

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_word_translation(separators: Iterable[int], *, fold_case: bool) -> bytes:
    """A byte translation that turns separators into spaces and, with ``fold_case``, A-Z into a-z."""
    table = bytes(SPACE if code in separators else code for code in range(256))
    return table.lower() if fold_case else table


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column whose values are the bytes of consecutive stretches of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets * data.itemsize),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and the offsets of its values."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of any stretches of ``data``, which may overlap."""
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """An Arrow column whose values are consecutive stretches of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Spans(NamedTuple):
    """Maximal runs of the bytes or words of a chunk. None reaches from one text into the next."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merged(
        cls, starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
    ) -> "Spans":
        """Merge spans that overlap or touch within a text."""
        # Moving each text one place further than the one before keeps their spans from touching.
        shift = text_offsets.searchsorted(starts, "right") - 1
        starts, ends = merge_spans(starts + shift, ends + shift)
        texts = (text_offsets + np.arange(len(text_offsets))).searchsorted(
            starts, "right"
        ) - 1
        offsets = texts.searchsorted(np.arange(len(text_offsets)))
        return cls(starts - texts, ends - texts, text_offsets[texts], offsets)

    def totals(self) -> np.ndarray:
        """How much of each text the spans cover."""
        return segment_sums(self.ends - self.starts, self.offsets)

    def column(self) -> pa.Array:
        """The spans of each text, counted from its own start."""
        fields = [self.starts - self.text_starts, self.ends - self.text_starts]
        return list_column(
            pa.StructArray.from_arrays(fields, ["start", "end"]), self.offsets
        )


class Texts(NamedTuple):
    """UTF-8 texts end to end, each followed by one space that is not part of it."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The texts of a binary column without nulls."""
        return cls(
            *column_bytes(
                pc.binary_join_element_wise(column.cast(pa.binary()), b"", b" ")
            )
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each text."""
        return np.diff(self.offsets) - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """What is left of each text when the byte spans, in order and not overlapping, are cut out."""
        stays = ~spans_to_mask(starts, ends, len(self.data))
        stays[self.offsets[1:] - 1] = False
        removed = segment_sums(ends - starts, starts.searchsorted(self.offsets))
        return binary_column(
            self.data[stays], lengths_to_offsets(self.lengths - removed)
        )

    def words(self, rule: bytes) -> "Words":
        """The words of all texts under a ``word_rule``."""
        data = np.frombuffer(self.data.tobytes().translate(rule), np.uint8)
        edges = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(data, starts, ends, starts.searchsorted(self.offsets))


class Words(NamedTuple):
    """The words of a chunk as spans of its translated bytes. ``offsets`` divides them into texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, of all its bytes however many."""
        loads = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            loads[self.starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")
        )
        long_words = np.flatnonzero(lengths > 8)
        pieces = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, pieces)
        depth = 8 * concat_ranges(1, pieces)
        rest = loads[self.starts[word] + depth] & _LEADING_BYTE_MASKS.take(
            lengths[word] - depth, mode="clip"
        )
        hashes[long_words] += segment_sums(
            mix64(rest ^ mix64(depth)), lengths_to_offsets(pieces)
        )
        return hashes + lengths.view(np.uint64)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The words that have at least ``length`` bytes, at most 8, and a hash of those first bytes."""
        words = np.flatnonzero(self.ends - self.starts >= length)
        return words, mix64(
            ~(
                uint64_windows(self.data)[self.starts[words]]
                & _LEADING_BYTE_MASKS[length]
            )
        )

    def column(self) -> pa.Array:
        """One value per word."""
        return binary_column(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> np.ndarray:
        """The bytes of all words, each followed by one space."""
        stays = self.data != SPACE
        stays[self.ends] = True
        return self.data[stays]

    def spaced_offsets(self) -> np.ndarray:
        """The offsets of the words in ``spaced``."""
        return lengths_to_offsets(self.ends - self.starts + 1)

    def joined(self, chosen: np.ndarray) -> pa.Array:
        """For each text, those of its words that are ``chosen``, joined by one space."""
        starts = self.starts[chosen]
        ends = self.ends[chosen] + 1
        offsets = lengths_to_offsets(segment_sums(chosen, self.offsets))
        ends[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        data = self.data[spans_to_mask(starts, ends, len(self.data))]
        return binary_column(
            data, lengths_to_offsets(segment_sums(ends - starts, offsets))
        )
