"""Find exact repeats by extending anchors, without comparing occurrences pairwise.

Each candidate window of tokens selects one of its positions as a content-defined anchor (a minimizer),
so equal windows select the same offset. An anchor is shuffled together with its context: the windows
that selected it. Two windows are equal if and only if enough tokens match to the left and right of their
anchors, which is determined from the longest common prefixes (LCP) of neighbours in the two sort orders.

Contexts are range-partitioned by the suffix that starts at the anchor, so even a passage that occurs in
every document is spread over many buckets without skew. A window whose match may be in another bucket is
compared across the boundary by its 128-bit BLAKE2 digest, once per bucket.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import LOW_32_MASK, find_runs, sliding_min, argsort_rows
from duebook.llm.rows import Batches, combine_batches
from duebook.llm.shards import PACKET_SCHEMA, Shard, build_packets, unpack_packets
from duebook.llm.string_sort import multikey_quicksort, common_prefix_lengths
from duebook.llm.text import column_bytes, binary_slices

CONTEXT_SCHEMA = "suffix binary, before binary, shard long, anchor long, echo long"

# An anchor and its context bounds. ``echo`` is how far periodic copies of the context extend past its end.
ANCHOR_DTYPE = np.dtype(
    [("anchor", "<u4"), ("start", "<u4"), ("end", "<u4"), ("echo", "<u4")]
)

# Context bytes per bucket if the entire corpus is repeated. Each task holds one bucket in memory.
BUCKET_BYTES = 48 << 20

_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_BOUNDARY_WINDOW_DTYPE = np.dtype(
    [("digest", "<u8", 2), ("shard", "<i8"), ("span", _SPAN_DTYPE)]
)
_WINDOWS_PER_PACKING = 1 << 19

# Converts context bytes to tokens and their byte offsets. Without a tokenizer, each byte is a token.
Tokenizer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def select_anchors(
    ranks: np.ndarray,
    text_starts: np.ndarray,
    text_lengths: np.ndarray,
    window_size: int,
    n_candidates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the position with the lowest 32-bit rank among each window's first ``n_candidates``.

    Ties go to the leftmost position. Returns each anchor with the start and end of the windows that selected it.
    """
    has_window = text_lengths >= window_size
    start_bounds = np.column_stack(
        [text_starts, text_starts + text_lengths - window_size + 1]
    )[has_window].ravel()
    minimizers = sliding_min(
        ranks << 32 | np.arange(len(ranks), dtype=np.uint64), n_candidates
    )
    splits = np.union1d(find_runs(minimizers)[0], start_bounds)
    valid = np.flatnonzero(start_bounds.searchsorted(splits, "right") % 2)
    return (
        (minimizers[splits[valid]] & LOW_32_MASK).astype(np.int64),
        splits[valid],
        splits[valid + 1] - 1 + window_size,
    )


def collapse_periodic_anchors(
    data: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Collapse each run of identical, overlapping contexts into one ``ANCHOR_DTYPE`` record.

    Periodic text, such as a long line of dashes, would otherwise produce one context per period.
    """
    raw = data.tobytes()
    may_repeat = (
        (np.diff(anchors - starts) == 0)
        & (np.diff(ends - starts) == 0)
        & (starts[1:] < ends[:-1])
    )
    is_duplicate = np.zeros(len(anchors), bool)
    for row in np.flatnonzero(may_repeat).tolist():
        is_duplicate[row + 1] = (
            raw[starts[row] : ends[row]] == raw[starts[row + 1] : ends[row + 1]]
        )
    first_rows = np.flatnonzero(~is_duplicate)
    last_rows = np.flatnonzero(~np.roll(is_duplicate, -1))
    fields = [
        anchors[first_rows],
        starts[first_rows],
        ends[first_rows],
        ends[last_rows] - ends[first_rows],
    ]
    return np.rec.fromarrays(fields, dtype=ANCHOR_DTYPE)


def extract_contexts(
    shard: Shard, data: np.ndarray, anchors: np.ndarray
) -> pa.RecordBatch:
    """Build ``CONTEXT_SCHEMA`` rows from ``ANCHOR_DTYPE`` records that index into a shard's ``data``."""
    return pa.record_batch(
        {
            "suffix": binary_slices(data, anchors["anchor"], anchors["end"]),
            "before": binary_slices(data, anchors["start"], anchors["anchor"]),
            "shard": np.full(len(anchors), shard.number),
            "anchor": anchors["anchor"].astype(np.int64),
            "echo": anchors["echo"].astype(np.int64),
        }
    )


def find_repeated_spans(
    contexts_df: DataFrame,
    window_size: int,
    n_buckets: int,
    tokenize: Tokenizer | None = None,
) -> DataFrame:
    """Return packets, addressed by shard, of the byte spans covered by windows that occur more than once."""
    # Spark samples the range boundaries. Shard and anchor break ties, so equal suffixes can span partitions.
    bucketed_df = contexts_df.repartitionByRange(n_buckets, "suffix", "shard", "anchor")
    packets_df = bucketed_df.mapInArrow(
        lambda batches: _search_bucket(batches, window_size, n_buckets, tokenize),
        f"{PACKET_SCHEMA}, at_border boolean",
    )
    partition_id = F.when(F.col("at_border"), F.col("address")).otherwise(
        F.pmod(F.xxhash64("address"), n_buckets)
    )
    return packets_df.repartitionById(n_buckets, partition_id.cast("int")).mapInArrow(
        _match_across_buckets, PACKET_SCHEMA
    )


def unpack_repeated_spans(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's span starts and ends from ``find_repeated_spans``. Spans are unsorted and may overlap."""
    spans = unpack_packets(shard.inbox, _SPAN_DTYPE)
    return spans["start"].astype(np.int64), spans["end"].astype(np.int64)


class _Side(NamedTuple):
    """The left or right contexts of the anchors: their lengths, sort ranks and LCP array."""

    lengths: np.ndarray
    ranks: np.ndarray
    shared: np.ndarray

    @classmethod
    def sort(
        cls, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "_Side":
        data = np.ascontiguousarray(tokens).view(np.uint8)
        itemsize = tokens.itemsize
        order = multikey_quicksort(data, starts * itemsize, lengths * itemsize)
        lcp = (
            common_prefix_lengths(
                data, starts[order] * itemsize, lengths[order] * itemsize
            )
            // itemsize
        )
        return cls(lengths, argsort_rows(order), lcp)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per anchor, grouping by the first ``prefix_length`` tokens on this side."""
        return np.cumsum(self.shared < prefix_length, dtype=np.int32)[self.ranks]


class _SuffixBucket:
    """The contexts in one range partition of suffixes."""

    def __init__(self, rows: pa.RecordBatch, tokenize: Tokenizer | None):
        suffixes = rows["suffix"].cast(pa.binary())
        prefixes = rows["before"].cast(pa.binary())
        self.data, self.bounds = column_bytes(
            pc.binary_join_element_wise(prefixes, suffixes, b"")
        )
        anchors, bounds = (
            self.bounds[:-1] + pc.binary_length(prefixes).to_numpy(),
            self.bounds,
        )
        self.shift_to_shard = rows["anchor"].to_numpy() - anchors
        tokens, self._token_offsets = (
            tokenize(self.data) if tokenize else (self.data, None)
        )
        if tokenize:
            anchors, bounds = (
                self._token_offsets.searchsorted(offsets)
                for offsets in (anchors, bounds)
            )
        self._anchors = anchors
        self._right = _Side.sort(tokens, anchors, bounds[1:] - anchors)
        self._left = _Side.sort(
            tokens[::-1], len(tokens) - anchors, anchors - bounds[:-1]
        )
        self._outermost = [
            pc.index(suffixes, suffix).as_py()
            for suffix in pc.min_max(suffixes).values()
        ]

    def windows(self, window_size: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each anchor offset within a window, yield the contexts containing such a window, its start and
        end byte offsets, whether it repeats in this bucket, and whether it needs a cross-bucket check.
        """
        for offset in range(int(self._left.lengths.max()) + 1):
            rows = np.flatnonzero(
                (self._left.lengths >= offset)
                & (self._right.lengths >= window_size - offset)
            )
            right = self._right.classes(window_size - offset)
            left = self._left.classes(offset)
            rows = rows[argsort_rows(right[rows], left[rows])]
            run_starts, run_lengths = find_runs(right[rows], left[rows])
            min_class, max_class = right[self._outermost]
            at_border = np.zeros(len(rows), bool)
            at_border[run_starts] = (right[rows[run_starts]] == min_class) | (
                right[rows[run_starts]] == max_class
            )
            starts = self._anchors[rows] - offset
            is_repeated = np.repeat(run_lengths > 1, run_lengths)
            yield rows, self._in_bytes(starts), self._in_bytes(
                starts + window_size
            ), is_repeated, at_border

    def _in_bytes(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions if self._token_offsets is None else self._token_offsets[positions]
        )


def _search_bucket(
    batches: Batches, window_size: int, n_buckets: int, tokenize: Tokenizer | None
) -> Batches:
    contexts = combine_batches(batches)
    if contexts is None:
        return
    bucket = _SuffixBucket(contexts, tokenize)
    shard_ids = contexts["shard"].to_numpy()
    periodic_lengths = contexts["echo"].to_numpy()
    raw = bucket.data.data

    def to_shard_spans(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        shift = bucket.shift_to_shard[rows]
        return np.rec.fromarrays([starts + shift, ends + shift], dtype=_SPAN_DTYPE)

    def build_boundary_packets(windows: list[np.ndarray]) -> pa.RecordBatch:
        rows, starts, ends = np.concatenate(windows, axis=1)
        digests = bytearray()
        for start, end in zip(starts.tolist(), ends.tolist()):
            digests += blake2b(raw[start:end], digest_size=16).digest()
        records = np.empty(len(rows), _BOUNDARY_WINDOW_DTYPE)
        records["digest"] = np.frombuffer(digests, "<u8").reshape(-1, 2)
        records["shard"], records["span"] = shard_ids[rows], to_shard_spans(
            rows, starts, ends
        )
        return _with_border_flag(
            build_packets(records["digest"][:, 0] % n_buckets, records), True
        )

    # Every window of a context contains its anchor, so the repeated windows merge into a single span.
    span_starts = np.where(periodic_lengths > 0, bucket.bounds[:-1], bucket.bounds[1:])
    span_ends = np.where(periodic_lengths > 0, bucket.bounds[1:] + periodic_lengths, 0)
    boundary_windows, n_buffered = [], 0
    for rows, starts, ends, is_repeated, at_border in bucket.windows(window_size):
        np.minimum.at(span_starts, rows[is_repeated], starts[is_repeated])
        np.maximum.at(span_ends, rows[is_repeated], ends[is_repeated])
        if n_buffered > _WINDOWS_PER_PACKING:
            yield build_boundary_packets(boundary_windows)
            boundary_windows, n_buffered = [], 0
        boundary_windows.append(
            np.array([rows[at_border], starts[at_border], ends[at_border]])
        )
        n_buffered += boundary_windows[-1].shape[1]
    yield build_boundary_packets(boundary_windows)
    rows = np.flatnonzero(span_starts < span_ends)
    yield _with_border_flag(
        build_packets(
            shard_ids[rows], to_shard_spans(rows, span_starts[rows], span_ends[rows])
        ),
        False,
    )


def _with_border_flag(batch: pa.RecordBatch, at_border: bool) -> pa.RecordBatch:
    return batch.append_column(
        "at_border", pa.array(np.full(batch.num_rows, at_border))
    )


def _match_across_buckets(batches: Batches) -> Batches:
    """Pass through confirmed spans, and add boundary windows whose digest occurs in multiple buckets."""
    boundary_windows = [np.empty(0, _BOUNDARY_WINDOW_DTYPE)]
    for batch in batches:
        yield batch.filter(pc.invert(batch["at_border"])).drop_columns("at_border")
        boundary_windows.append(
            unpack_packets(
                batch["records"].filter(batch["at_border"]), _BOUNDARY_WINDOW_DTYPE
            )
        )
    windows = np.concatenate(boundary_windows)
    order = np.lexsort(windows["digest"].T)
    _, run_lengths = find_runs(*windows["digest"][order].T)
    repeated = windows[order[np.repeat(run_lengths > 1, run_lengths)]]
    yield build_packets(repeated["shard"], repeated["span"])
