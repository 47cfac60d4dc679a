"""Byte-level substring deduplication using a distributed sparse suffix array.

The array holds the suffixes that start at a minimizer. Every window has a minimizer whose offset depends
only on the window's bytes, so no repeat is missed. The array is built in two passes of increasing depth:

1. Range-partition the suffixes by prefix using sampled splitters, and sort each bucket with multikey
   quicksort. Suffixes whose prefix differs from both neighbours are pruned.
2. Fetch the full windows of suffixes that are still tied or lie at a bucket boundary. Partition and sort
   them again at full depth, then compare them with their neighbours within and across buckets (see
   ``repeats``).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import GOLDEN_RATIO_64
from duebook.llm.repeats import (
    ANCHOR_DTYPE,
    BUCKET_BYTES,
    CONTEXT_SCHEMA,
    extract_contexts,
    collapse_periodic_anchors,
    select_anchors,
    unpack_repeated_spans,
    find_repeated_spans,
)
from duebook.llm.rows import Batches, Columns, build_text_carrier, combine_batches
from duebook.llm.shards import (
    PACKET_SCHEMA,
    Shard,
    ShardedCorpus,
    build_packets,
    unpack_packets,
)
from duebook.llm.string_sort import multikey_quicksort, common_prefix_lengths
from duebook.llm.text import (
    SPANS_TYPE,
    Spans,
    binary_column,
    column_bytes,
    binary_slices,
)

_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)
_SUFFIX_SCHEMA = "head binary, shard long, anchor binary"

# First-pass prefix length as a fraction of the window. A longer prefix breaks more ties, but leaves each
# window fewer candidate minimizer positions, which increases the number of suffixes to sort.
_PREFIX_FRACTION = 0.16


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    *,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive bytes that occurs more than once in the corpus.

    Text is treated as UTF-8, and matches never cross document boundaries. Occurrences may be in the
    same document and may overlap. All occurrences are removed, so duplicate rows end up empty unless
    they are shorter than a window. Null text is treated as empty.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, 0-based byte offsets) and ``kept_bytes``.
    ``kept_bytes`` is binary because a removed span can split a multi-byte character.
    """
    if window < 1:
        raise ValueError("A window needs at least one byte.")
    prefix_length = max(1, round(window * _PREFIX_FRACTION))
    anchor_spacing = (window - prefix_length + 2) / 2
    corpus = ShardedCorpus(build_text_carrier(docs, text_col, keep, _RESULT_SCHEMA))
    n_buckets = corpus.parts(BUCKET_BYTES * anchor_spacing / (window + anchor_spacing))
    suffixes = corpus.visit(
        lambda shard: _sample_suffixes(shard, window, prefix_length), _SUFFIX_SCHEMA
    )
    candidates = suffixes.repartitionByRange(n_buckets, *suffixes.columns).mapInArrow(
        _find_tied_suffixes, PACKET_SCHEMA
    )
    repeats = find_repeated_spans(
        corpus.visit(_extract_anchor_contexts, CONTEXT_SCHEMA, candidates),
        window,
        n_buckets,
    )
    return corpus.results(_remove_repeated_spans, repeats)


def _hash_prefixes(data: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return a 32-bit hash of the ``prefix_length`` bytes starting at each position."""
    hashes, width = data.astype(np.uint32) + 1, 1
    while width < prefix_length:
        step = min(width, prefix_length - width)
        mixed = hashes[:-step] * np.uint32(GOLDEN_RATIO_64 >> 32)
        hashes = (mixed ^ mixed >> 15) + hashes[step:]
        width = width + step
    return hashes.astype(np.uint64)


def _sample_suffixes(
    shard: Shard, window: int, prefix_length: int
) -> Iterator[pa.RecordBatch]:
    texts = shard.texts()
    ranks = _hash_prefixes(texts.data, prefix_length)
    minimizers = select_anchors(
        ranks, texts.offsets[:-1], texts.lengths, window, window - prefix_length + 1
    )
    anchors = collapse_periodic_anchors(texts.data, *minimizers)
    yield pa.record_batch(
        {
            "head": binary_slices(
                texts.data, anchors["anchor"], anchors["anchor"] + prefix_length
            ),
            "shard": np.full(len(anchors), shard.number),
            "anchor": binary_column(anchors, np.arange(len(anchors) + 1)),
        }
    )


def _find_tied_suffixes(batches: Batches) -> Batches:
    bucket = combine_batches(batches)
    if bucket is None:
        return
    data, offsets = column_bytes(bucket["head"])
    lengths = np.diff(offsets)
    order = multikey_quicksort(data, offsets[:-1], lengths)
    tied_with_previous = common_prefix_lengths(data, offsets[order], lengths) == lengths
    # Always keep the first and last suffixes, since they have neighbours in other buckets.
    tied_with_previous[0] = True
    anchors = unpack_packets(bucket["anchor"], ANCHOR_DTYPE)
    candidates = order[
        tied_with_previous
        | np.roll(tied_with_previous, -1)
        | (anchors["echo"][order] > 0)
    ]
    yield build_packets(bucket["shard"].to_numpy()[candidates], anchors[candidates])


def _extract_anchor_contexts(shard: Shard) -> Iterator[pa.RecordBatch]:
    yield extract_contexts(
        shard, shard.texts().data, unpack_packets(shard.inbox, ANCHOR_DTYPE)
    )


def _remove_repeated_spans(shard: Shard) -> Columns:
    texts = shard.texts()
    spans = Spans.merged(*unpack_repeated_spans(shard), texts.offsets)
    return (
        texts.lengths,
        spans.totals(),
        spans.column(),
        texts.without(spans.starts, spans.ends),
    )
