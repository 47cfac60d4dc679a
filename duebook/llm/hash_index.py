"""A distributed hash index that all shards build and probe in a single shuffle.

Each hash determines its index partition and is shuffled as a 32-bit fingerprint plus a count. Equal
hashes always match. Collisions are rare but possible, so callers must verify each hit as a candidate.
Each shard deduplicates its hashes before the shuffle, which prevents skew from very frequent hashes.
"""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import (
    LOW_32_MASK,
    find_in_sorted,
    lengths_to_offsets,
    find_runs,
    argsort_rows,
    segment_sums,
)
from duebook.llm.rows import Batches, combine_batches
from duebook.llm.shards import PACKET_SCHEMA, Shard, build_packets, unpack_packets
from duebook.llm.text import binary_column, column_bytes

REQUEST_SCHEMA = "part int, is_probe boolean, sender long, hashes binary, counts binary"

# Target partition size. Each task holds its entries in memory and streams the probes.
ENTRIES_PER_PARTITION = 1 << 20

_HIT_DTYPE = np.dtype([("key", "<u8"), ("entries", "<u4"), ("probes", "<u4")])


class HashIndex(NamedTuple):
    """A hash index with ``parts`` partitions. Counts are exact up to a cap of 255 per shard."""

    parts: int

    def requests(
        self, shard: Shard, hashes: np.ndarray, *, is_probe: bool
    ) -> pa.RecordBatch:
        """Build the request rows that insert a shard's hashes into the index or probe for them."""
        keys = np.sort(self._keys(hashes))
        key_starts, counts = find_runs(keys)
        keys = keys[key_starts]
        partition_starts, partition_sizes = find_runs(keys >> 32)
        offsets = lengths_to_offsets(partition_sizes)
        return pa.record_batch(
            {
                "part": (keys[partition_starts] >> 32).astype(np.int32),
                "is_probe": np.full(len(partition_starts), is_probe),
                "sender": np.full(len(partition_starts), shard.number),
                "hashes": binary_column(keys.astype(np.uint32), offsets),
                "counts": binary_column(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return response packets that tell each shard which of its probes and entries matched."""
        sorted_df = requests_df.repartitionById(
            self.parts, "part"
        ).sortWithinPartitions("is_probe")
        return sorted_df.mapInArrow(_probe_partition, PACKET_SCHEMA)

    def hits(self, shard: Shard, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read each hash's entry count and, for the shard's own entries, probe count from the responses.

        Both are 0 for an unmatched probe, and for an entry that matched no other entry or probe.
        """
        responses = unpack_packets(shard.inbox, _HIT_DTYPE)
        responses = responses[np.lexsort([~responses["probes"], responses["key"]])]
        found, positions = find_in_sorted(responses["key"].copy(), self._keys(hashes))
        n_entries, n_probes = np.zeros((2, len(hashes)), np.int64)
        n_entries[found], n_probes[found] = (
            responses["entries"][positions],
            responses["probes"][positions],
        )
        return n_entries, n_probes

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.parts >> 32 << 32) | (hashes & LOW_32_MASK)


def _read(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, offsets = column_bytes(requests["counts"])
    senders = np.repeat(requests["sender"].to_numpy(), np.diff(offsets))
    return unpack_packets(requests["hashes"], np.uint32), counts, senders


def _split_entries_and_probes(
    batches: Batches,
) -> tuple[pa.RecordBatch | None, Batches]:
    """Return the entries as one batch and the probes as a lazy iterator. Entries must be sorted first."""
    entries = []
    for batch in batches:
        n_entries = batch["is_probe"].false_count
        entries.append(batch.slice(0, n_entries))
        if n_entries < batch.num_rows:
            return combine_batches(entries), chain([batch.slice(n_entries)], batches)
    return combine_batches(entries), batches


def _probe_partition(batches: Batches) -> Batches:
    entries, probes = _split_entries_and_probes(batches)
    if entries is None:
        return
    hashes, counts, senders = _read(entries)
    order = argsort_rows(hashes)
    starts, lengths = find_runs(hashes[order])
    index = hashes[order[starts]]
    entry_totals = segment_sums(counts[order], lengths_to_offsets(lengths))
    probe_totals = np.zeros(len(index), np.int64)

    def build_hit_packets(
        recipients: np.ndarray, positions: np.ndarray
    ) -> pa.RecordBatch:
        records = np.empty(len(positions), _HIT_DTYPE)
        records["key"] = index[positions].astype(np.uint64) | (
            entries["part"][0].as_py() << 32
        )
        records["entries"] = np.minimum(entry_totals[positions], LOW_32_MASK)
        records["probes"] = np.minimum(probe_totals[positions], LOW_32_MASK)
        return build_packets(recipients, records)

    for batch in probes:
        probe_hashes, probe_counts, probe_senders = _read(batch)
        found, positions = find_in_sorted(index, probe_hashes)
        np.add.at(probe_totals, positions, probe_counts[found].astype(np.int64))
        yield build_hit_packets(probe_senders[found], positions)
    positions = np.repeat(np.arange(len(index)), lengths)
    is_matched = (entry_totals + probe_totals)[positions] > 1
    yield build_hit_packets(senders[order[is_matched]], positions[is_matched])
