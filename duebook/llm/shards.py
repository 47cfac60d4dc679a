"""Compressed, sharded corpus storage for operators that make multiple passes over the text.

A shard is one row of a scratch table and holds a chunk of documents. A (shard ID, offset) pair identifies
any position in the corpus independently of document IDs, and is stable across task retries.
Other tasks send results for those positions back as packets: rows that hold an array of records for
one shard. Records are packed because per-row overhead would be several times the size of a record.
"""

import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.llm.arrays import lengths_to_offsets, find_runs, argsort_rows
from duebook.llm.rows import CHUNK_BYTES, Batches, Carrier, Columns, rebatch_by_size
from duebook.llm.text import Texts, binary_column, column_bytes
from duebook.operators.skew import estimate_task_slots
from duebook.sources.scratch import UNCOMPRESSED_OPTIONS, materialize

PACKET_SCHEMA = "address long, records binary"

# Shard, index partition and bucket sizes assume a Python task with the default memory, and scale with the
# session setting. Increase it for very large corpora to avoid shuffles with too many partitions.
TASK_MEMORY_SETTING = "spark.duebook.taskMemoryMb"
DEFAULT_TASK_MEMORY_MB = 512

SHARD_BYTES = CHUNK_BYTES

# Shard rows are few and large, so the Parquet writer must check its buffer size after every row.
_SHARD_WRITE_OPTIONS = UNCOMPRESSED_OPTIONS | {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def build_packets(addresses: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Group records into one packet per destination address."""
    order = argsort_rows(addresses)
    starts, lengths = find_runs(addresses[order])
    columns = [
        addresses[order[starts]].astype(np.int64),
        binary_column(records[order], lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["address", "records"])


def unpack_packets(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode a column of packets into a single array of records."""
    return column_bytes(column)[0].view(dtype)


class Shard(NamedTuple):
    """A deserialized shard within a task, together with the packets addressed to it."""

    number: int
    rows: pa.RecordBatch
    inbox: pa.Array

    def texts(self) -> Texts:
        """Return the texts of the shard's documents."""
        return Texts.of(self.rows["value"])


def _serialize_shards(batches: Batches, shard_bytes: int) -> Batches:
    for chunk in rebatch_by_size(batches, shard_bytes):
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {
                "n_bytes": [chunk["value"].nbytes],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _open(batches: Batches) -> Iterable[Shard]:
    for batch in batches:
        for shard_id, content, inbox in zip(
            batch["address"], batch["content"], batch["inbox"]
        ):
            reader = pa.ipc.open_stream(
                content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )
            packets = inbox.values if inbox.is_valid else pa.array([], pa.binary())
            yield Shard(shard_id.as_py(), reader.read_next_batch(), packets)


class ShardedCorpus:
    """The rows of a ``Carrier``, materialized once as shards in shared scratch storage."""

    def __init__(self, carrier: Carrier):
        self._carrier = carrier
        task_memory_mb = carrier.rows.sparkSession.conf.get(
            TASK_MEMORY_SETTING, str(DEFAULT_TASK_MEMORY_MB)
        )
        self._scale = int(task_memory_mb) / DEFAULT_TASK_MEMORY_MB
        serialize = partial(
            _serialize_shards, shard_bytes=math.ceil(SHARD_BYTES * self._scale)
        )
        serialized = carrier.rows.mapInArrow(serialize, "n_bytes long, content binary")
        shards = materialize(
            serialized.withColumn("address", F.monotonically_increasing_id()),
            _SHARD_WRITE_OPTIONS,
        )
        self._n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
        self._shards = shards.select("address", "content")

    def parts(self, text_bytes_per_task: float) -> int:
        """Return a stage's partition count, given how much input text a task with default memory can handle."""
        return max(
            estimate_task_slots(self._shards.sparkSession),
            math.ceil(self._n_bytes / text_bytes_per_task / self._scale),
        )

    def visit(
        self,
        func: Callable[[Shard], Iterable[pa.RecordBatch]],
        schema: StructType | str,
        packets: DataFrame | None = None,
    ) -> DataFrame:
        """Join any ``packets`` to their shards, apply ``func`` to every shard, and return the output rows."""
        if packets is None:
            shards = self._shards.withColumn("inbox", F.lit(None).cast("array<binary>"))
        else:
            packets_by_shard = packets.groupBy("address").agg(
                F.collect_list("records").alias("inbox")
            )
            shards = self._shards.join(
                packets_by_shard.hint("merge"), "address", "left"
            )

        def process_partition(batches: Batches) -> Batches:
            for shard in _open(batches):
                yield from func(shard)

        return shards.mapInArrow(process_partition, schema)

    def results(
        self, compute_columns: Callable[[Shard], Columns], packets: DataFrame
    ) -> DataFrame:
        """Return each document's passthrough columns plus the result columns computed for its shard."""
        assemble = self._carrier.assembler()
        result_df = self.visit(
            lambda shard: [assemble(shard.rows, compute_columns(shard))],
            self._carrier.schema,
            packets,
        )
        return result_df.toDF(*self._carrier.names)
