"""Helpers for applying operators to rows while preserving passthrough columns with arbitrary names."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.operators.bloom import split_by_bloom_filter
from duebook.operators.frames import quote_column_name, union_by_name
from duebook.operators.ranking import keep_first
from duebook.operators.sizing import copartition_by_keys
from duebook.operators.skew import get_broadcast_row_limit, fits_broadcast
from duebook.sources.scratch import materialize

# Texts are processed in chunks of about this size, which bounds the arrays that a task allocates.
CHUNK_BYTES = 2 << 20

# Minimum size counted per row to cover its overhead, so that chunks of very short texts stay small too.
_ROW_BYTES = 1024

ROW_KEY = "row_key"

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array]


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quote_column_name(name))


def valid_utf8_text(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def combine_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Concatenate the batches into one, or return None if there are no rows."""
    batches = [batch for batch in batches if batch.num_rows]
    return pa.concat_batches(batches) if batches else None


def _release_memory() -> None:
    """Release unused memory to the OS, so that a reused worker does not retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_size(batches: Batches, chunk_bytes: int) -> Batches:
    """Rebatch rows by the size of their last column. A chunk ends with the row that reaches ``chunk_bytes``."""
    _release_memory()
    pending, remaining = [], chunk_bytes
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cum_sizes = np.maximum(length_fn(values).to_numpy(), _ROW_BYTES).cumsum(
            dtype=np.int64
        )
        start, consumed = 0, 0
        while start < batch.num_rows:
            end = min(
                int(cum_sizes.searchsorted(consumed + remaining)) + 1, batch.num_rows
            )
            pending.append(batch.slice(start, end - start))
            start, consumed, remaining = (
                end,
                cum_sizes[end - 1],
                remaining - (cum_sizes[end - 1] - consumed),
            )
            if remaining <= 0:
                yield combine_batches(pending)
                pending, remaining = [], chunk_bytes
    if pending:
        yield combine_batches(pending)
    _release_memory()


class Carrier(NamedTuple):
    """Rows prepared for a Python transform: passthrough columns under positional aliases, then the input column."""

    rows: DataFrame
    names: list[str]
    schema: StructType

    @classmethod
    def of(
        cls, docs: DataFrame, value: Column, keep: Sequence[str] | None, result_ddl: str
    ) -> "Carrier":
        """Prepare ``docs`` for a transform that maps ``value`` to the columns declared in ``result_ddl``."""
        result_schema = StructType.fromDDL(result_ddl)
        names = [
            name
            for name in (docs.columns if keep is None else keep)
            if name.lower() not in result_schema.names
        ]
        passthrough_cols = [named(name).alias(f"_{i}") for i, name in enumerate(names)]
        df = docs.select(*passthrough_cols, value.alias("value"))
        return cls(
            df,
            [*names, *result_schema.names],
            StructType([*df.schema.fields[:-1], *result_schema.fields]),
        )

    def assembler(self) -> Callable[[pa.RecordBatch, Columns], pa.RecordBatch]:
        """Return an executor-side function that appends result columns to a chunk's passthrough columns."""
        names = self.schema.names
        result_types = to_arrow_schema(self.schema).types[len(self.rows.columns) - 1 :]

        def assemble(chunk: pa.RecordBatch, results: Columns) -> pa.RecordBatch:
            result_cols = [
                pa.array(column).cast(dtype)
                for column, dtype in zip(results, result_types, strict=True)
            ]
            return pa.record_batch([*chunk.columns[:-1], *result_cols], names)

        return assemble

    def map(
        self, compute: Callable[[pa.Array], Columns], chunk_bytes: int | None = None
    ) -> DataFrame:
        """Apply ``compute`` chunk by chunk within each partition, without a shuffle."""
        assemble = self.assembler()
        target_bytes = chunk_bytes or CHUNK_BYTES

        def process_partition(batches: Batches) -> Batches:
            for chunk in rebatch_by_size(batches, target_bytes):
                yield assemble(chunk, compute(chunk["value"]))

        return self.rows.mapInArrow(process_partition, self.schema).toDF(*self.names)


def build_text_carrier(
    docs: DataFrame, text_col: str, keep: Sequence[str] | None, result_ddl: str
) -> Carrier:
    """Build a ``Carrier`` whose input column holds the UTF-8 bytes of each full text."""
    return Carrier.of(docs, valid_utf8_text(text_col).cast("binary"), keep, result_ddl)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        named(id_col).alias("id"), F.xxhash64(named(text_col)).alias("text_hash")
    ).alias(ROW_KEY)


def select_rows_by_key(
    docs: DataFrame,
    keys: DataFrame,
    selected_keys: DataFrame,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each distinct ``row_key`` in ``selected_keys``.

    ``keys`` holds the ``row_key`` of every row. Rows with the same id and text are deduplicated using the other
    columns as tiebreakers. Only those rows are sorted, and filtering shuffles no text if the affected keys fit in
    a broadcast. Otherwise a Bloom filter is broadcast, and only rows that pass it are shuffled for the exact join.
    """
    flagged_df = union_by_name(
        [
            keys.select(ROW_KEY),
            selected_keys.select(ROW_KEY, F.lit(True).alias("stays")),
        ]
    )
    counts_df = flagged_df.groupBy(ROW_KEY).agg(
        F.count_if(F.col("stays").isNull()).alias("rows"),
        (F.count("stays") > 0).alias("stays"),
    )
    affected_keys = materialize(counts_df.where("rows > 1 OR NOT stays"))

    aliases = [f"_{i}" for i in range(len(docs.columns))]
    # Keep these columns separate: in one array, they would make Spark infer a constraint for every subset.
    tiebreakers = [
        F.col(alias).cast("string")
        for alias, name in zip(aliases, docs.columns)
        if name != text_col
    ]
    # Match the join key types exactly, including nullability, so the join reuses the preceding shuffle.
    join_key = row_key(id_col, text_col).cast(
        affected_keys.schema[ROW_KEY].dataType.simpleString()
    )
    keyed_df = docs.select("*", join_key).toDF(*aliases, ROW_KEY)

    def filter_by_keys(filter_keys: DataFrame, how: str) -> DataFrame:
        if fits_broadcast(filter_keys):
            return keyed_df.join(filter_keys, ROW_KEY, how)
        broadcast_limit = get_broadcast_row_limit(docs.sparkSession)
        if not broadcast_limit:
            return _shuffle_hash_join(keyed_df, filter_keys, how)
        candidates_df, unmatched_df = split_by_bloom_filter(
            keyed_df, filter_keys, [ROW_KEY], broadcast_limit
        )
        joined_df = _shuffle_hash_join(candidates_df, filter_keys, how)
        return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df

    result_df = filter_by_keys(affected_keys.select(ROW_KEY), "left_anti")
    duplicate_keys = affected_keys.where("stays").select(ROW_KEY)
    if not duplicate_keys.isEmpty():
        result_df = result_df.unionByName(
            keep_first(
                filter_by_keys(duplicate_keys, "left_semi"),
                [ROW_KEY],
                tiebreakers or [ROW_KEY],
            )
        )
    return result_df.select(*aliases).toDF(*docs.columns)


def _shuffle_hash_join(df: DataFrame, filter_keys: DataFrame, how: str) -> DataFrame:
    df, filter_keys = copartition_by_keys([df, filter_keys], [ROW_KEY])
    return df.join(filter_keys.hint("shuffle_hash"), ROW_KEY, how)
