"""Compute each row's position within its source file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.joins import lookup_join
from duebook.sources.scratch import UNCOMPRESSED_OPTIONS, materialize


def with_file_positions(scan_df: DataFrame) -> DataFrame:
    """Add the source path (``_file``) and 1-based row number (``_row_in_file``) to a file scan.

    Spark packs file splits into tasks by size, so row IDs follow file order only within a split. A
    cumulative sum of per-split row counts gives each split's offset without sorting the data rows.
    """
    split_keys = ["_file", "_split_start"]
    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_split_start": F.col("_metadata.file_block_start"),
        "_row_id": F.monotonically_increasing_id(),
    }
    # Split boundaries depend on the executors available at scan time, so scan the files only once.
    tagged_df = materialize(scan_df.withColumns(position_cols))
    cumulative_window = Window.partitionBy("_file").orderBy("_split_start")
    offsets_df = (
        tagged_df.groupBy(*split_keys)
        .agg(F.count("*").alias("rows"), F.max("_row_id").alias("last_id"))
        .select(
            *split_keys,
            (F.sum("rows").over(cumulative_window) - F.col("last_id")).alias("_shift")
        )
    )
    joined_df = lookup_join(
        tagged_df, materialize(offsets_df, UNCOMPRESSED_OPTIONS), split_keys
    )
    numbered_df = joined_df.withColumn(
        "_row_in_file", F.col("_shift") + F.col("_row_id")
    )
    return numbered_df.drop("_split_start", "_row_id", "_shift")
