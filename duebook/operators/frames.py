"""Helpers for unioning DataFrames and for reports that must include empty groups."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_column_name(name: str) -> str:
    """Backtick-quote a column name that may contain any character, such as one from a file header."""
    return "`" + name.replace("`", "``") + "`"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    This library implements full outer joins of aggregates as a union followed by a group-by, which
    needs one shuffle and treats null keys as equal.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame of literal rows. Uses Arrow so that execution needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )


def labels(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per label, to union with facts so that every label appears as a group."""
    return create_literal_df(spark, [column], [(value,) for value in values])


def build_date_spine(
    spark: SparkSession, column: str, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day from ``first_day`` to ``last_day``, inclusive."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(column)
    )
