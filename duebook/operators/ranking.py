"""Top-N selection and deduplication per group.

Spark optimizes a filter on ``row_number`` into a window group limit applied both before and after the
shuffle. Even for a heavily skewed key, each task therefore shuffles only its top rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``."""
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(F.col(rank_column) <= n)
    return top_rows.withColumn(rank_column, F.col(rank_column).cast("bigint"))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Null keys form one group."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    return keep_first(df, keys, [F.desc_nulls_last(column) for column in order_by])
