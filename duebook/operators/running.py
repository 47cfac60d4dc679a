"""Running totals and exact medians over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.skew import HotKeys, get_shuffle_partitions
from duebook.sources.scratch import materialize


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_column: str,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column``: the running sum of ``value`` per key, including the current row.

    Non-hot keys use a regular window. A window would sort a hot key, or the whole table if ``keys``
    is empty, in a single task, so those cases use range partitioning instead. Ties in ``order_by``
    are ordered arbitrarily. See ``lookup_join`` for ``skew_from``.
    """
    with_value = df.withColumn("_value", F.coalesce(value, F.lit(0)))
    if not keys:
        summed = _range_partitioned_running_sum(with_value, keys, order_by)
    elif hot_keys := HotKeys.measure(df if skew_from is None else skew_from, keys):
        is_hot = hot_keys.is_hot()
        summed = union_by_name(
            [
                _window_running_sum(with_value.filter(~is_hot), keys, order_by),
                _range_partitioned_running_sum(
                    with_value.filter(is_hot), keys, order_by
                ),
            ]
        )
    else:
        summed = _window_running_sum(with_value, keys, order_by)
    return summed.select(*df.columns, F.col("_sum").alias(output_column))


def _window_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("_sum", F.sum("_value").over(window))


def _range_partitioned_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Compute running sums within evenly sized range partitions, then add the preceding partitions' totals."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # The input partition id breaks ties, so even exact duplicates can be split. Range boundaries are
    # sampled, so materialize the result: both reads below must see the same partitions.
    partitioned = materialize(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            F.struct(*partition_keys).alias("_piece"),
            F.sum("_total").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        _window_running_sum(
            partitioned.repartition(num_partitions, *partition_keys),
            partition_keys,
            order_by,
        )
        .join(
            F.broadcast(offsets), F.struct(*partition_keys) == F.col("_piece"), "left"
        )
        .withColumn("_sum", F.col("_sum") + F.coalesce("_carried", F.lit(0)))
    )


def histogram_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    output_column: str,
) -> DataFrame:
    """Compute the exact median per key from a histogram of value counts.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median`` holds
    all of a group's distinct values in one task's memory; this ranks them with a running count instead.
    """
    value_counts = histogram.filter(F.col(value_column).isNotNull()).select(
        *keys, value_column, count_column
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum(count_column).alias("_size"))
    with_size = lookup_join(value_counts, group_sizes, keys, nulls_match=True)
    ranked = with_running_sum(
        with_size,
        keys,
        [value_column],
        F.col(count_column),
        "_last_rank",
        skew_from=value_counts,
    )
    last_rank = F.col("_last_rank")
    group_size = F.col("_size")
    is_median_bin = (2 * last_rank >= group_size) & (
        2 * (last_rank - F.col(count_column)) <= group_size
    )
    return (
        ranked.filter(is_median_bin)
        .groupBy(*keys)
        .agg(F.avg(value_column).alias(output_column))
    )
