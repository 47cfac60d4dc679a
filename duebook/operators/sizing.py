"""Scale shuffle partition counts with input size.

The session's shuffle partition count is fixed, and adaptive query execution (AQE) only lowers it, based on
compressed size. Each task's sort or hash table would therefore grow with the data until it spills. Tables
small enough for the session's parallelism keep Spark's defaults. These settings never affect results.
"""

import math
from collections.abc import Callable, Sequence
from statistics import fmean

from pyspark.sql import DataFrame

from duebook.operators.skew import HotKeys, needs_shuffle, get_shuffle_partitions
from duebook.sources.files import count_parquet_rows
from duebook.sources.scratch import materialize

ROWS_PER_TASK = 500_000

_MAX_SAMPLED_FOOTERS = 8


def stored_rows(rows: DataFrame) -> float:
    """Estimate the row count of the Parquet input files of ``rows`` by sampling their footers."""
    files = sorted(file for file in rows.inputFiles() if file.endswith(".parquet"))
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FOOTERS)]
    return len(files) * fmean(
        count_parquet_rows(rows.sparkSession, file) for file in sampled_files
    )


def estimate_num_partitions(*dfs: DataFrame, weight: float = 1) -> int | None:
    """Estimate the partition count for the combined inputs, or return None if Spark's default is enough.

    ``weight`` scales the stored row count, for steps that fan out rows or hold them compactly.
    """
    spark = dfs[0].sparkSession
    required = weight * sum(map(stored_rows, dfs)) / ROWS_PER_TASK
    shuffle_partitions = get_shuffle_partitions(spark)
    if required <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    return shuffle_partitions * math.ceil(required / shuffle_partitions)


def copartition_by_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], weight: float = 1
) -> list[DataFrame]:
    """Co-partition the DataFrames by ``keys`` when needed to bound partition size. Assumes no hot keys."""
    num_partitions = estimate_num_partitions(*dfs, weight=weight)
    return [
        df.repartition(num_partitions, *keys) if num_partitions else df for df in dfs
    ]


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], weight: float = 1
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` when needed to bound partition size. Assumes no hot keys."""
    return copartition_by_keys([rows], keys, weight)[0]


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    weight: float = 1,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``aggregate(rows)`` in tasks of bounded size. The aggregation must group by at least ``keys``.

    Non-hot keys are repartitioned before aggregation. Hot keys are pre-aggregated map-side, so only
    their partial aggregates are shuffled. See ``lookup_join`` for ``skew_from``.
    """
    num_partitions = estimate_num_partitions(rows, weight=weight)
    if not num_partitions:
        return aggregate(rows)
    hot_keys = HotKeys.measure(rows if skew_from is None else skew_from, keys)
    if not hot_keys:
        return aggregate(rows.repartition(num_partitions, *keys))
    rows = materialize(rows) if needs_shuffle(rows) else rows
    is_hot = hot_keys.is_hot()
    non_hot_rows = rows.filter(~is_hot).repartition(num_partitions, *keys)
    return aggregate(non_hot_rows).unionByName(aggregate(rows.filter(is_hot)))
