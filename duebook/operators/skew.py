"""Detect and salt hot keys, which have too many rows for one task.

A suspense account, a placeholder debtor or a null id can make up a large share of a table. Adaptive
query execution (AQE) handles such skew only when a join reads directly from two shuffles. It does not
when one side is deduplicated first, as the accounts are, and it never splits a window partition. This
package's joins and windows therefore detect hot keys and handle them separately, at no cost to other keys.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from duebook.sources.files import count_parquet_rows

SALT_COLUMN = "_salt"

# Sampling only determines which keys are treated as hot. It never affects results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5

# A key is hot if its row count exceeds the average shuffle partition size divided by this factor.
SPLITS_PER_PARTITION = 4

# Estimated size of a broadcast row containing one short string key.
BROADCAST_KEY_BYTES = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Steps that redistribute a hot key request this count explicitly. Duplicates compress so well that
    AQE, which uses byte size, would otherwise coalesce their partitions back into one task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_slots(spark: SparkSession) -> int:
    """Estimate the session's intended number of concurrent tasks, even before its executors start."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return how many narrow rows fit within the broadcast threshold, or 0 if broadcasts are disabled."""
    return max(_get_broadcast_threshold(spark), 0) // BROADCAST_KEY_BYTES


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``. For a file scan, its estimate uses file size."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(df.sparkSession)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the optimized plan of ``df`` contains an aggregate, join or window."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.search(r"(?m)^\W*(Aggregate|Join|Window) ", plan) is not None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold by both estimated size and row count times key width.

    Millions of consecutive ids can compress into a deceptively small file. Parquet footers are usually
    enough to confirm a low row count; otherwise this falls back to ``count()``.
    """
    if not is_auto_broadcastable(df):
        return False
    spark, files = df.sparkSession, df.inputFiles()
    max_rows = get_broadcast_row_limit(spark)
    has_footers = files and all(file.endswith(".parquet") for file in files)
    return (
        has_footers
        and sum(count_parquet_rows(spark, file) for file in files) <= max_rows
    ) or df.count() <= max_rows


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot key values, grouped by the number of salt buckets each one needs."""

    key_types: dict[str, DataType]
    hashes_by_pieces: dict[int, list[int]] = field(default_factory=dict)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot keys of ``df`` by sampling its key columns.

        A table small enough to broadcast cannot overload a task and is not sampled. Only a few keys
        per shuffle partition can exceed the threshold, which bounds the rows collected to the driver.
        """
        key_types = {key: df.schema[key].dataType for key in keys}
        if is_auto_broadcastable(df):
            return cls(key_types)
        total_buckets = get_shuffle_partitions(df.sparkSession) * SPLITS_PER_PARTITION
        counts = (
            df.select(*keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .select(F.xxhash64(*keys).alias("key_hash"))
            .rollup("key_hash")
            .agg(F.count("*").alias("sampled"))
            .filter(F.col("sampled") >= MIN_SAMPLED_ROWS)
            .orderBy(F.desc("sampled"), F.asc_nulls_first("key_hash"))
            .take(total_buckets + 1)
        )
        hashes_by_bucket_count = defaultdict(list)
        # The first row is the rollup's grand total.
        for key_hash, sample_count in counts[1:]:
            num_buckets = total_buckets * sample_count / counts[0].sampled
            if num_buckets > 1:
                hashes_by_bucket_count[2 ** math.ceil(math.log2(num_buckets))].append(
                    key_hash
                )
        return cls(key_types, dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It is never null."""
        return self._key_hash().isin(
            [
                key_hash
                for hashes in self.hashes_by_pieces.values()
                for key_hash in hashes
            ]
        )

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return list(self.key_types)

    @property
    def salted_keys(self) -> list[str]:
        """The columns to partition by after ``salt`` and ``replicate``."""
        return [*self.keys, SALT_COLUMN] if self else self.keys

    def salt(self, df: DataFrame) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets.

        The salt is derived from the input partition id. This separates even exact duplicates, and a
        task retried after an executor failure assigns the same salts.
        """
        return (
            df.withColumn(SALT_COLUMN, F.spark_partition_id() % self._pieces())
            if self
            else df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets. ``df`` must have few rows per key."""
        if not self:
            return df
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def _key_hash(self) -> Column:
        # Cast so that equal keys hash identically, even if a table stores them in a wider or narrower type.
        return F.xxhash64(
            *(
                F.col(key).try_cast(data_type)
                for key, data_type in self.key_types.items()
            )
        )

    def _pieces(self) -> Column:
        key_hash = self._key_hash()
        bucket_counts = [
            F.when(key_hash.isin(hashes), count)
            for count, hashes in self.hashes_by_pieces.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))
