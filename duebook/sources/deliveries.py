"""Incrementally written Parquet tables with exactly-once semantics per delivery.

A delivery is any batch with a stable ID, such as a daily extract or a streaming micro-batch. Each is
committed as a separate version labelled with that ID, so writes are idempotent and interrupted writes
are never visible to readers.

Two optimizations keep the cost of a delivery roughly proportional to its size. First, a table can be
partitioned by an integer, such as a hash bucket or a month, so only affected partitions are read. Keyed
tables are also sorted within partitions, so row groups outside the delivery's key range are skipped.
Second, tiered compaction merges versions of similar age, so both the number of directories to read and
write amplification grow logarithmically with the number of deliveries.
"""

from collections.abc import Callable, Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.frames import union_by_name
from duebook.operators.joins import plain_join, semi_join
from duebook.operators.ranking import keep_last
from duebook.schemas import LONG, build_schema
from duebook.sources.files import join_path, list_names
from duebook.sources.lakehouse import Lakehouse
from duebook.sources.versions import Version, commit_version, list_committed_versions

# A compacted version's label holds this tag, its compaction level and the first version it replaces.
_COMPACTED_TAG = "@compacted"


def _get_compaction_level(version: Version) -> int:
    """Return a version's compaction level, which is 0 for an uncompacted delivery."""
    return (
        int(version.label.split()[1]) if version.label.startswith(_COMPACTED_TAG) else 0
    )


def _get_active_versions(versions: Sequence[Version]) -> list[Version]:
    """Return the versions that have not been superseded by compaction."""
    active = []
    for version in versions:
        while (
            _get_compaction_level(version)
            and active
            and active[-1].sequence >= int(version.label.split()[2])
        ):
            active.pop()
        active.append(version)
    return active


class DeliveryLog:
    """An append-only table of all committed deliveries, optionally partitioned by ``part``."""

    def __init__(
        self,
        lakehouse: Lakehouse,
        layer: str,
        table: str,
        schema: StructType,
        *,
        part: Column | None = None,
        compact_every: int = 8,
    ):
        self.spark: SparkSession = lakehouse.spark
        self.path = lakehouse.path(layer, table)
        self.schema = schema
        self._stored_schema = build_schema(*schema, _sequence=LONG)
        self._part = None if part is None else F.coalesce(part, F.lit(0))
        self._compact_every = compact_every

    def deliveries(self) -> list[str]:
        """Return the IDs of the committed deliveries, oldest first."""
        return [
            version.label
            for version in self._versions()
            if not _get_compaction_level(version)
        ]

    def append(self, delivery_id: str, df: DataFrame) -> DataFrame:
        """Write ``df`` in the table's schema unless the delivery already exists, and return its stored rows."""
        versions = self._versions()
        committed = next(
            (version for version in versions if version.label == delivery_id), None
        )
        if committed is None:
            committed = self._write(
                delivery_id,
                lambda sequence: df.withColumn("_sequence", F.lit(sequence)),
            )
            self._compact(_get_active_versions([*versions, committed]))
        return self._load([committed]).drop("_sequence")

    def read(self, parts: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later deliveries do not affect the result."""
        return self._current(
            self._load(_get_active_versions(self._versions()), parts)
        ).drop("_sequence")

    def parts_of(self, df: DataFrame) -> set[int] | None:
        """Return the distinct partition values of ``df``, or None if the table is not partitioned."""
        if self._part is None:
            return None
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def _versions(self) -> list[Version]:
        return list_committed_versions(self.spark, self.path)

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the stored rows that have not been superseded."""
        return df

    def _in_order(self, partitioned_df: DataFrame) -> DataFrame:
        """Return the rows in the order they should be written within each partition."""
        return partitioned_df

    def _compact(self, active: list[Version]) -> None:
        count = self._compact_every
        while len(active) >= count and _get_compaction_level(
            active[-count]
        ) <= _get_compaction_level(active[-1]):
            compacted_df = self._current(self._load(active[-count:])).hint("rebalance")
            label = f"{_COMPACTED_TAG} {_get_compaction_level(active[-1]) + 1} {active[-count].sequence}"
            active[-count:] = [self._write(label, lambda _, df=compacted_df: df)]

    def _write(self, label: str, build_df: Callable[[int], DataFrame]) -> Version:
        def write_version(version: Version) -> None:
            df = build_df(version.sequence).to(self._stored_schema)
            if self._part is None:
                df.write.parquet(version.folder)
            else:
                partitioned_df = df.withColumn("part", self._part).hint(
                    "rebalance", "part"
                )
                self._in_order(partitioned_df).write.parquet(
                    version.folder, partitionBy="part"
                )

        return commit_version(self.spark, self.path, label, write_version)

    def _load(
        self, versions: Sequence[Version], parts: Container[int] | None = None
    ) -> DataFrame:
        directories = [version.folder for version in versions]
        if parts is not None:
            directories = [
                path
                for directory in directories
                for path in self._part_folders(directory, parts)
            ]
        return self.spark.read.schema(self._stored_schema).parquet(
            *directories, recursiveFileLookup=True
        )

    def _part_folders(self, directory: str, parts: Container[int]) -> list[str]:
        names = [
            name
            for name in list_names(self.spark, directory)
            if name.startswith("part=")
        ]
        selected = [name for name in names if int(name.removeprefix("part=")) in parts]
        return (
            [directory]
            if selected == names
            else [join_path(directory, name) for name in selected]
        )


class UpsertTable(DeliveryLog):
    """A merge-on-read table in which a delivery's rows replace all earlier rows with the same ``keys``.

    Only changed keys are written. The partition expression ``part`` must depend only on the keys.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        layer: str,
        table: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        part: Column | None = None,
        compact_every: int = 8,
    ):
        super().__init__(
            lakehouse, layer, table, schema, part=part, compact_every=compact_every
        )
        self.keys = list(keys)

    def add(
        self,
        delivery_id: str,
        increments_df: DataFrame,
        **aggregators: Callable[[str], Column],
    ) -> DataFrame:
        """Merge increments into the per-key totals, once per delivery. Intended for small partitions.

        Columns are summed unless ``aggregators`` specifies a different aggregate function.
        """
        measures = [name for name in self.schema.names if name not in self.keys]
        aggregates = [
            aggregators.get(name, F.sum)(name).alias(name) for name in measures
        ]
        combined_df = union_by_name(
            [
                self.read(self.parts_of(increments_df)),
                increments_df.withColumn("_is_new", F.lit(True)),
            ]
        )
        totals_df = combined_df.groupBy(*self.keys).agg(
            *aggregates, F.bool_or("_is_new").alias("_is_touched")
        )
        return self.append(delivery_id, totals_df.filter("_is_touched"))

    def changes(self) -> DataFrame:
        """Return the rows of all deliveries, including superseded rows."""
        return self._load(
            [
                version
                for version in self._versions()
                if not _get_compaction_level(version)
            ]
        ).drop("_sequence")

    def matching(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match ``df`` on ``keys``, which defaults to all of the table's keys.

        The scan is pruned to the partitions and key range of ``df``. Filtering happens before ranking,
        so versions of unrelated keys are never ranked.
        """
        active = _get_active_versions(self._versions())
        if not active:
            return self.read().limit(0)
        keys = keys or self.keys
        leading_key = F.col(keys[0])
        partitions_agg = (
            F.lit(None) if self._part is None else F.collect_set(self._part)
        )
        affected_partitions, min_key, max_key, has_null = df.agg(
            partitions_agg,
            F.min(leading_key),
            F.max(leading_key),
            F.bool_or(leading_key.isNull()),
        ).first()
        in_range = leading_key.between(min_key, max_key)
        stored_df = self._load(active, affected_partitions and set(affected_partitions))
        stored_df = stored_df.filter(
            in_range | leading_key.isNull() if has_null else in_range
        )
        return self._current(semi_join(stored_df, df, keys, nulls_match=True)).drop(
            "_sequence"
        )

    def newer_rows(self, df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
        """Return the latest row per key in ``df`` if it is newer than the stored row. Nulls sort lowest.

        Each row includes the row it supersedes in the ``previous`` struct, which is null for a new key.
        """
        previous_df = self.matching(df).select(
            *self.keys, F.struct("*").alias("previous")
        )
        joined_df = plain_join(
            keep_last(df, self.keys, order_columns),
            previous_df,
            self.keys,
            "left",
            nulls_match=True,
        )
        previous_sort_key = F.struct(
            *(f"previous.{column}" for column in order_columns)
        )
        return joined_df.filter(
            F.col("previous").isNull() | (F.struct(*order_columns) > previous_sort_key)
        )

    def _in_order(self, partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions("part", *self.keys)

    def _current(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_sequence"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
