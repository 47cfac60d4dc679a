"""Shared sources, checkpointing and query lifecycle management for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from duebook.operators.cleaning import (
    select_valid_account_ids,
    filter_well_formed_facts,
)
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.skew import fits_broadcast
from duebook.schemas import STRING, FactFeed, Feed, build_schema
from duebook.sources.csv_files import STRICT_READ_OPTIONS, apply_types
from duebook.sources.deliveries import DeliveryLog
from duebook.sources.files import delete_on_exit, join_path, make_folder
from duebook.sources.lakehouse import STATE, Lakehouse


@dataclass(frozen=True)
class LandingZone:
    """A directory where complete files arrive under ``<feed>/``, each with all of its feed's columns."""

    folder: str
    file_format: str = "parquet"
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a feed as a stream, oldest file first. The feed does not need to have any files yet."""
        make_folder(spark, join_path(self.folder, feed.name))
        reader = spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self._load(reader, feed)

    def streams(self, spark: SparkSession, *feeds: Feed) -> DataFrame:
        """Union several feeds into one stream so that they share a checkpoint. See ``rows_of``."""
        return union_by_name(
            self.stream(spark, feed).withColumn("_feed", F.lit(feed.name))
            for feed in feeds
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        path = join_path(self.folder, feed.name)
        if self.file_format != "csv":
            return reader.load(path, self.file_format, feed.schema)
        string_schema = build_schema(**dict.fromkeys(feed.schema.names, STRING))
        return apply_types(
            reader.load(path, "csv", string_schema, **STRICT_READ_OPTIONS), feed.schema
        )


def rows_of(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a micro-batch of ``LandingZone.streams``."""
    return batch_df.filter(F.col("_feed") == feed.name).select(*feed.schema.names)


def build_delivery_writer(
    rows: DataFrame, process_batch: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch`` with an ID stable across replays."""
    return rows.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. Unlike a scratch table, this leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class KnownAccounts:
    """Lookup of valid account IDs, used to validate a stream's fact rows.

    A small ID set is broadcast to each batch. A large one is deduplicated, bucketed and written once,
    and each batch reads only the buckets it references. Skewed account keys are detected per batch.
    """

    def __init__(self, lakehouse: Lakehouse, accounts: DataFrame):
        self._ids = select_valid_account_ids(accounts)
        self._stored = None
        if not fits_broadcast(self._ids):
            scratch = Lakehouse(lakehouse.spark)
            bucket = lakehouse.bucket("account_id")
            self._stored = DeliveryLog(
                scratch, STATE, "account_ids", self._ids.schema, part=bucket
            )
            self._stored.append("all", self._ids.distinct())
            delete_on_exit(scratch.spark, scratch.root)

    def clean(self, feed: FactFeed, facts: DataFrame) -> DataFrame:
        """Return the well-formed fact rows that reference a valid account."""
        return self._join(filter_well_formed_facts(feed, facts), "left_semi")

    def orphans(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows that do not reference a valid account."""
        return self._join(facts, "left_anti")

    def _join(self, facts: DataFrame, how: str) -> DataFrame:
        account_ids = (
            self._ids
            if self._stored is None
            else self._stored.read(self._stored.parts_of(facts))
        )
        return lookup_join(facts, account_ids, ["account_id"], how)


class StreamJob(ABC):
    """Base class for jobs that run one or more streaming queries from a landing zone into a lakehouse."""

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse):
        self.spark = lakehouse.spark
        self.landing = landing
        self.lakehouse = lakehouse
        self._run_ids: set[str] = set()

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all data processed so far from the job's tables."""

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries, polling for new files every ``interval`` until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process the files that have landed since the last run, then stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def is_running(self) -> bool:
        """Return whether any query started by this instance is still active."""
        return any(query.runId in self._run_ids for query in self.spark.streams.active)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return self.lakehouse.path(STATE, f"{name}_checkpoint")

    def _start(self, **trigger_options: str | bool) -> list[StreamingQuery]:
        queries = [
            writer.trigger(**trigger_options).start(
                checkpointLocation=self.checkpoint(name)
            )
            for name, writer in self.writers().items()
        ]
        self._run_ids = {query.runId for query in queries}
        return queries
