"""Detect a book's unmerged rows and split them into deliveries."""

from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.frames import union_by_name
from duebook.schemas import ACCOUNT_UPDATES, DATE
from duebook.sources.book import ASSUMED_METADATA_KEY, Book
from duebook.sources.files import join_path, read_json, write_json
from duebook.sources.lakehouse import LANDED, Lakehouse
from duebook.sources.versions import Version, commit_version, list_committed_versions

# Delivery id for a table's initial load from the clean accounts.
INITIAL_LOAD_ID = "opening-book"

_MANIFEST_FILE = "_manifest.json"


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return boundaries splitting a date or integer column into at most ``num_ranges`` equal-width ranges."""
    numeric_value = (
        F.unix_date(column) if df.schema[column].dataType == DATE else F.col(column)
    )
    low, high = df.agg(F.min(numeric_value), F.max(numeric_value)).first()
    return sorted(
        {
            low + (high - low) * step // num_ranges
            for step in range(1, num_ranges)
            if low != high
        }
    )


def split_by_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split all rows into disjoint ranges at the inclusive upper boundaries. Nulls go in the first range."""
    is_date = df.schema[column].dataType == DATE
    bounds = [
        F.date_from_unix_date(F.lit(value)) if is_date else F.lit(value)
        for value in boundaries
    ]
    above_bounds = [
        F.col(column).isNotNull() & (F.col(column) > bound) for bound in bounds
    ]
    return [
        df.filter(above_low & ~above_high)
        for above_low, above_high in pairwise(
            [F.lit(True), *above_bounds, F.lit(False)]
        )
    ]


def _file_fingerprint() -> Column:
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)


class Backlog:
    """Rows ingested from a feed, staged for merging in ranges of ``column``.

    Each ingestion is committed as a version with a manifest of the feed's files. If those files are
    unchanged, the next ingestion reads only new files. If the feed was rewritten or moved, it is diffed
    against the stored rows instead, preserving duplicates. ``column`` is never used as a high-water mark
    to detect processed rows. Deletes in the feed are not propagated.
    """

    def __init__(self, lakehouse: Lakehouse, name: str, column: str):
        self._spark = lakehouse.spark
        self._path = lakehouse.path(LANDED, f"{name}_intake")
        self._column = column

    def deliveries(
        self,
        feeds: Sequence[DataFrame],
        transform: Callable[..., DataFrame],
        max_deliveries: int,
        merged_ids: Collection[str],
    ) -> Iterator[tuple[str, DataFrame]]:
        """Ingest new rows from the raw ``feeds`` and yield the deliveries not in ``merged_ids``.

        ``transform`` combines the feeds into one DataFrame using row-level operations. Each version is
        split into at most ``max_deliveries`` deliveries with stable ids and contents, so a rerun resumes
        an interrupted run.
        """
        self._take_in(feeds, transform, max_deliveries)
        schema, merged_ids = transform(*feeds).schema, set(merged_ids)
        for version in list_committed_versions(self._spark, self._path):
            # Delivery ids count down to 0, so a single lookup shows whether a version is fully merged.
            prefix = f"intake-{version.sequence}-"
            if f"{prefix}0" in merged_ids:
                continue
            staged_df = self._spark.read.schema(schema).parquet(version.folder)
            splits = split_by_boundaries(
                staged_df, self._column, self._manifest(version)["cuts"]
            )
            delivery_ids = [
                f"{prefix}{remaining}" for remaining in reversed(range(len(splits)))
            ]
            yield from (
                (delivery_id, df)
                for delivery_id, df in zip(delivery_ids, splits)
                if delivery_id not in merged_ids
            )

    def _manifest(self, version: Version) -> dict:
        return read_json(self._spark, join_path(version.folder, _MANIFEST_FILE))

    def _take_in(
        self,
        feeds: Sequence[DataFrame],
        transform: Callable[..., DataFrame],
        max_deliveries: int,
    ) -> None:
        versions = list_committed_versions(self._spark, self._path)
        seen_files = set(self._manifest(versions[-1])["files"]) if versions else set()
        files_df = union_by_name(
            feed.select(_file_fingerprint().alias("file")) for feed in feeds
        ).distinct()
        files = {file for (file,) in files_df.collect()}
        if files == seen_files:
            return
        if seen_files < files:
            new_df = transform(
                *(
                    feed.filter(_file_fingerprint().isin(sorted(files - seen_files)))
                    for feed in feeds
                )
            )
        else:
            new_df = self._beyond(transform(*feeds), versions)

        def write_version(version: Version) -> None:
            new_df.write.parquet(version.folder)
            boundaries = compute_range_boundaries(
                self._spark.read.schema(new_df.schema).parquet(version.folder),
                self._column,
                max_deliveries,
            )
            manifest = {"files": sorted(files), "cuts": boundaries}
            write_json(self._spark, join_path(version.folder, _MANIFEST_FILE), manifest)

        commit_version(self._spark, self._path, "", write_version)

    def _beyond(self, df: DataFrame, versions: Sequence[Version]) -> DataFrame:
        ingested_df = self._spark.read.schema(df.schema).parquet(
            *(version.folder for version in versions)
        )
        if not df.schema[self._column].metadata.get(ASSUMED_METADATA_KEY):
            return df.exceptAll(ingested_df)
        # An imputed date changes on every load of the feed, so exclude it when detecting new rows.
        latest_date = df.agg(F.max(self._column)).first()[0]
        new_df = df.drop(self._column).exceptAll(ingested_df.drop(self._column))
        return new_df.withColumn(self._column, F.lit(latest_date)).to(df.schema)


def iter_pending_updates(
    book: Book, lakehouse: Lakehouse, max_deliveries: int, merged_ids: Collection[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Iterate over a book's account update deliveries that are not in ``merged_ids``, in arrival order."""
    return Backlog(lakehouse, ACCOUNT_UPDATES.name, "src_order").deliveries(
        [book.raw(ACCOUNT_UPDATES)],
        lambda updates: updates.select(*ACCOUNT_UPDATES.schema.names),
        max_deliveries,
        merged_ids,
    )
