"""Helpers for writing small books (one Parquet table per feed) from inline test rows."""

import uuid
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.schemas import ACCOUNT_UPDATES, DATE, LANDING_LINES, MONEY, RAW_FEEDS, Feed

ALL_FEEDS = (*RAW_FEEDS, ACCOUNT_UPDATES, LANDING_LINES)
FILES_PER_TABLE = 3

_CONVERSIONS = {MONEY: Decimal, DATE: date.fromisoformat}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def to_arrow(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema. Ingestion metadata gets defaults; other missing columns are null."""

    def normalize_row(position: int, row: dict) -> dict:
        row = {"src_order": position, "landed_date": "2026-01-01"} | row
        for field in feed.schema:
            if row.get(field.name) is not None and field.dataType in _CONVERSIONS:
                row[field.name] = _CONVERSIONS[field.dataType](str(row[field.name]))
        return row

    normalized_rows = [
        normalize_row(position, row) for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(normalized_rows, to_arrow_schema(feed.schema))


def create_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the feed's schema."""
    return spark.createDataFrame(to_arrow(feed, rows), feed.schema)


def write_book(folder: Path, **tables: list[dict]) -> str:
    """Write a book with one multi-file Parquet table per feed. Omitted feeds are written as empty tables."""
    for feed in ALL_FEEDS:
        arrow_table = to_arrow(feed, tables.pop(feed.name, []))
        table_dir = folder / f"{feed.name}.parquet"
        table_dir.mkdir(parents=True)
        rows_per_file = arrow_table.num_rows // FILES_PER_TABLE + 1
        for i in range(FILES_PER_TABLE):
            pq.write_table(
                arrow_table.slice(i * rows_per_file, rows_per_file),
                table_dir / f"part-{i}.parquet",
            )
    assert not tables, f"unknown feeds: {list(tables)}"
    return str(folder)


def write_landing_file(folder: Path | str, feed: Feed, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in the feed's landing directory."""
    feed_dir = Path(folder) / feed.name
    feed_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename atomically so a running stream never reads a partial file.
    pq.write_table(to_arrow(feed, rows), feed_dir / "_landing")
    (feed_dir / "_landing").rename(feed_dir / f"{uuid.uuid4().hex}.parquet")
