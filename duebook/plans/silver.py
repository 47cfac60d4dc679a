"""Silver layer: validated, deduplicated accounts and the facts that reference them.

Each job overwrites one Silver table under ``output_dir``, logs the clean and rejected row counts,
and returns the table's declared columns. Any extra source columns are also stored.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.cleaning import clean_accounts, clean_facts
from duebook.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    PAYMENTS,
    PTPS,
    SETTLEMENTS,
    FactFeed,
    Feed,
)
from duebook.session import run_concurrently
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import SILVER, Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTable:
    """A published Silver table. Its clean and rejected counts sum to the raw row count."""

    rows: DataFrame
    clean: int
    rejected: int


def publish_silver(book: Book, lakehouse: Lakehouse, feed: Feed) -> SilverTable:
    """Clean one feed of the book and overwrite its Silver table."""
    raw_df = book.raw(feed)
    if isinstance(feed, FactFeed):
        clean_df = clean_facts(feed, raw_df, book.account_ids)
    else:
        clean_df = clean_accounts(raw_df)
    silver_df = lakehouse.replace(SILVER, feed.silver_table, clean_df)
    n_raw, n_clean = run_concurrently(
        book.spark, lambda df: df.count(), [raw_df, silver_df]
    )
    log.info("%s: %d clean, %d rejected", feed.name, n_clean, n_raw - n_clean)
    return SilverTable(silver_df, n_clean, n_raw - n_clean)


def _replace_silver_table(
    book_dir: str, lakehouse: Lakehouse, feed: Feed, *derived_columns: str
) -> DataFrame:
    table = publish_silver(open_book(lakehouse.spark, book_dir), lakehouse, feed)
    return table.rows.select(*feed.schema.names, *derived_columns)


def silver_accounts(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish each account's first row with a positive balance, adding ``recovery_pct``."""
    return _replace_silver_table(
        book_dir, Lakehouse(spark, output_dir, file_format), ACCOUNTS, "recovery_pct"
    )


def silver_activities(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish contact attempts on clean accounts."""
    return _replace_silver_table(
        book_dir, Lakehouse(spark, output_dir, file_format), ACTIVITIES
    )


def silver_ptps(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish promises to pay with a positive amount on clean accounts."""
    return _replace_silver_table(
        book_dir, Lakehouse(spark, output_dir, file_format), PTPS
    )


def silver_payments(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish payments with a positive amount on clean accounts."""
    return _replace_silver_table(
        book_dir, Lakehouse(spark, output_dir, file_format), PAYMENTS
    )


def silver_settlements(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet"
) -> DataFrame:
    """Publish settlements with a positive amount on clean accounts."""
    return _replace_silver_table(
        book_dir, Lakehouse(spark, output_dir, file_format), SETTLEMENTS
    )


def valid_account_ids(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the distinct valid account ids, for referential integrity checks on other feeds."""
    return open_book(spark, book_dir).account_ids.distinct()
