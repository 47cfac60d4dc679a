"""Ingestion jobs for landed CSV files, in which any line may be malformed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.csv_text import narrowest_type, null_if_token
from duebook.operators.cleaning import deduplicate_valid_accounts
from duebook.schemas import ACCOUNTS, LANDING_LINES, PAYMENTS, RAW_FEEDS, Feed
from duebook.session import run_concurrently
from duebook.sources import landing
from duebook.sources.book import open_book
from duebook.sources.lakehouse import LANDED, QUARANTINE, Lakehouse

log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed and ``fail_on_malformed`` is set."""


def _parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    declared_columns = [field.name for field in feed.business_fields]
    return landing.parse_lines(
        lines.filter(F.col("feed") == feed.name), only=declared_columns
    )


def csv_payments_read(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    fail_on_malformed: bool = False,
) -> DataFrame:
    """Read the landed payment files into typed rows, matching columns by name.

    Malformed lines are quarantined, or fail the job if ``fail_on_malformed`` is set. The rows are
    not cleaned: duplicates, refunds and unknown accounts are all retained.
    """
    parsed = _parse_feed(open_book(spark, book_dir).raw(LANDING_LINES), PAYMENTS)
    malformed = landing.get_malformed_lines(parsed)
    if fail_on_malformed and (line := malformed.orderBy(*landing.LINE_KEY).first()):
        raise MalformedLineError(
            f"{line.file_name}, line {line.line_no}: {line.reason}"
        )
    Lakehouse(spark, output_dir).replace(QUARANTINE, "payment_lines", malformed)
    return landing.get_typed_records(parsed, PAYMENTS).drop("other_columns")


def csv_accounts_first_valid(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate account files, keeping the first valid row by file name, then line number."""
    parsed = _parse_feed(open_book(spark, book_dir).raw(LANDING_LINES), ACCOUNTS)
    records = landing.get_typed_records(parsed, ACCOUNTS)
    accounts = Lakehouse(spark, output_dir).replace(
        LANDED,
        ACCOUNTS.silver_table,
        deduplicate_valid_accounts(records, landing.LINE_KEY),
    )
    n_lines, n_records, n_clean = run_concurrently(
        spark, lambda df: df.count(), [parsed, records, accounts]
    )
    log.info(
        "account files: %d malformed, %d rejected, %d clean",
        n_lines - n_records,
        n_records - n_clean,
        n_clean,
    )
    return accounts.drop("other_columns")


def csv_quarantine(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each landed record to its feed's typed table, or quarantine it with a reason.

    Well-formed records from a feed without a schema are stored as text in ``unknown_feeds`` to
    avoid data loss. Returns the quarantined lines.
    """
    lakehouse = Lakehouse(spark, output_dir)
    parsed = landing.parse_lines(open_book(spark, book_dir).raw(LANDING_LINES))
    tables = [
        (QUARANTINE, LANDING_LINES.name, landing.get_malformed_lines(parsed)),
        *(
            (LANDED, feed.name, landing.get_typed_records(parsed, feed))
            for feed in RAW_FEEDS
        ),
        (LANDED, "unknown_feeds", landing.get_untyped_records(parsed, RAW_FEEDS)),
    ]
    quarantined, *_ = run_concurrently(
        spark, lambda table: lakehouse.replace(*table), tables
    )
    return quarantined


def csv_schema_inference(spark: SparkSession, book_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each landed file.

    Comparing a feed's files reveals schema drift. A column without values defaults to string.
    """
    lines = open_book(spark, book_dir).raw(LANDING_LINES)
    headers = landing.parse_file_headers(lines)
    valid_fields = F.when(F.col("reason").isNull(), F.col("fields"))
    value = null_if_token(F.col("text"))
    column_stats = (
        landing.split_records(lines, headers)
        .select(*landing.FILE_KEY, F.posexplode(valid_fields).alias("index", "text"))
        .groupBy(*landing.FILE_KEY, (F.col("index") + 1).alias("position"))
        .agg(
            F.count(value).alias("filled_values"),
            narrowest_type(value).alias("inferred_type"),
        )
    )
    header_columns = headers.select(
        *landing.FILE_KEY, F.explode("columns").alias("column_name", "position")
    )
    return header_columns.join(
        column_stats, [*landing.FILE_KEY, "position"], "left"
    ).select(
        *landing.FILE_KEY,
        "column_name",
        F.col("position").cast("bigint"),
        F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
    )
