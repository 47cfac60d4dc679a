"""Silver rejection reasons. Each raw row gets one verdict: its first failed rule, or ``passed``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.schemas import ACCOUNTS, CLEANED_FEEDS, FactFeed, Feed
from duebook.session import run_concurrently
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import GOLD, QUARANTINE, Lakehouse
from duebook.sources.scratch import materialize

PASSED = "passed"


def build_account_registry(accounts: DataFrame) -> DataFrame:
    """Return each distinct raw account id with the ``src_order`` of the row Silver keeps, if any."""
    valid_order = F.when(F.col("original_balance") > 0, F.col("src_order"))
    return accounts.groupBy("account_id").agg(
        F.lit(True).alias("_registered"), F.min(valid_order).alias("_kept_order")
    )


def _amount_rejection_reason(column: str) -> Column:
    return F.when(F.col(column).isNull(), "missing_amount").when(
        F.col(column) <= 0, "non_positive_amount"
    )


def _account_rejection_reason() -> Column:
    return (
        F.when(F.col("account_id").isNull(), "missing_account")
        .when(F.col("_registered").isNull(), "unknown_account")
        .when(F.col("_kept_order").isNull(), "rejected_account")
    )


def with_verdict(df: DataFrame, feed: Feed, registry: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to a feed's raw rows. It is ``passed`` exactly when Silver keeps the row."""
    if isinstance(feed, FactFeed):
        reasons = [
            _account_rejection_reason(),
            *(
                [_amount_rejection_reason(feed.amount_column)]
                if feed.amount_column
                else []
            ),
        ]
    else:
        is_duplicate = F.col("src_order") > F.col("_kept_order")
        reasons = [
            _amount_rejection_reason("original_balance"),
            F.when(is_duplicate, "duplicate_id"),
        ]
    joined = lookup_join(df, registry, ["account_id"], "left", nulls_match=True)
    verdict = F.coalesce(*reasons, F.lit(PASSED))
    return joined.withColumn("verdict", verdict).drop("_registered", "_kept_order")


def _table_name(feed: Feed) -> Column:
    return F.lit(feed.name).alias("table_name")


def data_quality_report(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected row with its verdict, and publish each verdict's share per table."""
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    registry = materialize(build_account_registry(book.raw(ACCOUNTS)))

    def quarantine_rejected(feed: Feed) -> DataFrame:
        rejected_df = with_verdict(book.raw(feed), feed, registry).filter(
            F.col("verdict") != PASSED
        )
        return lakehouse.replace(QUARANTINE, feed.name, rejected_df).select(
            _table_name(feed), "verdict"
        )

    rejected_df = union_by_name(
        run_concurrently(spark, quarantine_rejected, CLEANED_FEEDS)
    )
    # Derive the passed count as raw minus quarantined to avoid validating every row again.
    raw_df = union_by_name(
        book.raw(feed).select(_table_name(feed)) for feed in CLEANED_FEEDS
    )
    count_deltas = union_by_name(
        [
            raw_df.withColumns({"verdict": F.lit(PASSED), "rows": F.lit(1)}),
            rejected_df.withColumns({"verdict": F.lit(PASSED), "rows": F.lit(-1)}),
            rejected_df.withColumn("rows", F.lit(1)),
        ]
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    report = (
        count_deltas.groupBy("table_name", "verdict")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn("share_pct", safe_divide(F.col("row_count") * 100, table_row_count))
    )
    return lakehouse.replace(GOLD, "data_quality_report", report)


def compute_cleaning_counts(book: Book) -> DataFrame:
    """Count the raw, clean and rejected rows for each Silver table without building it.

    All five tables are aggregated by account id in one shuffle, which also determines each id's validity.
    """

    def flag_positive_amounts(feed: Feed) -> DataFrame:
        amount_column = (
            feed.amount_column if isinstance(feed, FactFeed) else "original_balance"
        )
        is_positive = (
            F.lit(True)
            if amount_column is None
            else (F.col(amount_column) > 0).eqNullSafe(True)
        )
        return book.raw(feed).select("account_id", is_positive.alias(feed.name))

    def build_counts_struct(feed: Feed) -> Column:
        is_valid = F.col(f"{ACCOUNTS.name}_positive") > 0
        if isinstance(feed, FactFeed):
            clean_per_id = F.when(
                is_valid & F.col("account_id").isNotNull(),
                F.col(f"{feed.name}_positive"),
            )
        else:
            clean_per_id = F.when(is_valid, 1)
        n_raw = F.zeroifnull(F.sum(feed.name))
        n_clean = F.zeroifnull(F.sum(clean_per_id))
        return F.struct(
            _table_name(feed), n_raw.alias("raw_rows"), n_clean.alias("clean_rows")
        )

    return (
        union_by_name(map(flag_positive_amounts, CLEANED_FEEDS))
        .groupBy("account_id")
        .agg(
            *(F.count(feed.name).alias(feed.name) for feed in CLEANED_FEEDS),
            *(
                F.count_if(feed.name).alias(f"{feed.name}_positive")
                for feed in CLEANED_FEEDS
            ),
        )
        .agg(F.array(*map(build_counts_struct, CLEANED_FEEDS)).alias("tables"))
        .select(F.inline("tables"))
        .withColumn("rejected_rows", F.col("raw_rows") - F.col("clean_rows"))
    )


def rejection_counts(spark: SparkSession, book_dir: str) -> DataFrame:
    """Count the raw, clean and rejected rows of each table. A row failing several rules counts once."""
    return compute_cleaning_counts(open_book(spark, book_dir))


def orphan_rows(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return rows from all four fact feeds that match no clean account, with the rejection reason."""
    book = open_book(spark, book_dir)
    facts = book.raw_fact_index()
    return (
        lookup_join(
            facts, build_account_registry(book.raw(ACCOUNTS)), ["account_id"], "left"
        )
        .select(*facts.columns, _account_rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
