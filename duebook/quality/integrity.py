"""Integrity checks for inconsistencies that Silver's row-level validation does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.domain import PAID_UP_STATUSES
from duebook.functions.money import amount_or_zero
from duebook.operators.cash import payments_sum
from duebook.operators.frames import create_literal_df, union_by_name
from duebook.operators.joins import lookup_join
from duebook.quality.rejections import compute_cleaning_counts
from duebook.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    DEBTORS,
    MONEY_TOTAL,
    PAYMENTS,
    PTPS,
    SETTLEMENTS,
    Feed,
)
from duebook.session import run_concurrently
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import QUARANTINE, Lakehouse


def _failure_conditions() -> dict[Feed, dict[str, Column]]:
    """Return a mapping of check name to failure condition for each feed."""
    account = F.col("_context")
    balance = F.col("current_balance")
    return {
        ACCOUNTS: {
            "unknown_debtor": F.col("_context").isNull(),
            "negative_balance": balance < 0,
            "balance_grew": balance > F.col("original_balance"),
            "closed_with_balance": (balance > 0)
            & F.col("status").isin(*PAID_UP_STATUSES),
        },
        ACTIVITIES: {
            "contact_before_placement": F.col("activity_date")
            < account["placement_date"]
        },
        PAYMENTS: {
            "payment_before_placement": F.col("payment_date")
            < account["placement_date"]
        },
        PTPS: {"due_before_created": F.col("promised_date") < F.col("created_date")},
        SETTLEMENTS: {
            "balance_mismatch": F.col("original_balance") != account["original_balance"]
        },
    }


def _with_parent_context(book: Book, feed: Feed, placements: DataFrame) -> DataFrame:
    """Return a feed's clean rows with a ``_context`` column looked up from their parent table."""
    if feed is not ACCOUNTS:
        return lookup_join(book.well_formed(feed), placements, ["account_id"])
    debtors = book.raw(DEBTORS).groupBy("debtor_id").agg(F.lit(True).alias("_context"))
    return lookup_join(
        book.accounts, debtors, ["debtor_id"], "left", skew_from=book.raw(ACCOUNTS)
    )


def integrity_checks(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run eight integrity checks on the clean tables, and count checked and failed rows for each.

    Failing rows are quarantined with all their columns, once per failed check.
    """
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    placement = F.struct("placement_date", "original_balance").alias("_context")
    book.store_accounts()
    placements = book.identified_accounts.select("account_id", placement)
    checks_by_feed = _failure_conditions()

    def run_checks(feed: Feed) -> DataFrame:
        df = _with_parent_context(book, feed, placements)
        checks = checks_by_feed[feed]
        failed_checks = F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )
        failures = df.withColumn("check_name", F.explode(failed_checks)).drop(
            "_context"
        )
        return lakehouse.replace(
            QUARANTINE, f"{feed.name}_contradictions", failures
        ).select("check_name")

    failed_counts = (
        union_by_name(run_concurrently(spark, run_checks, checks_by_feed))
        .groupBy("check_name")
        .agg(F.count("*").alias("failed_rows"))
    )
    checked_counts = compute_cleaning_counts(book).withColumnRenamed(
        "clean_rows", "checked_rows"
    )
    check_names = [
        (feed.name, name) for feed, checks in checks_by_feed.items() for name in checks
    ]
    return (
        create_literal_df(spark, ["table_name", "check_name"], check_names)
        .join(checked_counts, "table_name")
        .join(failed_counts, "check_name", "left")
        .select("check_name", "checked_rows", "failed_rows")
        .fillna(0)
    )


def balance_reconciliation(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return accounts whose current balance does not reconcile with their payments and settlements.

    A settlement is full and final, so the expected balance is zero. Otherwise it is the original
    balance minus payments. A null balance is always reported as a mismatch.
    """
    book = open_book(spark, book_dir)
    cash_by_account = (
        book.well_formed_cash()
        .groupBy("account_id")
        .agg(
            payments_sum().alias("paid"), F.bool_or("is_settlement").alias("is_settled")
        )
    )
    expected = F.when(F.col("is_settled"), 0).otherwise(
        F.col("original_balance") - amount_or_zero("paid")
    )
    return (
        book.identified_accounts.join(cash_by_account, "account_id", "left")
        .select(
            "account_id",
            "status",
            "original_balance",
            "current_balance",
            amount_or_zero("paid").alias("payments_total"),
            expected.cast(MONEY_TOTAL).alias("expected_balance"),
            (F.col("current_balance") - expected).cast(MONEY_TOTAL).alias("difference"),
        )
        .filter(~F.col("difference").eqNullSafe(0))
    )
