"""Reports on promises to pay (PTPs) and their fulfilment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import AS_OF, PROMISE_BROKEN, PROMISE_KEPT
from duebook.functions.money import money_sum, safe_divide
from duebook.functions.promises import is_broken, is_kept, is_resolved, status_as_of
from duebook.operators.allocation import allocate_payments
from duebook.operators.promises import has_period, with_paid_amount
from duebook.operators.running import with_running_sum
from duebook.schemas import MONEY, PAYMENTS, PTPS
from duebook.sources.book import open_book
from duebook.sources.scratch import materialize

_PTP_TERM_COLUMNS = [
    "ptp_id",
    "account_id",
    "created_date",
    "promised_date",
    "promised_amount",
]


def ptp_status_as_of(
    spark: SparkSession, book_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each promise's status on ``as_of``: pending if not yet due, otherwise the recorded status."""
    promises = open_book(spark, book_dir).clean(PTPS)
    return promises.select(
        "ptp_id",
        "account_id",
        "promised_date",
        "promised_amount",
        F.col("status").alias("recorded_status"),
        status_as_of(F.col("promised_date"), F.col("status"), as_of).alias(
            "status_as_of"
        ),
    )


def ptp_payment_match(
    spark: SparkSession, book_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each promise's recorded status against the payments made during its period.

    A payment counts in full toward every promise whose period contains it.
    """
    book = open_book(spark, book_dir)
    promises = (
        book.well_formed(PTPS).filter(has_period()).select(*_PTP_TERM_COLUMNS, "status")
    )
    derived_status = F.when(
        F.col("paid_amount") >= F.col("promised_amount"), PROMISE_KEPT
    ).otherwise(PROMISE_BROKEN)
    return (
        with_paid_amount(promises, book.well_formed(PAYMENTS), among=book.account_ids)
        .withColumn(
            "found_status", status_as_of(F.col("promised_date"), derived_status, as_of)
        )
        .withColumn("agrees", F.col("status").eqNullSafe(F.col("found_status")))
    )


def ptp_payment_allocation(spark: SparkSession, book_dir: str) -> DataFrame:
    """Allocate payments to each account's open promises, earliest due first, and compute shortfalls."""
    book = open_book(spark, book_dir)
    promises = materialize(
        book.clean(PTPS).filter(has_period()).select(*_PTP_TERM_COLUMNS)
    )
    shortfall = F.col("promised_amount") - F.col("allocated_amount")
    return allocate_payments(promises, book.well_formed(PAYMENTS)).withColumn(
        "shortfall", shortfall.cast(MONEY)
    )


def broken_ptp_streaks(
    spark: SparkSession, book_dir: str, *, min_streak: int = 2
) -> DataFrame:
    """Find accounts with at least ``min_streak`` consecutive broken promises.

    Uses gaps-and-islands over kept and broken promises only, ordered by due date. Each kept promise
    starts a new run, so the running count of kept promises serves as the run ID.
    """
    book = open_book(spark, book_dir)
    sort_columns = ["promised_date", "ptp_id", "status"]
    resolved_promises = book.well_formed(PTPS).filter(
        is_resolved() & F.col("promised_date").isNotNull()
    )
    runs = (
        with_running_sum(
            resolved_promises.select("account_id", *sort_columns),
            ["account_id"],
            sort_columns,
            is_kept().cast("int"),
            "run",
        )
        .groupBy("account_id", "run")
        .agg(
            F.count("*").alias("promises"),
            F.count_if(is_broken()).alias("streak"),
            F.min(F.when(is_broken(), F.col("promised_date"))).alias("start"),
        )
    )
    return (
        runs.groupBy("account_id")
        .agg(
            F.sum("promises").alias("resolved_promises"),
            F.max("streak").alias("longest_streak"),
            F.max_by("start", F.struct("streak", -F.col("run"))).alias("streak_start"),
            F.max_by("streak", "run").alias("current_streak"),
        )
        .filter(F.col("longest_streak") >= min_streak)
        .join(book.account_ids.distinct(), "account_id", "left_semi")
    )


def expected_ptp_cash(
    spark: SparkSession, book_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast daily cash from future promises using the historical kept rate of each age bucket."""
    book = open_book(spark, book_dir)
    promises = book.well_formed(PTPS).filter(F.col("promised_date").isNotNull())
    is_due = F.col("promised_date") <= as_of
    bucket_window = Window.partitionBy("debt_age_bucket")
    kept_rate = F.coalesce(
        safe_divide(
            F.sum("kept").over(bucket_window), F.sum("resolved").over(bucket_window)
        ),
        F.lit(0.0),
    )
    # Each bucket has one group per future due date, plus a null-date group for promises already due.
    return (
        book.with_account(promises, "debt_age_bucket")
        .groupBy(
            "debt_age_bucket",
            F.when(~is_due, F.col("promised_date")).alias("coming_day"),
        )
        .agg(
            F.count("*").alias("promises"),
            F.sum("promised_amount").alias("promised"),
            F.count_if(is_due & is_kept()).alias("kept"),
            F.count_if(is_due & is_resolved()).alias("resolved"),
        )
        .withColumn("kept_share", kept_rate)
        .filter(F.col("coming_day").isNotNull())
        .groupBy(F.col("coming_day").alias("promised_date"))
        .agg(
            F.sum("promises").alias("promises"),
            money_sum("promised").alias("promised_total"),
            F.sum(F.col("promised").cast("double") * F.col("kept_share")).alias(
                "expected_cash"
            ),
        )
    )
