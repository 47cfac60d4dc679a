"""Predict the probability that an account makes a payment in the next month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide
from duebook.models import learning
from duebook.operators.frames import union_by_name
from duebook.operators.sizing import aggregate_by_key, copartition_by_keys
from duebook.schemas import ACTIVITIES, PAYMENTS, PTPS
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import Lakehouse
from duebook.sources.scratch import materialize

_RECENCY_FEATURES = ("days_since_payment", "days_since_contact", "days_since_promise")
_COUNT_FEATURES = (
    "payments",
    "payments_last_quarter",
    "contacts_last_month",
    "promises_running",
)
FEATURES = (
    *learning.PLACEMENT_FEATURES,
    *_RECENCY_FEATURES,
    *_COUNT_FEATURES,
    "days_on_book",
    "share_paid",
)


def _history_before(month: Column, cut_off: date) -> Column:
    """Build a point-in-time aggregate of an account's facts that landed before ``month`` began.

    Promise status is excluded to avoid leakage, because it is updated in place after the row lands.
    ``seen_to_pay`` is the month's outcome as known at ``cut_off``.
    """
    has_landed = F.col("landed_date") < month

    def days_since(date_col: str) -> Column:
        return F.datediff(
            month,
            F.max(F.when(has_landed & (F.col(date_col) < month), F.col(date_col))),
        )

    def count_within(date_col: str, lookback_days: int) -> Column:
        return F.count_if(
            has_landed & F.datediff(month, date_col).between(1, lookback_days)
        )

    paid_in_month = (F.col("payment_date") >= month) & (
        F.col("payment_date") < F.add_months(month, 1)
    )
    return F.struct(
        days_since("payment_date").alias("days_since_payment"),
        days_since("activity_date").alias("days_since_contact"),
        days_since("created_date").alias("days_since_promise"),
        F.count(F.when(has_landed, F.col("amount"))).alias("payments"),
        count_within("payment_date", 92).alias("payments_last_quarter"),
        count_within("activity_date", 31).alias("contacts_last_month"),
        F.count_if(has_landed & (F.col("promised_date") >= month)).alias(
            "promises_running"
        ),
        F.sum(F.when(has_landed, F.col("amount"))).alias("cash"),
        (F.count_if(paid_in_month) > 0).alias("paid"),
        (F.count_if(paid_in_month & (F.col("landed_date") < cut_off)) > 0).alias(
            "seen_to_pay"
        ),
    )


def build_account_snapshots(
    book: Book, cut_off: date, months_back: Sequence[int] = (0,)
) -> DataFrame:
    """Build point-in-time ``FEATURES`` per account at each ``months_back`` offset before ``cut_off``.

    All snapshots are computed in a single aggregation of the facts and only then exploded into rows.
    """
    months = [F.add_months(F.lit(cut_off), -offset) for offset in months_back]
    history_agg = F.array(*(_history_before(month, cut_off) for month in months)).alias(
        "histories"
    )
    facts = union_by_name(
        book.well_formed(feed) for feed in (ACTIVITIES, PTPS, PAYMENTS)
    )
    histories = aggregate_by_key(
        facts, ["account_id"], lambda df: df.groupBy("account_id").agg(history_agg)
    )
    profiles, histories = copartition_by_keys(
        [learning.build_account_profiles(book), histories], ["account_id"]
    )
    history = F.col("histories")[F.col("snapshot")]
    return (
        profiles.join(histories, "account_id", "left")
        .select("*", F.posexplode(F.array(*months)).alias("snapshot", "month"))
        .filter(F.col("placement_date") < F.col("month"))
        .select(
            "account_id",
            "month",
            *learning.PLACEMENT_FEATURES,
            *(
                learning.log_bucket(history[name]).alias(name)
                for name in _RECENCY_FEATURES
            ),
            # To avoid leakage, an account with no facts must get the same counts as one with only later facts.
            *(
                learning.log_bucket(F.zeroifnull(history[name])).alias(name)
                for name in _COUNT_FEATURES
            ),
            learning.log_bucket(F.datediff("month", "placement_date")).alias(
                "days_on_book"
            ),
            learning.fraction_bucket(
                safe_divide(history["cash"], "original_balance")
            ).alias("share_paid"),
            *(
                history[label].eqNullSafe(True).alias(label)
                for label in ("paid", "seen_to_pay")
            ),
        )
    )


def payment_propensity(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: date = date(2026, 5, 1),
    training_months: int = 2,
) -> DataFrame:
    """Train on the months before ``cut_off`` and predict which accounts pay in the month starting then.

    Data that landed on or after ``cut_off`` does not affect the predictions. ``paid`` is the actual outcome.
    """
    snapshots = materialize(
        build_account_snapshots(
            open_book(spark, book_dir), cut_off, range(training_months + 1)
        )
    )
    model = learning.fit_share_model(
        snapshots.filter(F.col("month") < cut_off), FEATURES, "seen_to_pay"
    )
    predictions = learning.score(
        model, snapshots.filter(F.col("month") == cut_off), "pay_probability"
    )
    scored = materialize(predictions.select("account_id", "paid", "pay_probability"))
    metrics = learning.evaluate_predictions(scored, "paid", "pay_probability")
    learning.publish_model(
        Lakehouse(spark, output_dir), "payment_propensity", model, metrics
    )
    return scored
