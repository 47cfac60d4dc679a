"""Predict the probability that a promise to pay will be broken, as of the day it is made."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide
from duebook.functions.promises import LATEST_DUE_DAYS, is_broken, is_resolved
from duebook.models import learning
from duebook.operators.joins import lookup_join
from duebook.operators.promises import with_attributed_contact
from duebook.schemas import ACTIVITIES, PTPS
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import Lakehouse
from duebook.sources.scratch import materialize

FEATURES = (*learning.PLACEMENT_FEATURES, "channel", "share_of_balance", "time_to_pay")


def build_promise_features(book: Book) -> DataFrame:
    """Return the clean promises with their ``FEATURES``, all of which were known when the promise was made."""
    promises = book.well_formed(PTPS)
    profiles = learning.build_account_profiles(book).select(
        "account_id", "original_balance", *learning.PLACEMENT_FEATURES
    )
    attributed_promises = with_attributed_contact(
        promises, book.well_formed(ACTIVITIES)
    )
    return lookup_join(
        attributed_promises, profiles, ["account_id"], skew_from=promises
    ).select(
        *PTPS.schema.names,
        *learning.PLACEMENT_FEATURES,
        "contact.channel",
        learning.fraction_bucket(
            safe_divide("promised_amount", "original_balance")
        ).alias("share_of_balance"),
        learning.fraction_bucket(
            F.datediff("promised_date", "created_date") / LATEST_DUE_DAYS
        ).alias("time_to_pay"),
    )


def ptp_break_risk(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    cut_off: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on promises resolved before ``cut_off`` and score those created on or after it."""
    promises = materialize(
        build_promise_features(open_book(spark, book_dir))
    ).withColumn("was_broken", is_broken())
    is_training = (
        is_resolved()
        & (F.col("created_date") < cut_off)
        & (F.col("promised_date") < cut_off)
    )
    model = learning.fit_share_model(
        promises.filter(is_training), FEATURES, "was_broken"
    )
    scored = learning.score(
        model, promises.filter(F.col("created_date") >= cut_off), "break_probability"
    )
    metrics = learning.evaluate_predictions(
        scored.filter(is_resolved()), "was_broken", "break_probability"
    )
    learning.publish_model(
        Lakehouse(spark, output_dir), "ptp_break_risk", model, metrics
    )
    return scored.select(
        "ptp_id",
        "account_id",
        "created_date",
        "promised_amount",
        "status",
        "break_probability",
    )
