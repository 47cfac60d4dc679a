"""Recommend the contact channel whose next attempt is most likely to result in a kept promise to pay."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import AS_OF
from duebook.functions.accounts import is_open
from duebook.models.learning import build_account_profiles
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.promises import with_paid_amount, with_attributed_contact
from duebook.operators.sizing import aggregate_by_key, copartition_by_keys
from duebook.schemas import ACTIVITIES, PAYMENTS, PTPS
from duebook.sources.book import Book, open_book
from duebook.sources.scratch import materialize

_SEGMENT_COLUMNS = ["original_creditor", "age_band", "employment_status"]
_CHANNEL_RATES_TYPE = "array<struct<channel: string, rate: double>>"

# Z-score for the lower bound on a channel's overall rate. It stops a high rate from a small sample, such as
# a misspelt channel name, from outranking an established channel.
WILSON_Z_SCORE = 3.0

# Number of attempts at which a segment's or account's observed rate has the same weight as its prior.
SEGMENT_PRIOR_ATTEMPTS = 500
ACCOUNT_PRIOR_ATTEMPTS = 50


def compute_channel_stats(book: Book, as_of: date) -> DataFrame:
    """Count ``attempts`` and ``wins`` per account and channel up to ``as_of``.

    An attempt is a win if a promise attributed to it has fallen due and was covered by payments. The
    recorded status is ignored because it is maintained manually.
    """
    activities = book.well_formed(ACTIVITIES).filter(F.col("activity_date") <= as_of)
    due_promises = book.well_formed(PTPS).filter(F.col("promised_date") <= as_of)
    kept_promises = with_paid_amount(due_promises, book.well_formed(PAYMENTS)).filter(
        F.col("paid_amount") >= F.col("promised_amount")
    )
    promise_dates = kept_promises.select("account_id", "created_date").distinct()
    wins = materialize(
        with_attributed_contact(promise_dates, activities, skew_from=due_promises)
        .select("account_id", "contact.*")
        .distinct()
        .select("account_id", "channel")
    )

    def count_outcomes(contacts: DataFrame) -> DataFrame:
        return contacts.groupBy("account_id", "channel").agg(
            F.count_if(~F.col("is_win")).alias("attempts"),
            F.count_if("is_win").alias("wins"),
        )

    events = union_by_name(
        [
            activities.withColumn("is_win", F.lit(False)),
            wins.withColumn("is_win", F.lit(True)),
        ]
    )
    return aggregate_by_key(
        events.filter(F.col("channel").isNotNull()), ["account_id"], count_outcomes
    ).filter("attempts > 0")


def _accounts_with_channel_stats(book: Book, as_of: date) -> DataFrame:
    """Return each account's status, segment and ``record``, a map from channel to attempts and wins."""
    profiles = build_account_profiles(book).select(
        "account_id", "status", *_SEGMENT_COLUMNS
    )
    profiles, channel_stats = copartition_by_keys(
        [profiles, compute_channel_stats(book, as_of)], ["account_id"]
    )
    stats_map = F.map_from_entries(
        F.collect_list(F.struct("channel", F.struct("attempts", "wins")))
    )
    return profiles.join(
        channel_stats.groupBy("account_id").agg(stats_map.alias("record")),
        "account_id",
        "left",
    )


def _wilson_lower_bounds(channel_stats: DataFrame) -> DataFrame:
    """Compute each channel's ``overall_rate`` as the Wilson lower bound of its wins per attempt."""
    wins = F.least(F.sum("wins"), F.sum("attempts"))
    attempts = F.sum("attempts")
    margin = WILSON_Z_SCORE * F.sqrt(
        wins * (1 - wins / attempts) + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (wins + WILSON_Z_SCORE**2 / 2 - margin) / (
        attempts + WILSON_Z_SCORE**2
    )
    return channel_stats.groupBy("channel").agg(lower_bound.alias("overall_rate"))


def _smoothed_rate(
    wins: Column | str, attempts: Column | str, prior: Column, prior_attempts: int
) -> Column:
    return (F.zeroifnull(wins) + prior * prior_attempts) / (
        F.zeroifnull(attempts) + prior_attempts
    )


def _score_channel(option: Column) -> Column:
    """Score a candidate channel using the account's ``record``. The rate is negated so the best sorts first."""
    stats = F.try_element_at("record", option["channel"])
    return F.struct(
        (
            -_smoothed_rate(
                stats["wins"], stats["attempts"], option["rate"], ACCOUNT_PRIOR_ATTEMPTS
            )
        ).alias("negated"),
        option["channel"].alias("channel"),
        F.zeroifnull(stats["attempts"]).alias("attempts"),
        F.zeroifnull(stats["wins"]).alias("kept_promises"),
    )


def next_best_channel(
    spark: SparkSession, book_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Recommend a channel for each open account, with the probability that one attempt yields a kept promise.

    The estimate uses hierarchical smoothing: the channel's overall rate is updated with the rate in the
    account's segment (creditor, age band and employment), then with the account's own history, each weighted
    by its number of attempts. Channels the segment has never tried are also candidates, at their overall
    rate. The channel is null only if the book has no contacts.
    """
    accounts = materialize(
        _accounts_with_channel_stats(open_book(spark, book_dir), as_of)
    )
    channel_stats = accounts.select(
        *_SEGMENT_COLUMNS, F.explode("record").alias("channel", "own")
    ).select("*", "own.*")
    rank = F.row_number().over(Window.orderBy(F.desc("overall_rate"), "channel"))
    rates = materialize(_wilson_lower_bounds(channel_stats).withColumn("place", rank))
    segment_stats = channel_stats.groupBy(*_SEGMENT_COLUMNS, "channel").agg(
        F.sum("attempts").alias("attempts"), F.sum("wins").alias("wins")
    )
    segment_rate = _smoothed_rate(
        "wins", "attempts", F.col("overall_rate"), SEGMENT_PRIOR_ATTEMPTS
    )
    untried_ranks = F.array_except(
        F.sequence(F.lit(1), F.count("*").cast("int") + 1), F.collect_list("place")
    )
    tried_channels = (
        segment_stats.join(rates, "channel")
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            F.collect_list(F.struct("channel", segment_rate))
            .cast(_CHANNEL_RATES_TYPE)
            .alias("menu"),
            F.array_min(untried_ranks).alias("place"),
        )
    )
    # An untried channel scores its overall rate for every account in the segment, so only the top one is needed.
    untried_channels = rates.select(
        "place",
        F.array(F.struct("channel", "overall_rate"))
        .cast(_CHANNEL_RATES_TYPE)
        .alias("untried"),
    )
    segment_options = materialize(
        tried_channels.join(untried_channels, "place", "left").drop("place")
    )
    best_overall = rates.filter("place = 1").drop("place").first() or (None, None)
    fallback = F.array(F.struct(*map(F.lit, best_overall))).cast(_CHANNEL_RATES_TYPE)
    # Select the best channel within each account's row to avoid shuffling a row per account and channel.
    options = F.coalesce(F.concat("menu", "untried"), "menu", fallback)
    scored = lookup_join(
        accounts.filter(is_open()),
        segment_options,
        _SEGMENT_COLUMNS,
        "left",
        nulls_match=True,
    ).select(
        "account_id", F.array_min(F.transform(options, _score_channel)).alias("choice")
    )
    probability = (-F.col("choice.negated")).alias("kept_promise_chance")
    return scored.select(
        "account_id",
        "choice.channel",
        probability,
        "choice.attempts",
        "choice.kept_promises",
    )
