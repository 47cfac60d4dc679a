"""Reports on account age bucket and status transitions between extracts."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import CLOSED_STATUSES, OPEN_STATUSES
from duebook.functions.accounts import is_open
from duebook.functions.money import money_sum, safe_divide
from duebook.operators.extracts import get_latest_updates, valid_updates
from duebook.operators.frames import create_literal_df
from duebook.operators.ranking import keep_last
from duebook.schemas import ACCOUNT_UPDATES
from duebook.sources.book import open_book

_STATUSES = (*OPEN_STATUSES, *CLOSED_STATUSES)


def bucket_roll_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute roll rates for open accounts from each age bucket to their state in the latest extract.

    ``to_state`` is the status if closed, otherwise the new bucket, or ``no_update`` if there is no extract.
    """
    book = open_book(spark, book_dir)
    status = F.col("status")
    state = F.when(status.isin(*CLOSED_STATUSES), status).otherwise(
        F.col("debt_age_bucket")
    )
    latest_states = get_latest_updates(book.raw(ACCOUNT_UPDATES)).select(
        "account_id", "extract_date", state.alias("state")
    )
    to_state = F.when(F.col("extract_date").isNull(), "no_update").otherwise(
        F.col("state")
    )
    return (
        book.accounts.filter(is_open())
        .join(latest_states, "account_id", "left")
        .groupBy(
            F.col("debt_age_bucket").alias("from_bucket"), to_state.alias("to_state")
        )
        .agg(
            F.count("*").alias("accounts"),
            money_sum("current_balance").alias("opening_balance"),
        )
        .withColumn(
            "roll_rate",
            safe_divide(
                "accounts", F.sum("accounts").over(Window.partitionBy("from_bucket"))
            ),
        )
    )


def _count_status_transitions(updates: DataFrame) -> DataFrame:
    """Count transitions from each open status to the next status. Returns at most 18 rows."""
    known_status_updates = valid_updates(updates).filter(
        F.col("status").isin(*_STATUSES)
    )
    next_status = F.lead("status").over(
        Window.partitionBy("account_id").orderBy("extract_date")
    )
    return (
        keep_last(known_status_updates, ["account_id", "extract_date"], ["src_order"])
        .withColumn("next_status", next_status)
        .filter(is_open() & F.col("next_status").isNotNull())
        .groupBy("status", "next_status")
        .count()
    )


def absorption_probabilities(transition_counts: np.ndarray) -> np.ndarray:
    """Compute a Markov chain's probability of reaching each absorbing state from each transient state.

    ``transition_counts`` has one row per transient state, with columns for transient then absorbing states.
    States that cannot reach an absorbing state are excluded because they make the system singular.
    """
    num_transient = len(transition_counts)
    transition_probs = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    to_transient = transition_probs[:, :num_transient]
    to_absorbing = transition_probs[:, num_transient:]
    reachable = (
        np.linalg.matrix_power(
            np.eye(num_transient) + (to_transient > 0), num_transient
        )
        @ (to_absorbing > 0)
        > 0
    )
    can_be_absorbed = reachable.any(axis=1)
    probabilities = np.linalg.solve(
        np.eye(num_transient) - to_transient * can_be_absorbed[:, np.newaxis],
        to_absorbing,
    )
    return np.where(reachable, probabilities, 0.0)


def account_outcome_odds(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the probability that an account in each open status ends in each closed status.

    Transitions between consecutive extracts are counted in Spark and define a six-state Markov chain.
    """
    updates = open_book(spark, book_dir).raw(ACCOUNT_UPDATES)
    transition_counts = np.zeros((len(OPEN_STATUSES), len(_STATUSES)), dtype=np.int64)
    for status, next_status, count in _count_status_transitions(updates).collect():
        transition_counts[_STATUSES.index(status), _STATUSES.index(next_status)] = count
    rows = [
        (status, outcome, int(counts.sum()), float(probability))
        for status, counts, probabilities in zip(
            OPEN_STATUSES,
            transition_counts,
            absorption_probabilities(transition_counts),
        )
        for outcome, probability in zip(CLOSED_STATUSES, probabilities)
    ]
    return create_literal_df(
        spark, ["from_status", "outcome", "moves", "probability"], rows
    )
