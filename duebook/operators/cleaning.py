"""Cleaning rules for raw rows. Columns that a rule does not reference pass through unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from duebook.functions.accounts import recovery_pct
from duebook.operators.joins import semi_join
from duebook.operators.ranking import keep_first
from duebook.schemas import FactFeed


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is greater than 0, excluding null and NaN."""
    positive_df = df.filter(F.col(column) > 0)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return positive_df.filter(~F.isnan(column))
    return positive_df


def with_recovery_pct(accounts: DataFrame) -> DataFrame:
    """Add ``recovery_pct``, the fraction of each account's balance that has been recovered."""
    return accounts.withColumn(
        "recovery_pct",
        recovery_pct(F.col("original_balance"), F.col("current_balance")),
    )


def deduplicate_valid_accounts(
    accounts: DataFrame, order_by: Sequence[str] = ("src_order",)
) -> DataFrame:
    """Keep the first row with a positive original balance for each account id.

    The balance filter runs first, so an earlier invalid row does not displace a later valid one.
    Rows with a null id are treated as one account.
    """
    return keep_first(
        keep_positive(accounts, "original_balance"), ["account_id"], order_by
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Build the Silver accounts: one valid row per id, with ``recovery_pct``."""
    return with_recovery_pct(deduplicate_valid_accounts(accounts))


def select_valid_account_ids(accounts: DataFrame) -> DataFrame:
    """Select the ids that facts may reference, one per valid row, from raw or clean accounts.

    Only the existence of a valid row matters here, so the accounts need not be deduplicated.
    """
    return keep_positive(accounts, "original_balance").select("account_id").dropna()


def filter_well_formed_facts(feed: FactFeed, facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null account id and, if the feed has an amount column, a positive amount."""
    facts_with_id = facts.filter(F.col("account_id").isNotNull())
    return (
        keep_positive(facts_with_id, feed.amount_column)
        if feed.amount_column
        else facts_with_id
    )


def clean_facts(feed: FactFeed, facts: DataFrame, account_ids: DataFrame) -> DataFrame:
    """Keep well-formed facts that reference a valid account. Duplicates are preserved."""
    return semi_join(filter_well_formed_facts(feed, facts), account_ids, ["account_id"])
