"""Rules for the weekly account extracts, which may arrive out of order or be resent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.ranking import keep_last

# An account's rows are ordered by extract date, with delivery order as the tiebreaker.
RECENCY_COLUMNS = ("extract_date", "src_order")


def _is_valid() -> Column:
    return F.col("account_id").isNotNull() & (F.col("original_balance") > 0)


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null account id and a positive original balance."""
    return updates.filter(_is_valid())


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a null account id, or a null or non-positive original balance."""
    return updates.filter(~_is_valid().eqNullSafe(True))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each account."""
    return keep_last(valid_updates(updates), ["account_id"], RECENCY_COLUMNS)
