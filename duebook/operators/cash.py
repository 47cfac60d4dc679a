"""Combine payments and settlements into one table of cash received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import money_sum
from duebook.schemas import PAYMENTS, SETTLEMENTS, FactFeed


def cash_entries(
    payments: DataFrame, settlements: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union both feeds as ``account_id``, ``cash_date``, ``amount``, ``is_settlement`` and ``extra_columns``."""

    def normalize(df: DataFrame, feed: FactFeed) -> DataFrame:
        return df.select(
            "account_id",
            F.col(feed.date_column).alias("cash_date"),
            F.col(feed.amount_column).alias("amount"),
            F.lit(feed is SETTLEMENTS).alias("is_settlement"),
            *extra_columns,
        )

    return normalize(payments, PAYMENTS).unionByName(
        normalize(settlements, SETTLEMENTS)
    )


def payments_sum() -> Column:
    """Sum the payment amounts in a group of cash entries."""
    return money_sum("amount", where=~F.col("is_settlement"))


def settlements_sum() -> Column:
    """Sum the settlement amounts in a group of cash entries."""
    return money_sum("amount", where=F.col("is_settlement"))
