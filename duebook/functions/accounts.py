"""Column expressions for account status and recovery metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.domain import OPEN_STATUSES
from duebook.functions.money import round_half_even, to_money


def is_open() -> Column:
    """Check whether the account has an open collection status."""
    return F.col("status").isin(*OPEN_STATUSES)


def balance_recovered() -> Column:
    """Return the balance reduction since placement; negative if the balance grew, null if unknown."""
    return F.col("original_balance") - F.col("current_balance")


def recovery_pct(original_balance: Column, current_balance: Column) -> Column:
    """Return the recovered fraction of the original balance, rounded to four decimals and not clamped."""
    original_balance = original_balance.cast("double")
    current_balance = current_balance.cast("double")
    return round_half_even(
        F.try_divide(original_balance - current_balance, original_balance), 4
    )


def settlement_amount(original_balance: Column, discount: Column) -> Column:
    """Return the discounted settlement amount, or null if the discount is not in [0, 1]."""
    return F.when(
        discount.between(0, 1),
        to_money(original_balance.cast("double") * (1.0 - discount)),
    )
