"""Rounding, aggregation and formatting of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.schemas import MONEY_TOTAL

CURRENCY_SYMBOL = "R"


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding to the nearest integer (ties to even) and scaling back.

    This matches NumPy and pandas. Spark's ``round`` and ``bround`` use the double's decimal string
    representation, so they give different results for some halfway values.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def to_money(value: Column) -> Column:
    """Convert a double to a decimal amount, rounded half to even to whole cents."""
    cents = F.rint(value * 100.0).cast("bigint")
    return (cents * F.lit(Decimal("0.01"))).cast(MONEY_TOTAL)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over the rows matching ``where``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount_or_zero(F.sum(amount if where is None else F.when(where, amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null when the denominator is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp_share(share: Column) -> Column:
    """Clamp a ratio to [0, 1], preserving nulls."""
    return F.when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share)


def format_currency(amount: Column) -> Column:
    """Report text such as ``R1,234,567.80``, the same in every locale."""
    return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(amount, 2))
