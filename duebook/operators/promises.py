"""Match promises to their originating contacts and to the payments made against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.domain import PROMISE_TO_PAY
from duebook.operators.temporal import as_of_join, with_interval_sum


def has_period() -> Column:
    """Check that both promise dates are non-null, which is required to match payments."""
    return F.col("created_date").isNotNull() & F.col("promised_date").isNotNull()


def with_paid_amount(
    promises: DataFrame, payments: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add ``paid_amount``: the account's total payments from the promise's creation date to its due date.

    If ``among`` is given, keep only promises whose account id is in that table.
    """
    return with_interval_sum(
        promises,
        payments,
        key="account_id",
        first_day="created_date",
        last_day="promised_date",
        event_day="payment_date",
        amount="amount",
        name="paid_amount",
        among=among,
    )


def with_attributed_contact(
    promises: DataFrame,
    activities: DataFrame,
    among: DataFrame | None = None,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``contact``: the latest promise-to-pay activity on or before the promise's creation date.

    If ``among`` is given, keep only promises whose account id is in that table.
    """
    return as_of_join(
        promises,
        activities.filter(F.col("outcome") == PROMISE_TO_PAY),
        key="account_id",
        row_day="created_date",
        event_day="activity_date",
        event_columns=["activity_id", "channel"],
        name="contact",
        among=among,
        skew_from=skew_from,
    )
