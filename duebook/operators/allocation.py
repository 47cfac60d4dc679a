"""Allocate each day's cash to the promises open on that day, earliest due date first.

Allocation is sequential, but need not process one promise at a time. An account's promises with the
same period are paid consecutively, so they are aggregated into one claim. That leaves at most one
claim per date range and one cash total per day, however many rows the account has.

1. Overlapping claims are sessionized into chains. No cash is shared between chains.
2. A claim is never affected by one that is due later, so a fold can process a chain one claim at a
   time in due date order, allocating the earliest remaining cash in each claim's period.
3. Each claim's allocation is split among its promises using a running total.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import money_sum, amount_or_zero
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.running import with_running_sum
from duebook.schemas import MONEY, MONEY_TOTAL
from duebook.sources.scratch import materialize

_CLAIM_KEY = ["account_id", "created_date", "promised_date"]


def _sessionize_events(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Return claims (dated by creation) and daily cash received while any claim is open, with a ``chain`` id."""
    claims = promises.filter(F.col("created_date") <= F.col("promised_date")).select(
        "account_id",
        F.col("created_date").alias("day"),
        F.col("promised_date").alias("due"),
        F.col("promised_amount").alias("amount"),
    )
    cash = payments.select(
        "account_id", F.col("payment_date").alias("day"), "amount"
    ).dropna()
    window = Window.partitionBy("account_id").orderBy("day", F.asc_nulls_last("due"))
    is_claim = F.col("due").isNotNull()
    overlaps_open_claim = F.col("day") <= F.max("due").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([claims, cash])
        .groupBy("account_id", "day", "due")
        .agg(money_sum("amount").alias("amount"))
        .withColumn("continues", F.coalesce(overlaps_open_claim, F.lit(False)))
        .filter(is_claim | F.col("continues"))
        .withColumn("chain", F.count_if(~F.col("continues")).over(window))
        .withColumn(
            "cash_so_far",
            amount_or_zero(F.sum(F.when(~is_claim, F.col("amount"))).over(window)),
        )
    )


def _allocate_to_claim(state: Column, claim: Column) -> Column:
    """Allocate cash to one claim as a fold step. ``state["left"]`` holds running totals of unallocated cash."""
    unallocated = state["left"]
    baseline = unallocated[claim["days_before"]]
    share = F.least(
        claim["amount"],
        (unallocated[claim["days_through"]] - baseline).cast(MONEY_TOTAL),
    )

    def update_state(allocation: Column) -> Column:
        def deduct_share(total: Column) -> Column:
            return F.least(
                total,
                F.greatest(
                    allocation["floor"], (total - allocation["share"]).cast(MONEY_TOTAL)
                ),
            )

        shares = F.array_append(state["shares"], allocation["share"])
        remaining = F.when(
            allocation["share"] > 0, F.transform(unallocated, deduct_share)
        ).otherwise(unallocated)
        return F.struct(remaining.alias("left"), shares.alias("shares"))

    # Wrap both amounts in a single-element array so they are evaluated once rather than once per day.
    return F.transform(
        F.array(F.struct(baseline.alias("floor"), share.alias("share"))), update_state
    )[0]


def _paid_claims(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the claims with a positive ``received`` amount."""

    def collect_sorted(event: Column, condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, event)))

    def compute_cash_offsets(claim: Column) -> Column:
        days_before = F.size(
            F.filter("cash.day", lambda day: day < claim["day"])
        ).alias("days_before")
        days_through = F.size(
            F.filter("cash.day", lambda day: day <= claim["due"])
        ).alias("days_through")
        return F.struct(claim["amount"].alias("amount"), days_before, days_through)

    is_claim = F.col("due").isNotNull()
    chains = (
        _sessionize_events(promises, payments)
        .groupBy("account_id", "chain")
        .agg(
            collect_sorted(F.struct("due", "day", "amount"), is_claim).alias("claims"),
            collect_sorted(F.struct("day", "cash_so_far"), ~is_claim).alias("cash"),
            F.min("cash_so_far").alias("earlier_cash"),
        )
        .filter(F.size("cash") > 0)
    )
    amounts_type = f"array<{MONEY_TOTAL.simpleString()}>"
    initial_state = F.struct(
        F.array_prepend("cash.cash_so_far", F.col("earlier_cash")), F.array()
    )
    initial_state = initial_state.cast(
        f"struct<left: {amounts_type}, shares: {amounts_type}>"
    )
    shares = F.aggregate(
        F.transform("claims", compute_cash_offsets), initial_state, _allocate_to_claim
    )["shares"]
    allocated_claims = F.zip_with(
        "claims", shares, lambda claim, share: claim.withField("amount", share)
    )
    claims = chains.select("account_id", F.inline(allocated_claims))
    return claims.toDF(
        "account_id", "promised_date", "created_date", "received"
    ).filter("received > 0")


def allocate_payments(promises: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``allocated_amount`` to each promise. No part of a payment is allocated twice.

    Ties on due date are broken by creation date, id and amount. Cash that no open promise needs on
    the payment date is not carried forward. Amounts must be positive.
    """
    promised = F.col("promised_amount")
    with_claim = lookup_join(
        promises, materialize(_paid_claims(promises, payments)), _CLAIM_KEY, "left"
    )
    cumulative = with_running_sum(
        with_claim,
        _CLAIM_KEY,
        ["ptp_id", promised],
        promised,
        "queue",
        skew_from=promises,
    )
    available = F.greatest(F.col("received") - (F.col("queue") - promised), F.lit(0))
    return cumulative.select(
        *promises.columns,
        F.least(promised, available).cast(MONEY).alias("allocated_amount"),
    )
