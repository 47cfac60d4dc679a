"""Estimate the incremental cash from settlements using coarsened exact matching.

Each account's time since placement is divided into fixed-length stages. Accounts that first settle during a
stage (treated) are compared with accounts that were similar at its start and stayed unsettled (controls).
Accounts match when they share a stratum, so matching is a group-by and no pairs are generated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import LAST_CLOSED_DAY
from duebook.functions.bands import discount_band
from duebook.functions.money import clamp_share, money_sum, amount_or_zero, safe_divide
from duebook.models.learning import build_account_profiles
from duebook.operators.frames import union_by_name
from duebook.schemas import ACTIVITIES, PTPS, SETTLEMENTS
from duebook.sources.book import Book, open_book
from duebook.sources.scratch import materialize

# Ordered from finest to coarsest. The first stratum with enough control accounts is used.
_STRATA = (
    (
        "stage",
        "paid_quarters",
        "has_promised",
        "was_contacted",
        "employment_status",
        "original_creditor",
        "size",
    ),
    ("stage", "paid_quarters", "has_promised", "employment_status"),
    ("stage",),
)


def _build_account_milestones(book: Book) -> DataFrame:
    """Join each account's profile to its first contact, promise and ``settlement``, and its daily cash."""
    first_interactions = (
        union_by_name([book.well_formed(ACTIVITIES), book.well_formed(PTPS)])
        .groupBy("account_id")
        .agg(
            F.min("activity_date").alias("first_contact"),
            F.min("created_date").alias("first_promise"),
        )
    )
    is_undated = F.col("settlement_date").isNull()
    first_settlement = F.min(
        F.struct(is_undated, "settlement_date", "settlement_id", "discount_pct")
    )
    settlements = (
        book.well_formed(SETTLEMENTS)
        .groupBy("account_id")
        .agg(first_settlement.alias("settlement"))
    )
    receipts = (
        book.well_formed_cash()
        .groupBy("account_id", "cash_date")
        .agg(money_sum("amount").alias("amount"))
        .groupBy("account_id")
        .agg(F.collect_list(F.struct("cash_date", "amount")).alias("daily_cash"))
    )
    accounts = build_account_profiles(book)
    for facts in (first_interactions, settlements, receipts):
        accounts = accounts.join(facts, "account_id", "left")
    band = F.coalesce(discount_band(F.col("settlement.discount_pct")), F.lit("no_band"))
    return accounts.withColumn("band", F.when(F.col("settlement").isNotNull(), band))


def _cash_before(cutoff_date: Column) -> Column:
    prior_amounts = F.filter(
        "daily_cash", lambda receipt: receipt["cash_date"] < cutoff_date
    )["amount"]
    return amount_or_zero(
        F.aggregate(
            prior_amounts,
            amount_or_zero(F.lit(0)),
            lambda acc, amount: amount_or_zero(acc + amount),
        )
    )


def _build_stage_cohorts(
    accounts: DataFrame, stage_days: int, horizon_days: int, last_day: date
) -> DataFrame:
    """Return one row per account and stage in which it could have settled. Controls have a null ``discount_band``.

    Only stages containing some account's first settlement are used, so the date range bounds the collected list.
    """
    settlement_stage = F.floor(
        F.datediff("settlement.settlement_date", "placement_date") / stage_days
    )
    stages = (
        accounts.filter(settlement_stage >= 0)
        .agg(F.collect_set(settlement_stage))
        .first()[0]
    )
    stage_start = F.date_add("placement_date", F.col("stage") * stage_days)
    days_to_settle = F.datediff("settlement.settlement_date", stage_start)
    is_treated = days_to_settle.between(0, stage_days - 1)
    is_control = F.col("settlement").isNull() | (days_to_settle >= horizon_days)
    share_paid = clamp_share(safe_divide(_cash_before(stage_start), "original_balance"))
    return (
        accounts.withColumn("stage", F.explode(F.lit(stages).cast("array<int>")))
        .filter(
            (is_treated | is_control)
            & (F.date_add(stage_start, horizon_days - 1) <= last_day)
        )
        .withColumns(
            {
                "discount_band": F.when(is_treated, F.col("band")),
                "cash": _cash_before(F.date_add(stage_start, horizon_days))
                - _cash_before(stage_start),
                "paid_quarters": F.ceil(share_paid * 4),
                "has_promised": (F.col("first_promise") < stage_start).eqNullSafe(True),
                "was_contacted": (F.col("first_contact") < stage_start).eqNullSafe(
                    True
                ),
                "size": F.floor(F.log10("original_balance")),
            }
        )
    )


def settlement_uplift(
    spark: SparkSession,
    book_dir: str,
    *,
    stage_days: int = 90,
    horizon_days: int = 360,
    least_matches: int = 20,
    last_day: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Compare cash from settled accounts with cash from matched controls, per discount band.

    Cash is summed over ``horizon_days`` from the start of the stage. ``studied_accounts`` counts the
    ``settled_accounts`` whose horizon ended by ``last_day`` and that have a match. The rest, including
    those with a missing date or a settlement before placement, are counted as ``not_studied`` and
    excluded from all amounts. ``expected_cash`` applies the controls' recovery rate (cash per rand placed)
    to each studied account; ``closely_matched`` counts the accounts matched on every covariate.
    The difference is a causal effect of settling only if there are no unobserved confounders.
    """
    accounts = materialize(_build_account_milestones(open_book(spark, book_dir)))
    cohorts = _build_stage_cohorts(accounts, stage_days, horizon_days, last_day)
    stratum_totals = cohorts.groupBy(*_STRATA[0], "discount_band").agg(
        F.count("*").alias("accounts"),
        F.sum("original_balance").alias("placed"),
        F.sum("cash").alias("cash"),
    )

    def control_recovery_rate(stratum: tuple[str, ...], min_controls: int) -> Column:
        num_controls, cash, placed_balance = (
            F.sum(F.when(F.col("discount_band").isNull(), F.col(name))).over(
                Window.partitionBy(*stratum)
            )
            for name in ("accounts", "cash", "placed")
        )
        return F.when(num_controls >= min_controls, safe_divide(cash, placed_balance))

    fine_rate, coarse_rate, fallback_rate = map(
        control_recovery_rate, _STRATA, (least_matches, least_matches, 1)
    )
    expected_cash = F.col("placed") * F.coalesce(fine_rate, coarse_rate, fallback_rate)
    matched = stratum_totals.withColumns(
        {"expected": expected_cash, "is_close": fine_rate.isNotNull()}
    )
    settled_counts = accounts.groupBy(F.col("band").alias("discount_band")).agg(
        F.count("*").alias("settled")
    )
    return (
        union_by_name([matched.dropna(subset="expected"), settled_counts])
        .filter(F.col("discount_band").isNotNull())
        .groupBy("discount_band")
        .agg(
            F.sum("settled").alias("settled_accounts"),
            F.zeroifnull(F.sum("accounts")).alias("studied_accounts"),
            F.zeroifnull(F.sum(F.when(F.col("is_close"), F.col("accounts")))).alias(
                "closely_matched"
            ),
            money_sum("placed").alias("placed_balance"),
            money_sum("cash").alias("actual_cash"),
            F.sum("expected").alias("expected_cash"),
            F.sum(F.col("cash") - F.col("expected")).alias("extra_cash"),
        )
        .withColumns(
            {
                "not_studied": F.col("settled_accounts") - F.col("studied_accounts"),
                "extra_per_account": safe_divide("extra_cash", "studied_accounts"),
                "extra_per_rand_placed": safe_divide("extra_cash", "placed_balance"),
            }
        )
    )
