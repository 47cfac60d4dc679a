"""Reports on discounted full-and-final settlements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.accounts import settlement_amount
from duebook.functions.bands import discount_band, is_usable_discount
from duebook.functions.money import money_sum, safe_divide
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.running import histogram_median
from duebook.schemas import MONEY_TOTAL, PAYMENTS, SETTLEMENTS
from duebook.sources.book import open_book
from duebook.sources.scratch import materialize


def settlement_amount_check(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare each settled amount with the amount expected from the settlement's balance and discount."""
    expected_amount = settlement_amount(
        F.col("original_balance"), F.col("discount_pct")
    )
    settlements = open_book(spark, book_dir).clean(SETTLEMENTS)
    return settlements.select(
        "settlement_id",
        "account_id",
        "approved_by",
        "settled_amount",
        expected_amount.alias("expected_amount"),
        (F.col("settled_amount") - expected_amount)
        .cast(MONEY_TOTAL)
        .alias("difference"),
    )


def settlement_effectiveness(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return cash recovered per rand placed, by the discount band of each account's latest settlement.

    Accounts with no settlement are labelled ``unsettled``; those with an invalid discount, ``no_band``.
    """
    book = open_book(spark, book_dir)
    discount = F.nanvl("discount_pct", F.lit(None)).alias("discount")
    settlements = book.well_formed(SETTLEMENTS).select(
        "account_id",
        F.col("settled_amount").alias("amount"),
        F.struct("settlement_date", "settlement_id", discount).alias("settlement"),
    )
    account_totals = (
        union_by_name(
            [settlements, book.well_formed(PAYMENTS).select("account_id", "amount")]
        )
        .groupBy("account_id")
        .agg(F.sum("amount").alias("cash"), F.max("settlement").alias("latest"))
    )
    band = F.when(F.col("latest").isNull(), "unsettled").otherwise(
        F.coalesce(discount_band(F.col("latest.discount")), F.lit("no_band"))
    )
    return (
        book.accounts.join(account_totals, "account_id", "left")
        .groupBy(band.alias("discount_band"))
        .agg(
            F.count("*").alias("accounts"),
            money_sum("original_balance").alias("total_original"),
            money_sum("cash").alias("total_cash"),
        )
        .withColumn("cash_recovery", safe_divide("total_cash", "total_original"))
    )


def settlement_payment_overlap(
    spark: SparkSession, book_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Find settlements matching a payment on account and amount, at most ``within_days`` days apart.

    These are likely duplicate postings. Both feeds are aggregated to one row per account, amount and
    day, so matching uses a short sliding window instead of a pairwise join.
    """
    book = open_book(spark, book_dir)
    join_keys = ["account_id", "settlement_date", "settled_amount"]
    match_window = (
        Window.partitionBy("account_id", "amount")
        .orderBy(F.unix_date("cash_date"))
        .rangeBetween(-within_days, within_days)
    )
    matches = (
        book.well_formed_cash()
        .filter(F.col("cash_date").isNotNull())
        .groupBy("account_id", "amount", "cash_date")
        .agg(
            F.count_if(~F.col("is_settlement")).alias("payments"),
            F.bool_or("is_settlement").alias("settles"),
        )
        .withColumns(
            {
                "matching_payments": F.sum("payments").over(match_window),
                "first_payment_date": F.min(
                    F.when(F.col("payments") > 0, F.col("cash_date"))
                ).over(match_window),
            }
        )
        .filter(F.col("settles") & (F.col("matching_payments") > 0))
        .withColumnsRenamed(
            {"cash_date": "settlement_date", "amount": "settled_amount"}
        )
    )
    likely_duplicates = lookup_join(
        book.clean(SETTLEMENTS),
        matches,
        join_keys,
        skew_from=book.well_formed(SETTLEMENTS),
    )
    return likely_duplicates.select(
        "settlement_id", *join_keys, "matching_payments", "first_payment_date"
    )


def settlement_approver_audit(
    spark: SparkSession, book_dir: str, *, deep_discount: float = 0.7
) -> DataFrame:
    """Return each approver's forgone balance, median discount and counts of invalid and deep discounts."""
    discount = F.col("discount")
    valid_discount = F.when(
        is_usable_discount(F.col("discount_pct")), F.col("discount_pct")
    )
    histogram = materialize(
        open_book(spark, book_dir)
        .clean(SETTLEMENTS)
        .groupBy("approved_by", valid_discount.alias("discount"))
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("original_balance") - F.col("settled_amount")).alias("forgone"),
        )
    )
    medians = histogram_median(
        histogram, ["approved_by"], "discount", "count", "median"
    )
    return (
        union_by_name([histogram, medians])
        .groupBy("approved_by")
        .agg(
            F.sum("count").alias("settlements"),
            money_sum("forgone").alias("balance_forgone"),
            F.sum(F.when(discount.isNull(), F.col("count")).otherwise(0)).alias(
                "unusable_discounts"
            ),
            F.sum(F.when(discount > deep_discount, F.col("count")).otherwise(0)).alias(
                "deep_discounts"
            ),
            F.max("median").alias("median_discount"),
        )
    )
