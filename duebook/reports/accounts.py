"""Reports at account or account-event grain."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import AS_OF
from duebook.functions.accounts import is_open
from duebook.functions.bands import debt_age_bucket
from duebook.functions.dates import days_overdue
from duebook.functions.money import money_sum, safe_divide
from duebook.functions.promises import (
    EARLIEST_DUE_DAYS,
    LATEST_DUE_DAYS,
    PAYMENT_TERMS,
    PROMISE_TERMS,
    Terms,
    instalment_amount,
    is_broken,
    is_kept,
)
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.sizing import aggregate_by_key
from duebook.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    MONEY_TOTAL,
    PAYMENTS,
    PTPS,
    SETTLEMENTS,
)
from duebook.sources.book import open_book
from duebook.sources.lakehouse import GOLD, Lakehouse


def account_ageing(
    spark: SparkSession, book_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Recompute each account's ageing bucket at ``as_of``, and flag stale stored buckets."""
    overdue_days = days_overdue("placement_date", as_of)
    bucket = debt_age_bucket(overdue_days)
    stored_bucket = F.col("debt_age_bucket")
    return open_book(spark, book_dir).accounts.select(
        "account_id",
        "placement_date",
        overdue_days.alias("days_overdue"),
        bucket.alias("debt_age_bucket"),
        stored_bucket.alias("stored_bucket"),
        (~bucket.eqNullSafe(stored_bucket)).alias("is_stale"),
    )


def account_lookup(spark: SparkSession, book_dir: str) -> DataFrame:
    """Enrich each raw fact with its clean account's agent and balances. Orphans are kept as unmatched."""
    book = open_book(spark, book_dir)
    lookup_columns = ["assigned_agent", "original_balance", "current_balance"]
    facts = book.raw_fact_index().select("source_table", "record_id", "account_id")
    accounts = book.identified_accounts.select("account_id", *lookup_columns)
    # A clean account always has an original balance, so null means the join found no match.
    matched = F.col("original_balance").isNotNull().alias("matched")
    return lookup_join(facts, accounts, ["account_id"], "left").select(
        *facts.columns, matched, *lookup_columns
    )


def instalment_terms(
    spark: SparkSession,
    book_dir: str,
    *,
    as_of: date = AS_OF,
    promise_terms: Terms = PROMISE_TERMS,
    payment_terms: Terms = PAYMENT_TERMS,
) -> DataFrame:
    """Return the min and max promise and payment to offer each open account, and the due date range."""
    amounts = [
        instalment_amount(F.col("current_balance"), terms.floor, share).alias(
            f"{bound}_{kind}"
        )
        for kind, terms in {"promise": promise_terms, "payment": payment_terms}.items()
        for bound, share in {
            "min": terms.least_share,
            "max": terms.greatest_share,
        }.items()
    ]
    open_accounts = open_book(spark, book_dir).accounts.filter(is_open())
    return open_accounts.select(
        "account_id",
        "current_balance",
        *amounts,
        F.lit(as_of + timedelta(EARLIEST_DUE_DAYS)).alias("earliest_due"),
        F.lit(as_of + timedelta(LATEST_DUE_DAYS)).alias("latest_due"),
    )


def account_summary(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one wide row per account with the totals of its contacts, promises and cash.

    The four feeds are unioned and aggregated in one shuffle before joining to accounts, which
    avoids join fan-out between facts.
    """
    book = open_book(spark, book_dir)
    facts = union_by_name(
        [
            book.well_formed(ACTIVITIES).select(
                "account_id", "activity_date", F.lit(1).alias("contact")
            ),
            book.well_formed(PTPS).select(
                "account_id", "status", F.lit(1).alias("promise")
            ),
            book.well_formed(PAYMENTS).select("account_id", "amount", "payment_date"),
            book.well_formed(SETTLEMENTS).select("account_id", "settled_amount"),
        ]
    )
    totals = facts.groupBy("account_id").agg(
        F.count("contact").alias("contacts"),
        F.max("activity_date").alias("last_contact_date"),
        F.count("promise").alias("promises"),
        F.count_if(is_kept()).alias("promises_kept"),
        F.count_if(is_broken()).alias("promises_broken"),
        money_sum("amount").alias("payments_total"),
        F.max("payment_date").alias("last_payment_date"),
        money_sum("settled_amount").alias("settlements_total"),
    )
    total_cash = F.col("payments_total") + F.col("settlements_total")
    summary = (
        book.identified_accounts.select(
            "account_id", "status", "assigned_agent", "original_balance"
        )
        .join(totals, "account_id", "left")
        .fillna(0)
        .withColumn("cash_recovery", safe_divide(total_cash, "original_balance"))
    )
    return Lakehouse(spark, output_dir).replace(GOLD, "account_summary", summary)


def account_ledger(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each account's cumulative cash and remaining balance for every day it received cash.

    A settlement is full and final: the balance is zero from its date onward. Cash is aggregated by
    day first, so an account's window partition holds at most one row per calendar day.
    """
    book = open_book(spark, book_dir)
    cumulative_window = Window.partitionBy("account_id").orderBy("entry_date")
    cash_to_date = F.sum("day_cash").over(cumulative_window).cast(MONEY_TOTAL)
    remaining_balance = F.when(
        F.bool_or("settles").over(cumulative_window), 0
    ).otherwise(F.col("original_balance") - cash_to_date)
    return (
        book.well_formed_cash()
        .filter(F.col("cash_date").isNotNull())
        .groupBy("account_id", F.col("cash_date").alias("entry_date"))
        .agg(
            money_sum("amount").alias("day_cash"),
            F.bool_or("is_settlement").alias("settles"),
        )
        .join(book.accounts.select("account_id", "original_balance"), "account_id")
        .select(
            "account_id",
            "entry_date",
            "day_cash",
            cash_to_date.alias("cash_to_date"),
            remaining_balance.cast(MONEY_TOTAL).alias("remaining_balance"),
        )
    )


def debtor_exposure(spark: SparkSession, book_dir: str) -> DataFrame:
    """Aggregate open debt per debtor, including ids found only in debtors or only in accounts."""
    book = open_book(spark, book_dir)

    def when_open(column: str) -> Column:
        return F.when(is_open(), F.col(column))

    def aggregate_exposure(df: DataFrame) -> DataFrame:
        # Set sizes are bounded by creditor and agent cardinality. Two distinct counts would triple the rows.
        return df.groupBy("debtor_id").agg(
            F.bool_or("is_debtor").alias("is_known"),
            *(
                F.max(column).alias(column)
                for column in ("region", "age_band", "employment_status")
            ),
            F.count_if(~F.col("is_debtor")).alias("accounts"),
            F.count_if(is_open()).alias("open_accounts"),
            F.size(F.collect_set(when_open("original_creditor")))
            .cast("bigint")
            .alias("creditors"),
            F.size(F.collect_set(when_open("assigned_agent")))
            .cast("bigint")
            .alias("agents"),
            money_sum(when_open("current_balance")).alias("open_balance"),
            F.min(when_open("placement_date")).alias("oldest_placement"),
        )

    accounts = book.accounts.filter(F.col("debtor_id").isNotNull()).select(
        "debtor_id",
        "status",
        "original_creditor",
        "assigned_agent",
        "current_balance",
        "placement_date",
    )
    inputs = [
        book.debtors.withColumn("is_debtor", F.lit(True)),
        accounts.withColumn("is_debtor", F.lit(False)),
    ]
    return aggregate_by_key(
        union_by_name(inputs),
        ["debtor_id"],
        aggregate_exposure,
        skew_from=book.raw(ACCOUNTS),
    )
