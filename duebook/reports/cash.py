"""Cash collection reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.domain import BOOK_START, LAST_CLOSED_DAY
from duebook.functions.dates import month_key, month_start
from duebook.functions.money import money_sum
from duebook.operators.cash import payments_sum, settlements_sum
from duebook.operators.frames import build_date_spine, union_by_name
from duebook.schemas import MONEY_TOTAL
from duebook.sources.book import open_book

# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
DAYS_TO_YEAR_AGO = 364


def daily_cash_trend(
    spark: SparkSession,
    book_dir: str,
    *,
    first_day: date = BOOK_START,
    last_day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return daily cash totals for the period, with rolling, month-to-date and prior-year values."""
    cash = (
        open_book(spark, book_dir)
        .clean_cash()
        .filter(F.col("cash_date").between(first_day, last_day))
    )
    daily_cash = (
        union_by_name([cash, build_date_spine(spark, "cash_date", first_day, last_day)])
        .groupBy("cash_date")
        .agg(money_sum("amount").alias("day_cash"))
    )
    # An unpartitioned window is safe here: there is one row per day regardless of input size.
    date_window = Window.orderBy("cash_date")

    def sum_cash_over(window: WindowSpec) -> Column:
        return F.sum("day_cash").over(window).cast(MONEY_TOTAL)

    return daily_cash.withColumns(
        {
            "cash_7_days": sum_cash_over(date_window.rowsBetween(-6, 0)),
            "cash_30_days": sum_cash_over(date_window.rowsBetween(-29, 0)),
            "month_to_date": sum_cash_over(
                date_window.partitionBy(month_start("cash_date"))
            ),
            "cash_year_ago": F.lag("day_cash", DAYS_TO_YEAR_AGO).over(date_window),
        }
    )


def creditor_monthly_statement(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return debt placed, cash collected and cumulative cash by creditor and month."""
    book = open_book(spark, book_dir)
    book.store_accounts("original_creditor", "placement_date", "original_balance")
    placements = book.accounts.filter(F.col("placement_date").isNotNull()).select(
        "original_creditor",
        month_start("placement_date").alias("month"),
        "original_balance",
    )
    # Pre-aggregate to one row per paying account and month to avoid a distinct count and key skew.
    monthly_account_cash = (
        book.well_formed_cash()
        .filter(F.col("cash_date").isNotNull())
        .groupBy("account_id", month_start("cash_date").alias("month"))
        .agg(payments_sum().alias("paid"), settlements_sum().alias("settled"))
        .join(book.accounts.select("account_id", "original_creditor"), "account_id")
    )
    cumulative_window = Window.partitionBy("original_creditor").orderBy("month")
    cash_to_date = F.sum(
        F.col("payments_collected") + F.col("settlements_collected")
    ).over(cumulative_window)
    return (
        union_by_name([placements, monthly_account_cash])
        .groupBy("original_creditor", "month")
        .agg(
            F.count("original_balance").alias("accounts_placed"),
            money_sum("original_balance").alias("balance_placed"),
            money_sum("paid").alias("payments_collected"),
            money_sum("settled").alias("settlements_collected"),
            F.count("account_id").alias("paying_accounts"),
        )
        .withColumn("cash_to_date", cash_to_date.cast(MONEY_TOTAL))
        .withColumn("month", month_key("month"))
    )
