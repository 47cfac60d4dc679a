"""Performance reports and worklists for collection agents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import AS_OF
from duebook.functions.accounts import is_open
from duebook.functions.dates import month_key, month_start
from duebook.functions.money import money_sum
from duebook.functions.promises import is_broken, is_kept, kept_and_broken, kept_rate
from duebook.operators.frames import union_by_name
from duebook.operators.ranking import top_n_per_group
from duebook.schemas import ACTIVITIES, MONEY_TOTAL, PTPS
from duebook.sources.book import open_book


def agent_ptp_kept_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    """Rank agents by the promise-to-pay kept rate on their accounts. Ties share a rank."""
    book = open_book(spark, book_dir)
    promise_counts = (
        book.well_formed(PTPS).groupBy("account_id").agg(*kept_and_broken())
    )
    # The unpartitioned window is safe because its input has only one row per agent.
    rank = F.dense_rank().over(Window.orderBy(F.desc("kept_rate")))
    return (
        book.accounts.filter(F.col("assigned_agent").isNotNull())
        .join(promise_counts, "account_id", "left")
        .groupBy("assigned_agent")
        .agg(F.sum("kept").alias("kept"), F.sum("broken").alias("broken"))
        .fillna(0)
        .withColumn("kept_rate", kept_rate())
        .withColumn("rate_rank", rank.cast("bigint"))
    )


def agent_monthly_scorecard(spark: SparkSession, book_dir: str) -> DataFrame:
    """Report monthly contacts, promises due and cash per agent, with cash rank and month-over-month change.

    Contacts are attributed to the agent who made them; promises and cash to the account's assigned agent.
    """
    book = open_book(spark, book_dir)
    facts = union_by_name(
        [
            book.well_formed(ACTIVITIES).select(
                "account_id",
                F.col("activity_date").alias("day"),
                "agent_id",
                F.lit(True).alias("is_contact"),
            ),
            book.well_formed(PTPS).select(
                "account_id", F.col("promised_date").alias("day"), "status"
            ),
            book.well_formed_cash().select(
                "account_id", F.col("cash_date").alias("day"), "amount"
            ),
        ]
    ).filter(F.col("day").isNotNull())
    agent = F.when(F.col("is_contact"), F.col("agent_id")).otherwise(
        F.col("assigned_agent")
    )
    agent_window = Window.partitionBy("agent_id").orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(agent_window), 1) == F.col(
        "month"
    )
    cash_change = F.when(
        is_consecutive_month, F.col("cash") - F.lag("cash").over(agent_window)
    )
    cash_rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("cash")))
    return (
        book.with_account(facts, "assigned_agent")
        .filter(agent.isNotNull())
        .groupBy(agent.alias("agent_id"), month_start("day").alias("month"))
        .agg(
            F.count("is_contact").alias("contacts"),
            F.count_if(is_kept()).alias("promises_kept"),
            F.count_if(is_broken()).alias("promises_broken"),
            money_sum("amount").alias("cash"),
        )
        .withColumns(
            {
                "cash_rank": cash_rank.cast("bigint"),
                "cash_change": cash_change.cast(MONEY_TOTAL),
            }
        )
        .withColumn("month", month_key("month"))
    )


def agent_worklist(
    spark: SparkSession,
    book_dir: str,
    *,
    as_of: date = AS_OF,
    quiet_days: int = 30,
    per_agent: int = 20
) -> DataFrame:
    """Return each agent's top ``per_agent`` open accounts that need a call, by current balance.

    An account is eligible if it has no contact in the last ``quiet_days`` and no promise due after ``as_of``.
    """
    book = open_book(spark, book_dir)
    latest_dates = (
        union_by_name(
            [
                book.well_formed(ACTIVITIES).filter(F.col("activity_date") <= as_of),
                book.well_formed(PTPS).filter(F.col("promised_date") > as_of),
            ]
        )
        .groupBy("account_id")
        .agg(
            F.max("activity_date").alias("last_contact_date"),
            F.max("promised_date").alias("promised_until"),
        )
    )
    last_contact = F.col("last_contact_date")
    no_recent_contact = last_contact.isNull() | (
        last_contact < as_of - timedelta(quiet_days)
    )
    eligible_accounts = (
        book.identified_accounts.filter(
            is_open()
            & F.col("assigned_agent").isNotNull()
            & (F.col("current_balance") > 0)
        )
        .join(latest_dates, "account_id", "left")
        .filter(no_recent_contact & F.col("promised_until").isNull())
    )
    sort_order = [F.desc("current_balance"), "account_id"]
    return top_n_per_group(
        eligible_accounts, ["assigned_agent"], sort_order, per_agent, "position"
    ).select(
        "assigned_agent", "position", "account_id", "current_balance", last_contact
    )
