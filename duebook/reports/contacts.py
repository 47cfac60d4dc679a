"""Reports on contact attempts: outcomes, conversion and frequency compliance."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import CONTACT_OUTCOMES, PROMISE_TO_PAY
from duebook.functions.dates import month_key, month_start
from duebook.functions.money import money_sum, safe_divide
from duebook.functions.promises import is_kept, kept_and_broken, kept_rate
from duebook.operators.promises import with_attributed_contact
from duebook.operators.ranking import top_n_per_group
from duebook.operators.sizing import repartition_by_keys
from duebook.operators.temporal import (
    as_of_join,
    collect_event_days,
    first_day_on_or_after,
)
from duebook.schemas import ACTIVITIES, PAYMENTS, PTPS
from duebook.sources.book import open_book


def channel_outcome_matrix(spark: SparkSession, book_dir: str) -> DataFrame:
    """Count attempts per outcome by month and channel. Unknown outcomes count as ``other_outcome``."""
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in CONTACT_OUTCOMES
    ]
    return (
        open_book(spark, book_dir)
        .clean(ACTIVITIES)
        .groupBy(month_start("activity_date").alias("month"), "channel")
        .agg(F.count("*").alias("attempts"), *outcome_counts)
        .withColumns(
            {
                "month": month_key("month"),
                "other_outcome": F.col("attempts") - sum(map(F.col, CONTACT_OUTCOMES)),
                "promise_rate": safe_divide(PROMISE_TO_PAY, "attempts"),
            }
        )
    )


def channel_ptp_conversion(spark: SparkSession, book_dir: str) -> DataFrame:
    """Attribute each promise to its originating contact and compute the kept rate per channel.

    Promises with no matching contact are grouped into an extra row where ``attributed`` is false.
    """
    book = open_book(spark, book_dir)
    return (
        with_attributed_contact(
            book.well_formed(PTPS), book.well_formed(ACTIVITIES), among=book.account_ids
        )
        .groupBy(F.col("contact").isNotNull().alias("attributed"), "contact.channel")
        .agg(
            F.count("*").alias("promises"),
            *kept_and_broken(),
            money_sum("promised_amount", where=is_kept()).alias("kept_amount"),
        )
        .withColumn("kept_rate", kept_rate())
    )


def payment_contact_attribution(
    spark: SparkSession, book_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Attribute payments to the last contact's agent and channel, looking back ``within_days`` days.

    Unattributed payments are grouped into an extra row, so totals reconcile with all clean payments.
    """
    book = open_book(spark, book_dir)
    payments_with_contact = as_of_join(
        book.well_formed(PAYMENTS),
        book.well_formed(ACTIVITIES),
        key="account_id",
        row_day="payment_date",
        event_day="activity_date",
        event_columns=["activity_id", "agent_id", "channel"],
        name="contact",
        within_days=within_days,
        among=book.account_ids,
    )
    is_attributed = F.col("contact").isNotNull().alias("attributed")
    return payments_with_contact.groupBy(
        is_attributed, "contact.agent_id", "contact.channel"
    ).agg(F.count("*").alias("payments"), money_sum("amount").alias("cash"))


def collection_funnel(spark: SparkSession, book_dir: str) -> DataFrame:
    """Count the accounts reaching each funnel stage (contacted, promised, paid) by placement month.

    A stage counts only if it occurs on or after the date of the previous stage.
    """
    book = open_book(spark, book_dir)
    stage_feeds = {"contacted": ACTIVITIES, "promised": PTPS, "paid": PAYMENTS}
    funnel = book.accounts.select("account_id", "placement_date")
    for previous_stage, stage in pairwise(["placement_date", *stage_feeds]):
        feed = stage_feeds[stage]
        event_days = collect_event_days(
            book.well_formed(feed), "account_id", feed.date_column, stage
        )
        stage_date = first_day_on_or_after(stage, F.col(previous_stage))
        funnel = funnel.join(event_days, "account_id", "left").withColumn(
            stage, stage_date
        )
    return (
        funnel.groupBy(month_start("placement_date").alias("placement_month"))
        .agg(
            F.count("*").alias("placed"),
            *(F.count(stage).alias(stage) for stage in stage_feeds),
            F.avg(F.datediff("paid", "placement_date")).alias("avg_days_to_pay"),
        )
        .withColumn("placement_month", month_key("placement_month"))
    )


def contact_frequency_breaches(
    spark: SparkSession, book_dir: str, *, weekly_limit: int = 7
) -> DataFrame:
    """Return the contact dates on which a debtor's rolling 7-day count exceeds ``weekly_limit``.

    Contacts are counted across all of the debtor's accounts and aggregated by day before windowing.
    """
    book = open_book(spark, book_dir)
    dated_activities = book.well_formed(ACTIVITIES).filter(
        F.col("activity_date").isNotNull()
    )
    rolling_window = (
        Window.partitionBy("debtor_id")
        .orderBy(F.unix_date("activity_date"))
        .rangeBetween(-6, 0)
    )
    contacts = book.with_account(dated_activities, "debtor_id").filter(
        F.col("debtor_id").isNotNull()
    )
    keys = ["debtor_id", "activity_date"]
    daily_counts = (
        repartition_by_keys(contacts, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("day_contacts"))
    )
    return (
        repartition_by_keys(daily_counts, ["debtor_id"])
        .withColumn("week_contacts", F.sum("day_contacts").over(rolling_window))
        .filter(F.col("week_contacts") > weekly_limit)
    )


def audit_sample(
    spark: SparkSession, book_dir: str, *, per_agent: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_agent`` contacts for each agent for quality control.

    Contacts with the lowest hash of seed, agent ID and activity ID are selected, so the sample is
    deterministic for a given seed regardless of row order, partitioning or duplicates.
    """
    keys = ["agent_id", "activity_id"]
    contacts = repartition_by_keys(
        open_book(spark, book_dir).clean(ACTIVITIES).select(*keys).dropna(), keys
    ).distinct()
    sample_hash = F.xxhash64(F.lit(seed), "agent_id", "activity_id")
    sampled_contacts = top_n_per_group(
        contacts, ["agent_id"], [sample_hash, "activity_id"], per_agent, "draw"
    )
    agent_totals = contacts.groupBy("agent_id").agg(
        F.count("activity_id").alias("agent_contacts")
    )
    return sampled_contacts.drop("draw").join(agent_totals, "agent_id")
