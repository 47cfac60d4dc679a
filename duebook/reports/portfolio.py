"""Portfolio-level reports on composition, ageing and recovery."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import BOOK_START, LAST_CLOSED_DAY
from duebook.functions.accounts import balance_recovered, is_open
from duebook.functions.bands import debt_age_bucket
from duebook.functions.dates import (
    month_ends,
    month_key,
    month_start,
    calendar_months_between,
)
from duebook.functions.money import money_sum, safe_divide
from duebook.operators.frames import union_by_name
from duebook.operators.running import with_running_sum
from duebook.operators.sizing import aggregate_by_key
from duebook.operators.temporal import collect_event_days, first_day_on_or_after
from duebook.schemas import MONEY_TOTAL, PAYMENTS
from duebook.sources.book import Book, open_book
from duebook.sources.lakehouse import GOLD, Lakehouse
from duebook.sources.scratch import materialize


def recoverable_book(spark: SparkSession, book_dir: str) -> DataFrame:
    """Sum open balances by creditor, region and employment status, with subtotals.

    ``depth`` is the number of columns a row is grouped by, which distinguishes a subtotal from a
    group with a null key. The grand total (depth 0) is returned even for an empty book.
    """
    book = open_book(spark, book_dir)
    dimensions = ["original_creditor", "region", "employment_status"]
    segments = (
        book.with_debtor(book.accounts.filter(is_open()), "region", "employment_status")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("accounts"), F.sum("current_balance").alias("balance"))
    )
    aggregations = [
        F.coalesce(F.sum("accounts"), F.lit(0)).alias("accounts"),
        money_sum("balance").alias("recoverable_balance"),
    ]
    depth = (
        (len(dimensions) - F.bit_count(F.grouping_id())).cast("bigint").alias("depth")
    )
    subtotals = (
        segments.rollup(*dimensions)
        .agg(depth, *aggregations)
        .filter(F.col("depth") > 0)
    )
    grand_total = segments.agg(F.lit(0).alias("depth"), *aggregations)
    return union_by_name([subtotals, grand_total]).select(
        "depth", *dimensions, "accounts", "recoverable_balance"
    )


def recovery_cube(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of recovery metrics by creditor, age bucket and status to the Gold layer.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: creditor (4), age bucket (2), status (1).
    """
    dimensions = ["original_creditor", "debt_age_bucket", "status"]
    cube_keys = ["rolled_up", *dimensions]
    num_grouping_sets = 2 ** len(dimensions)

    def expand_grouping_sets(df: DataFrame, *value_columns: str) -> DataFrame:
        """Replicate each row once per grouping set, setting rolled-up dimensions to null."""
        expanded = df.withColumn(
            "rolled_up",
            F.explode(F.lit(list(range(num_grouping_sets))).cast("array<bigint>")),
        )
        masked_dimensions = [
            F.when(
                F.col("rolled_up").bitwiseAND(num_grouping_sets >> position) == 0,
                F.col(name),
            ).alias(name)
            for position, name in enumerate(dimensions, start=1)
        ]
        return expanded.select("rolled_up", *masked_dimensions, *value_columns)

    accounts = materialize(
        open_book(spark, book_dir).accounts.select(
            *dimensions, "debtor_id", "original_balance", "current_balance"
        )
    )
    totals = accounts.groupBy(*dimensions).agg(
        F.count("*").alias("accounts"),
        F.sum("original_balance").alias("original"),
        F.sum(balance_recovered()).alias("recovered"),
    )
    # Distinct debtor counts are not additive. Co-locate each debtor's accounts before expanding them.
    debtor_cells = aggregate_by_key(
        accounts.filter(F.col("debtor_id").isNotNull()),
        ["debtor_id"],
        lambda df: expand_grouping_sets(df, "debtor_id").distinct(),
        weight=num_grouping_sets,
    )
    debtor_counts = debtor_cells.groupBy(*cube_keys).agg(F.count("*").alias("debtors"))
    cube = (
        union_by_name(
            [
                expand_grouping_sets(totals, "accounts", "original", "recovered"),
                debtor_counts,
            ]
        )
        .groupBy(*cube_keys)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("accounts", "debtors")
            ),
            money_sum("original").alias("total_original"),
            money_sum("recovered").alias("total_recovered"),
        )
        .withColumn(
            "weighted_recovery", safe_divide("total_recovered", "total_original")
        )
    )
    return Lakehouse(spark, output_dir).replace(GOLD, "recovery_cube", cube)


def balance_concentration(spark: SparkSession, book_dir: str) -> DataFrame:
    """Split open accounts into 100 equal-sized groups by descending balance and return exact totals.

    Each distinct balance and each percentile covers a contiguous range of ranks. Accounts are
    allocated by the overlap of those ranges, which avoids ranking individual accounts.
    """
    balance = F.col("current_balance")
    outstanding_accounts = open_book(spark, book_dir).accounts.filter(
        is_open() & (balance > 0)
    )
    histogram = materialize(outstanding_accounts.groupBy(balance).count())
    total_accounts = F.lit(histogram.agg(F.sum("count")).first()[0] or 1).cast("bigint")

    def get_percentile(preceding_count: Column) -> Column:
        return F.call_function("div", preceding_count * 100, total_accounts) + 1

    def get_last_rank(percentile: Column) -> Column:
        return F.call_function("div", percentile * total_accounts + 99, F.lit(100))

    # Each distinct balance covers the rank range (offset, last_rank].
    last_rank = F.col("through")
    percentile = F.col("percentile")
    offset = last_rank - F.col("count")
    overlap_start = F.greatest(offset, get_last_rank(percentile - 1))
    overlap = F.least(last_rank, get_last_rank(percentile)) - overlap_start
    # Unpartitioned windows are safe here: the aggregated result has at most 100 rows.
    cumulative_window = Window.orderBy("percentile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_running_sum(histogram, [], [balance.desc()], F.col("count"), "through")
        .withColumn(
            "percentile",
            F.explode(
                F.sequence(get_percentile(offset), get_percentile(last_rank - 1))
            ),
        )
        .filter(overlap > 0)
        .groupBy("percentile")
        .agg(
            F.sum(overlap).alias("accounts"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            money_sum(balance * overlap).alias("total_balance"),
        )
        .withColumn(
            "cumulative_share",
            safe_divide(
                F.sum("total_balance").over(cumulative_window),
                F.sum("total_balance").over(full_window),
            ),
        )
    )


def vintage_recovery_curves(
    spark: SparkSession,
    book_dir: str,
    *,
    first_day: date = BOOK_START,
    last_day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return monthly cash and cumulative recovery per vintage (placement month) up to ``last_day``.

    Cash dated before an account's placement month is assigned to the placement month.
    """
    book = open_book(spark, book_dir)
    book.store_accounts("placement_date", "original_balance")
    in_period = F.col("placement_date").between(first_day, last_day)
    vintage = month_start("placement_date").alias("vintage")
    month_offsets = F.sequence(
        F.lit(0), calendar_months_between("vintage", F.lit(last_day))
    )
    placements = (
        book.accounts.filter(in_period)
        .groupBy(vintage)
        .agg(F.sum("original_balance").alias("placed"))
        .withColumn("months_on_book", F.explode(month_offsets))
    )
    cash_to_date = book.well_formed_cash().filter(F.col("cash_date") <= last_day)
    months_on_book = F.greatest(
        calendar_months_between("placement_date", "cash_date"), F.lit(0)
    )
    cash = (
        book.with_account(cash_to_date, "placement_date")
        .filter(in_period)
        .select(vintage, months_on_book.alias("months_on_book"), "amount")
    )
    cumulative_window = Window.partitionBy("vintage").orderBy("months_on_book")
    return (
        union_by_name([placements, cash])
        .groupBy(
            "vintage", F.col("months_on_book").cast("bigint").alias("months_on_book")
        )
        .agg(
            money_sum("placed").alias("placed_balance"),
            money_sum("amount").alias("month_cash"),
        )
        .withColumn(
            "cumulative_cash",
            F.sum("month_cash").over(cumulative_window).cast(MONEY_TOTAL),
        )
        .withColumns(
            {
                "vintage": month_key("vintage"),
                "recovery": safe_divide("cumulative_cash", "placed_balance"),
            }
        )
    )


def _compute_outstanding_balances(book: Book, last_day: date) -> DataFrame:
    """Return each account's closing balance (``owed``) for its placement month and later months with cash.

    Cash is pre-aggregated, so an account's window partition has at most one cash row per month.
    """
    placements = book.accounts.filter(F.col("placement_date") <= last_day).select(
        "account_id",
        "placement_date",
        "original_balance",
        month_start("placement_date").alias("month"),
    )
    monthly_cash = (
        book.well_formed_cash()
        .filter(F.col("cash_date") <= last_day)
        .groupBy("account_id", month_start("cash_date").alias("month"))
        .agg(F.sum("amount").alias("cash"), F.bool_or("is_settlement").alias("settles"))
    )
    # Cash rows have a null placement date, so they sort before the placement row in the same month.
    account_window = Window.partitionBy("account_id").orderBy("month", "placement_date")
    balance = F.max("original_balance").over(account_window) - F.zeroifnull(
        F.sum("cash").over(account_window)
    )
    is_outstanding = (balance > 0) & (F.count_if("settles").over(account_window) == 0)
    balances = union_by_name([placements, monthly_cash]).select(
        "account_id",
        "month",
        F.max("placement_date").over(account_window).alias("placed_on"),
        F.when(is_outstanding, balance).otherwise(0).alias("owed"),
    )
    return balances.filter(F.col("placed_on").isNotNull())


def month_end_ageing(
    spark: SparkSession,
    book_dir: str,
    *,
    first_day: date = BOOK_START,
    last_day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Reconstruct outstanding balances by age bucket at each month end in the period.

    To avoid replicating accounts for every month, each account emits a delta only in months when it
    is placed or receives cash. Deltas are aggregated by placement date, the only account attribute
    that affects the bucket, then applied to their own month end and every later one.
    """
    balance = F.col("owed")
    previous_balance = F.lag(balance, default=0).over(
        Window.partitionBy("account_id").orderBy("month")
    )
    deltas = (
        _compute_outstanding_balances(open_book(spark, book_dir), last_day)
        .withColumn(
            "accounts", (balance > 0).cast("int") - (previous_balance > 0).cast("int")
        )
        .withColumn("balance", balance - previous_balance)
        .groupBy("placed_on", "month")
        .agg(F.sum("accounts").alias("accounts"), F.sum("balance").alias("balance"))
    )
    return (
        deltas.withColumn("month_end", F.explode(month_ends(first_day, last_day)))
        .filter(F.col("month_end") >= F.col("month"))
        .groupBy(
            "month_end",
            debt_age_bucket(F.datediff("month_end", "placed_on")).alias(
                "debt_age_bucket"
            ),
        )
        .agg(
            F.sum("accounts").alias("accounts"),
            money_sum("balance").alias("outstanding_balance"),
        )
        .filter(F.col("accounts") > 0)
    )


def time_to_first_payment(
    spark: SparkSession, book_dir: str, *, last_day: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return each creditor's Kaplan-Meier curve of days from placement to first payment.

    Accounts with no payment by ``last_day`` are right-censored at that date, so recently placed
    accounts do not bias the curve downward.
    """
    book = open_book(spark, book_dir)
    payments = book.well_formed(PAYMENTS).filter(F.col("payment_date") <= last_day)
    first_payment = first_day_on_or_after("payment_days", F.col("placement_date"))
    observation_end = F.coalesce("first_payment", F.lit(last_day))
    creditor_window = Window.partitionBy("original_creditor")
    survival_probability = F.product(1 - F.col("first_payments") / F.col("at_risk"))
    return (
        book.identified_accounts.filter(F.col("placement_date") <= last_day)
        .join(
            collect_event_days(payments, "account_id", "payment_date", "payment_days"),
            "account_id",
            "left",
        )
        .withColumn("first_payment", first_payment)
        .groupBy(
            "original_creditor",
            F.datediff(observation_end, "placement_date")
            .cast("bigint")
            .alias("days_on_book"),
        )
        .agg(
            F.count("*").alias("at_risk"),
            F.count("first_payment").alias("first_payments"),
        )
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(creditor_window.orderBy(F.desc("days_on_book"))),
        )
        .filter(F.col("first_payments") > 0)
        .withColumn(
            "paid_share",
            1 - survival_probability.over(creditor_window.orderBy("days_on_book")),
        )
    )
