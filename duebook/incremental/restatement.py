"""Monthly cash totals, restated when rows arrive after month-end close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import month_key, month_start
from duebook.functions.money import money_sum
from duebook.incremental.backlog import Backlog
from duebook.operators.cash import cash_entries
from duebook.operators.cleaning import keep_positive
from duebook.operators.joins import semi_join
from duebook.schemas import (
    DATE,
    MONEY_TOTAL,
    PAYMENTS,
    SETTLEMENTS,
    STRING,
    LONG,
    build_schema,
)
from duebook.sources.book import open_book
from duebook.sources.deliveries import UpsertTable
from duebook.sources.lakehouse import GOLD, Lakehouse

_MONTHLY_CASH_SCHEMA = build_schema(
    month=STRING,
    cash_at_close=MONEY_TOTAL,
    late_cash=MONEY_TOTAL,
    late_rows=LONG,
    last_restated=DATE,
    final_cash=MONEY_TOTAL,
)


class MonthlyCashLedger:
    """Monthly cash totals, split into cash known at month-end close and late-arriving cash."""

    def __init__(self, lakehouse: Lakehouse):
        self.table = UpsertTable(
            lakehouse, GOLD, "monthly_cash_restated", _MONTHLY_CASH_SCHEMA, ["month"]
        )

    def load(self, delivery_id: str, cash: DataFrame) -> DataFrame:
        """Add clean cash entries to the monthly totals. Only affected months are written and returned."""
        is_late = F.col("landed_date") > F.last_day("cash_date")
        monthly_deltas = (
            cash.filter(F.col("cash_date").isNotNull())
            .groupBy(month_start("cash_date").alias("month"))
            .agg(
                money_sum("amount", where=~is_late).alias("cash_at_close"),
                money_sum("amount", where=is_late).alias("late_cash"),
                F.count_if(is_late).alias("late_rows"),
                F.max(F.when(is_late, F.col("landed_date"))).alias("last_restated"),
                money_sum("amount").alias("final_cash"),
            )
            .withColumn("month", month_key("month"))
        )
        return self.table.add(delivery_id, monthly_deltas, last_restated=F.max)

    def read(self) -> DataFrame:
        """Return one row for each month that has cash entries."""
        return self.table.read()


def monthly_cash_restatement(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3
) -> DataFrame:
    """Load cash entries in arrival order and report each month's restatement from late-arriving rows."""
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    ledger = MonthlyCashLedger(lakehouse)
    pending_deliveries = Backlog(lakehouse, "cash", "landed_date").deliveries(
        [book.raw(PAYMENTS), book.raw(SETTLEMENTS)],
        lambda *feeds: keep_positive(cash_entries(*feeds, "landed_date"), "amount"),
        deliveries,
        ledger.table.deliveries(),
    )
    for delivery_id, delivery_df in pending_deliveries:
        ledger.load(
            delivery_id, semi_join(delivery_df, book.account_ids, ["account_id"])
        )
    return ledger.read()
