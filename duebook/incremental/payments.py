"""Incremental deduplication of a payment feed that contains resent and corrected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.incremental.backlog import Backlog
from duebook.operators.frames import union_by_name
from duebook.quality.rejections import PASSED, build_account_registry, with_verdict
from duebook.schemas import ACCOUNTS, PAYMENTS, STRING, LONG, build_schema
from duebook.sources.book import open_book
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import QUARANTINE, SILVER, Lakehouse
from duebook.sources.scratch import materialize

# Keep the latest delivered row per payment. The other columns break ties, so merge order does not matter.
_DEDUP_ORDER_COLUMNS = (
    "landed_date",
    "amount",
    "payment_date",
    "account_id",
    "payment_method",
)


class MergedPayments:
    """The latest valid record for each payment id, with a count of the valid rows received for it."""

    def __init__(self, lakehouse: Lakehouse, accounts: DataFrame):
        self._register = materialize(build_account_registry(accounts))
        self.table = UpsertTable(
            lakehouse,
            SILVER,
            "payments_merged",
            build_schema(*PAYMENTS.schema, times_delivered=LONG),
            ["payment_id"],
            part=lakehouse.bucket("payment_id"),
        )
        self.quarantine = DeliveryLog(
            lakehouse,
            QUARANTINE,
            "payment_deliveries",
            build_schema(*PAYMENTS.schema, verdict=STRING),
        )

    def merge(self, delivery_id: str, payments: DataFrame) -> None:
        """Upsert valid rows that have a payment id, and quarantine the rest with their rejection reason."""
        verdict = F.col("verdict")
        is_missing_id = (verdict == PASSED) & F.col("payment_id").isNull()
        checked_df = materialize(
            with_verdict(payments, PAYMENTS, self._register).withColumn(
                "verdict", F.when(is_missing_id, "missing_id").otherwise(verdict)
            )
        )
        self.quarantine.append(delivery_id, checked_df.filter(verdict != PASSED))
        valid_df = checked_df.filter(verdict == PASSED).withColumn(
            "times_delivered", F.lit(1)
        )
        merged_df = (
            union_by_name([self.table.matching(valid_df), valid_df])
            .groupBy("payment_id")
            .agg(
                F.max(F.struct(*_DEDUP_ORDER_COLUMNS)).alias("winner"),
                F.sum("times_delivered").alias("times_delivered"),
            )
        )
        self.table.append(
            delivery_id, merged_df.select("payment_id", "winner.*", "times_delivered")
        )

    def read(self) -> DataFrame:
        """Return the merged payments."""
        return self.table.read()


def payments_merge(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3
) -> DataFrame:
    """Merge the payment feed in arrival order, deduplicating resent rows and applying corrections."""
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    payments = MergedPayments(lakehouse, book.raw(ACCOUNTS))
    pending_deliveries = Backlog(lakehouse, PAYMENTS.name, "landed_date").deliveries(
        [book.raw(PAYMENTS)],
        lambda feed: feed.select(*PAYMENTS.schema.names),
        deliveries,
        payments.table.deliveries(),
    )
    for delivery_id, delivery_df in pending_deliveries:
        payments.merge(delivery_id, delivery_df)
    return payments.read()
