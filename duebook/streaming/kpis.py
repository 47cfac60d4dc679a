"""Streaming jobs that incrementally update the KPI tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.domain import PROMISE_BROKEN, PROMISE_KEPT
from duebook.functions.dates import month_key
from duebook.functions.promises import kept_rate
from duebook.operators.cash import cash_entries
from duebook.operators.frames import union_by_name
from duebook.plans.kpis import entries_by_month
from duebook.schemas import (
    DATE,
    MONEY_TOTAL,
    PAYMENTS,
    PTPS,
    SETTLEMENTS,
    STRING,
    LONG,
    build_schema,
)
from duebook.sources.deliveries import UpsertTable
from duebook.sources.lakehouse import GOLD, STATE, Lakehouse
from duebook.streaming.base import (
    KnownAccounts,
    LandingZone,
    StreamJob,
    build_delivery_writer,
    rows_of,
)

_CASH_FEEDS = (PAYMENTS, SETTLEMENTS)
_MONTHLY_CASH_SCHEMA = build_schema(
    month=STRING,
    payments_collected=MONEY_TOTAL,
    settlements_collected=MONEY_TOTAL,
    total_cash_collected=MONEY_TOTAL,
)

# Fields stored for each promise version. Their order is the sort order used to select the latest one.
_PROMISE_VERSION_SCHEMA = build_schema(
    landed_date=DATE, status=STRING, promised_date=DATE
)
_PROMISE_SCHEMA = build_schema(
    *_PROMISE_VERSION_SCHEMA, ptp_id=STRING, replaced=_PROMISE_VERSION_SCHEMA
)
_MONTHLY_PROMISES_SCHEMA = build_schema(
    due_month=STRING, promises=LONG, kept=LONG, broken=LONG
)


class MonthlyCash(StreamJob):
    """Maintains monthly cash totals, upserting only the months affected by each batch.

    State is one row per month, so no watermark is needed and late-arriving data is always included.
    """

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse, accounts: DataFrame):
        super().__init__(landing, lakehouse)
        self._accounts = KnownAccounts(lakehouse, accounts)
        self._table = UpsertTable(
            lakehouse, GOLD, "monthly_cash_live", _MONTHLY_CASH_SCHEMA, ["month"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "monthly_cash": build_delivery_writer(
                self.landing.streams(self.spark, *_CASH_FEEDS), self._add
            )
        }

    def _add(self, delivery_id: str, batch_df: DataFrame) -> None:
        feed_dfs = [
            self._accounts.clean(feed, rows_of(batch_df, feed)) for feed in _CASH_FEEDS
        ]
        self._table.add(delivery_id, entries_by_month(cash_entries(*feed_dfs)))

    def result(self) -> DataFrame:
        """Return the cash collected each month from payments and settlements."""
        return self._table.read()


class KeptRates(StreamJob):
    """Maintains the promise kept rate per due month, counting only the latest version of each promise.

    When a correction supersedes the stored version, the old version is retracted from its due month.
    """

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse, accounts: DataFrame):
        super().__init__(landing, lakehouse)
        self._accounts = KnownAccounts(lakehouse, accounts)
        bucket = lakehouse.bucket("ptp_id")
        self._promises = UpsertTable(
            lakehouse,
            STATE,
            "promise_versions",
            _PROMISE_SCHEMA,
            ["ptp_id"],
            part=bucket,
        )
        self._months = UpsertTable(
            lakehouse, GOLD, "kept_rates_live", _MONTHLY_PROMISES_SCHEMA, ["due_month"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "kept_rates": build_delivery_writer(
                self.landing.stream(self.spark, PTPS), self._update
            )
        }

    def _update(self, delivery_id: str, batch_df: DataFrame) -> None:
        promises = self._accounts.clean(
            PTPS, batch_df.filter(F.col("ptp_id").isNotNull())
        )
        newer_versions = self._promises.newer_rows(
            promises, _PROMISE_VERSION_SCHEMA.names
        )
        prev_version = F.col("previous").dropFields("ptp_id", "replaced")
        changes = self._promises.append(
            delivery_id, newer_versions.withColumn("replaced", prev_version)
        )
        retractions = changes.filter(F.col("replaced").isNotNull()).select("replaced.*")
        self._months.add(
            delivery_id,
            union_by_name(
                [_to_count_deltas(changes, 1), _to_count_deltas(retractions, -1)]
            ),
        )

    def result(self) -> DataFrame:
        """Return the total, kept and broken promise counts and the kept rate for each due month."""
        return (
            self._months.read()
            .filter(F.col("promises") > 0)
            .withColumn("kept_rate", kept_rate())
        )


def _to_count_deltas(versions: DataFrame, sign: int) -> DataFrame:
    def build_status_delta(status: str) -> Column:
        return F.when(F.col("status") == status, sign).otherwise(0)

    return versions.select(
        month_key("promised_date").alias("due_month"),
        F.lit(sign).alias("promises"),
        build_status_delta(PROMISE_KEPT).alias("kept"),
        build_status_delta(PROMISE_BROKEN).alias("broken"),
    )
