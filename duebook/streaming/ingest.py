"""Streaming ingestion from the landing zone into the Bronze and Silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.operators.cleaning import (
    clean_accounts,
    keep_positive,
    select_valid_account_ids,
)
from duebook.operators.frames import union_by_name
from duebook.operators.joins import anti_join, lookup_join, semi_join
from duebook.plans.bronze import stamp
from duebook.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    INGESTED_TS,
    TIMESTAMP,
    PAYMENTS,
    DOUBLE,
    STRING,
    build_schema,
)
from duebook.session import run_concurrently
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import BRONZE, QUARANTINE, SILVER, STATE, Lakehouse
from duebook.streaming.base import (
    KnownAccounts,
    LandingZone,
    StreamJob,
    build_delivery_writer,
    cached,
    rows_of,
)


class ActivityIngest(StreamJob):
    """Appends each contact file to Bronze exactly once, routing valid rows to Silver and orphans to quarantine."""

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse, accounts: DataFrame):
        super().__init__(landing, lakehouse)
        self._accounts = KnownAccounts(lakehouse, accounts)
        schema = build_schema(*ACTIVITIES.schema, **{INGESTED_TS: TIMESTAMP})
        self.bronze = DeliveryLog(lakehouse, BRONZE, "activities_live", schema)
        self.silver = DeliveryLog(lakehouse, SILVER, "activities_live", schema)
        self.orphans = DeliveryLog(lakehouse, QUARANTINE, "activities_live", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "activity_ingest": build_delivery_writer(
                self.landing.stream(self.spark, ACTIVITIES), self._ingest
            )
        }

    def _ingest(self, delivery_id: str, batch_df: DataFrame) -> None:
        bronze_df = self.bronze.append(delivery_id, stamp(batch_df))
        routes = {
            self.silver: self._accounts.clean(ACTIVITIES, bronze_df),
            self.orphans: self._accounts.orphans(bronze_df),
        }
        run_concurrently(
            self.spark, lambda table: table.append(delivery_id, routes[table]), routes
        )

    def result(self) -> DataFrame:
        """Return the Bronze, Silver and orphan row counts for each landing date."""
        tables = {
            "bronze_rows": self.bronze,
            "clean_rows": self.silver,
            "orphan_rows": self.orphans,
        }
        combined_df = union_by_name(
            table.read().select("landed_date", F.lit(1).alias(name))
            for name, table in tables.items()
        )
        return combined_df.groupBy("landed_date").agg(
            *(F.count(name).alias(name) for name in tables)
        )


class SilverAccounts(StreamJob):
    """Deduplicates accounts, keeping the first valid row of each regardless of arrival order or delay.

    The target table serves as the deduplication state. There is no watermark, so duplicates are
    detected however late they arrive.
    """

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse):
        super().__init__(landing, lakehouse)
        schema = build_schema(*ACCOUNTS.schema, recovery_pct=DOUBLE)
        bucket = lakehouse.bucket("account_id")
        self._table = UpsertTable(
            lakehouse, SILVER, "accounts_live", schema, ["account_id"], part=bucket
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "silver_accounts": build_delivery_writer(
                self.landing.stream(self.spark, ACCOUNTS), self._merge
            )
        }

    def _merge(self, delivery_id: str, batch_df: DataFrame) -> None:
        candidates = union_by_name(
            [self._table.matching(batch_df), batch_df.withColumn("is_new", F.lit(True))]
        )
        self._table.append(delivery_id, clean_accounts(candidates).filter("is_new"))

    def result(self) -> DataFrame:
        """Return the cleaned, deduplicated accounts."""
        return self._table.read()


class OrphanReplay(StreamJob):
    """Quarantines payments that arrive before their account, and releases them once it arrives.

    Payments are released only in the batch where their account ID is first seen. Quarantined payments
    never expire, so they are stored in a table rather than in the state store.
    """

    def __init__(self, landing: LandingZone, lakehouse: Lakehouse):
        super().__init__(landing, lakehouse)
        id_schema = build_schema(account_id=STRING)
        bucket = lakehouse.bucket("account_id")
        self._known_ids = DeliveryLog(
            lakehouse, STATE, "known_accounts", id_schema, part=bucket
        )
        self._ever_parked = DeliveryLog(
            lakehouse, QUARANTINE, "payments_parked", PAYMENTS.schema, part=bucket
        )
        self.released = DeliveryLog(lakehouse, SILVER, "payments_live", PAYMENTS.schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "orphan_replay": build_delivery_writer(
                self.landing.streams(self.spark, ACCOUNTS, PAYMENTS), self._route
            )
        }

    def _route(self, delivery_id: str, batch_df: DataFrame) -> None:
        join_keys = ["account_id"]
        incoming_ids = select_valid_account_ids(rows_of(batch_df, ACCOUNTS)).distinct()
        existing_ids = self._known_ids.read(self._known_ids.parts_of(incoming_ids))
        new_ids = self._known_ids.append(
            delivery_id, lookup_join(incoming_ids, existing_ids, join_keys, "left_anti")
        )
        replayed_payments = semi_join(
            self._ever_parked.read(self._ever_parked.parts_of(new_ids)),
            new_ids,
            join_keys,
        )
        payments = keep_positive(rows_of(batch_df, PAYMENTS), "amount")
        known_ids = self._known_ids.read(self._known_ids.parts_of(payments)).withColumn(
            "is_known", F.lit(True)
        )
        with cached(lookup_join(payments, known_ids, join_keys, "left")) as joined_df:
            self.released.append(
                delivery_id,
                union_by_name([replayed_payments, joined_df.filter("is_known")]),
            )
            self._ever_parked.append(delivery_id, joined_df.filter("is_known IS NULL"))

    def parked(self) -> DataFrame:
        """Return the quarantined payments whose account has not arrived yet."""
        return anti_join(
            self._ever_parked.read(), self._known_ids.read(), ["account_id"]
        )

    def result(self) -> DataFrame:
        """Return all payments with a positive amount, with ``state`` set to ``released`` or ``parked``."""
        by_state = {"released": self.released.read(), "parked": self.parked()}
        return union_by_name(
            payments.withColumn("state", F.lit(state))
            for state, payments in by_state.items()
        )
