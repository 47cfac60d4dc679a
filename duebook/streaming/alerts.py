"""Alerts for promises to pay that are underpaid on their due date."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.functions.dates import month_number, month_number_range
from duebook.operators.cleaning import filter_well_formed_facts
from duebook.operators.frames import union_by_name
from duebook.operators.joins import semi_join
from duebook.operators.promises import has_period, with_paid_amount
from duebook.schemas import (
    DATE,
    MONEY,
    MONEY_TOTAL,
    PAYMENTS,
    PTPS,
    STRING,
    build_schema,
)
from duebook.session import SparkThreadPool
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import GOLD, STATE, Lakehouse
from duebook.streaming.base import (
    KnownAccounts,
    LandingZone,
    StreamJob,
    build_delivery_writer,
    cached,
    rows_of,
)

RAISED = "raised"
LOWERED = "lowered"
WITHDRAWN = "withdrawn"

# Placeholder for the last closed day before any rows have arrived.
_SENTINEL_DATE = date(1900, 1, 1)

# ``ptp_id`` may be null or duplicated, so each row is assigned a surrogate key on write.
_PROMISE_SCHEMA = build_schema(
    promise_key=STRING,
    ptp_id=STRING,
    account_id=STRING,
    created_date=DATE,
    promised_date=DATE,
    promised_amount=MONEY,
)
_PAYMENT_SCHEMA = build_schema(account_id=STRING, payment_date=DATE, amount=MONEY)
_ALERT_SCHEMA = build_schema(
    *_PROMISE_SCHEMA, paid_amount=MONEY_TOTAL, event=STRING, closed_day=DATE
)


class BrokenPromiseAlerts(StreamJob):
    """Raises an alert when an underpaid promise's due date closes, and updates it as late payments arrive.

    A day closes when rows land on a later day, or explicitly through ``close_day``. Incoming rows never
    close a day after ``last_day``, so one bad landing date cannot make every promise due. For a
    long-running job, pass ``last_day`` as a callable that returns the most recent completed day.

    Either feed can be arbitrarily late, which rules out a watermarked stream-stream join. Promises and
    payments are stored in tables instead, and each batch re-evaluates only newly due promises and the
    active alerts of accounts with new payments. The tables are partitioned by month, so a batch reads
    only the promises due and the payments made in the relevant periods.
    """

    def __init__(
        self,
        landing: LandingZone,
        lakehouse: Lakehouse,
        accounts: DataFrame,
        *,
        last_day: date | Callable[[], date],
    ):
        super().__init__(landing, lakehouse)
        self._accounts = KnownAccounts(lakehouse, accounts)
        self._last_day = last_day
        due_month = month_number("promised_date")
        payment_month = month_number("payment_date")
        self._promises = DeliveryLog(
            lakehouse, STATE, "alert_promises", _PROMISE_SCHEMA, part=due_month
        )
        self._payments = DeliveryLog(
            lakehouse, STATE, "alert_payments", _PAYMENT_SCHEMA, part=payment_month
        )
        keys = ["account_id", "promise_key"]
        bucket = lakehouse.bucket("account_id")
        self._alerts = UpsertTable(
            lakehouse, GOLD, "broken_promise_alerts", _ALERT_SCHEMA, keys, part=bucket
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        stream_df = self.landing.streams(self.spark, PTPS, PAYMENTS)
        return {
            "broken_promise_alerts": build_delivery_writer(stream_df, self._take_in)
        }

    def close_day(self, day: date) -> None:
        """Process pending files, close ``day`` and raise any alerts now due. Call only between runs."""
        self.catch_up()
        self._reassess(
            f"close-{day}",
            self._promises.read(parts=()),
            self._payments.read(parts=()),
            day,
        )

    def events(self) -> DataFrame:
        """Return the full change log: every alert raised, lowered or withdrawn, and when."""
        return self._alerts.changes()

    def result(self) -> DataFrame:
        """Return the active alerts with their paid amount and shortfall."""
        paid_amount = F.col("paid_amount").cast(MONEY)
        active_alerts = self._alerts.read().filter(F.col("event") != WITHDRAWN)
        return active_alerts.select(
            "ptp_id",
            "account_id",
            "promised_date",
            "promised_amount",
            paid_amount,
            (F.col("promised_amount") - paid_amount).cast(MONEY).alias("shortfall"),
        )

    def _take_in(self, delivery_id: str, batch_df: DataFrame) -> None:
        promises = self._accounts.clean(
            PTPS, rows_of(batch_df, PTPS).filter(has_period())
        )
        promise_key = F.concat_ws(
            "/", F.lit(delivery_id), F.monotonically_increasing_id()
        )
        payments = filter_well_formed_facts(PAYMENTS, rows_of(batch_df, PAYMENTS))
        with SparkThreadPool(self.spark) as pool:
            promises_future = pool.submit(
                self._promises.append,
                delivery_id,
                promises.withColumn("promise_key", promise_key),
            )
            payments_future = pool.submit(self._payments.append, delivery_id, payments)
            (day_to_close,) = batch_df.agg(F.date_sub(F.max("landed_date"), 1)).first()
        last_day = self._last_day() if callable(self._last_day) else self._last_day
        self._reassess(
            delivery_id,
            promises_future.result(),
            payments_future.result(),
            min(day_to_close or _SENTINEL_DATE, last_day),
        )

    def _reassess(
        self,
        delivery_id: str,
        new_promises: DataFrame,
        new_payments: DataFrame,
        day_to_close: date,
    ) -> None:
        # Each delivery's alerts are committed under a name suffixed with the last closed day, so that
        # day advances atomically with the write.
        closed_days = dict(name.split("@") for name in self._alerts.deliveries())
        if delivery_id in closed_days:
            return
        prev_closed_day = max(
            map(date.fromisoformat, closed_days.values()), default=_SENTINEL_DATE
        )
        closed_day = max(prev_closed_day, day_to_close)
        due_date = F.col("promised_date")
        was_due = due_date <= prev_closed_day
        active_alerts = self._alerts.matching(new_payments, ["account_id"]).filter(
            F.col("event") != WITHDRAWN
        )
        promises_in_range = self._promises.read(
            month_number_range(prev_closed_day, closed_day)
        )
        candidates = union_by_name(
            [
                promises_in_range.filter(~was_due & (due_date <= closed_day)),
                new_promises.filter(was_due),
                active_alerts.select(
                    *_PROMISE_SCHEMA.names, F.col("paid_amount").alias("paid_before")
                ),
            ]
        )
        with cached(candidates):
            alert_events = self._announcements(candidates).withColumn(
                "closed_day", F.lit(closed_day)
            )
            self._alerts.append(f"{delivery_id}@{closed_day}", alert_events)

    def _announcements(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates whose alert is raised, lowered or withdrawn, based on the amount paid."""
        start_date, end_date = candidates.agg(
            F.min("created_date"), F.max("promised_date")
        ).first()
        payments_in_range = self._payments.read(
            month_number_range(start_date, end_date) if start_date else ()
        )
        payments = semi_join(payments_in_range, candidates, ["account_id"])
        paid_amount = F.col("paid_amount")
        prev_paid_amount = F.col("paid_before")
        is_underpaid = paid_amount < F.col("promised_amount")
        event = (
            F.when(prev_paid_amount.isNull(), F.when(is_underpaid, RAISED))
            .when(~is_underpaid, WITHDRAWN)
            .when(paid_amount > prev_paid_amount, LOWERED)
        )
        return (
            with_paid_amount(candidates, payments)
            .withColumn("event", event)
            .dropna(subset="event")
        )
