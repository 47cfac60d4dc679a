"""Event-time aggregations over the contact stream.

Lateness is determined per row from its activity and landing dates. State is stored in tables with no
watermark, so an on-time row is counted whenever its file arrives, and the results are independent of
file order and micro-batch boundaries.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.domain import PROMISE_TO_PAY
from duebook.functions.dates import month_number
from duebook.functions.money import safe_divide
from duebook.operators.frames import union_by_name
from duebook.schemas import ACTIVITIES, DATE, STRING, LONG, build_schema
from duebook.session import SparkThreadPool
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import GOLD, QUARANTINE, STATE, Lakehouse
from duebook.streaming.base import (
    KnownAccounts,
    LandingZone,
    StreamJob,
    build_delivery_writer,
    cached,
)

PERIOD_DAYS = 7

_AGENT_PERIOD_SCHEMA = build_schema(
    agent_id=STRING, period_start=DATE, contacts=LONG, promises=LONG
)
_EPISODE_SCHEMA = build_schema(
    account_id=STRING, first_date=DATE, last_date=DATE, attempts=LONG, promises=LONG
)


class _OnTimeContacts(StreamJob):
    """Base job for valid contacts that landed within ``late_days``.

    Rows outside that range are quarantined in ``set_aside``.
    """

    def __init__(
        self,
        name: str,
        landing: LandingZone,
        lakehouse: Lakehouse,
        accounts: DataFrame,
        late_days: int,
    ):
        super().__init__(landing, lakehouse)
        self._name = name
        self._accounts = KnownAccounts(lakehouse, accounts)
        self._late_days = late_days
        self.set_aside = DeliveryLog(
            lakehouse, QUARANTINE, f"{name}_not_on_time", ACTIVITIES.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            self._name: build_delivery_writer(
                self.landing.stream(self.spark, ACTIVITIES), self._route
            )
        }

    def _route(self, delivery_id: str, batch_df: DataFrame) -> None:
        is_on_time = (
            F.datediff("landed_date", "activity_date")
            .between(0, self._late_days)
            .eqNullSafe(True)
        )
        with SparkThreadPool(self.spark) as pool:
            quarantine_future = pool.submit(
                self.set_aside.append, delivery_id, batch_df.filter(~is_on_time)
            )
            self._count(
                delivery_id,
                self._accounts.clean(ACTIVITIES, batch_df.filter(is_on_time)),
            )
        quarantine_future.result()

    @abstractmethod
    def _count(self, delivery_id: str, contacts: DataFrame) -> None:
        """Idempotently merge a delivery's valid, on-time contacts into the aggregates."""


class AgentActivity(_OnTimeContacts):
    """Counts each agent's contacts and promises over seven-day windows that slide by one day."""

    def __init__(
        self,
        landing: LandingZone,
        lakehouse: Lakehouse,
        accounts: DataFrame,
        *,
        late_days: int = 7,
    ):
        super().__init__("agent_activity", landing, lakehouse, accounts, late_days)
        keys = ["agent_id", "period_start"]
        self._table = UpsertTable(
            lakehouse,
            GOLD,
            "agent_activity_live",
            _AGENT_PERIOD_SCHEMA,
            keys,
            part=month_number("period_start"),
        )

    def _count(self, delivery_id: str, contacts: DataFrame) -> None:
        period_starts = F.array(
            *(F.date_sub("activity_date", offset) for offset in range(PERIOD_DAYS))
        )
        daily_counts = (
            contacts.filter(F.col("agent_id").isNotNull())
            .groupBy("agent_id", "activity_date")
            .agg(
                F.count("*").alias("contacts"),
                F.count_if(F.col("outcome") == PROMISE_TO_PAY).alias("promises"),
            )
        )
        self._table.add(
            delivery_id,
            daily_counts.withColumn("period_start", F.explode(period_starts)),
        )

    def result(self) -> DataFrame:
        """Return every window with at least one contact, including windows that are still open."""
        return self._table.read().withColumn(
            "promise_rate", safe_divide("promises", "contacts")
        )


class ContactEpisodes(_OnTimeContacts):
    """Sessionizes each account's contacts into episodes, split by inactivity longer than ``gap_days``.

    An episode is written to ``closed`` once no future on-time contact can extend it. Until then it is
    stored as a single row in the open episodes table, regardless of its attempt count. Out-of-order files
    append partial episodes to ``closed``, which ``result`` merges with any others within ``gap_days``.
    """

    _OPEN = "open_contact_episodes"

    def __init__(
        self,
        landing: LandingZone,
        lakehouse: Lakehouse,
        accounts: DataFrame,
        *,
        late_days: int = 7,
        gap_days: int = 14,
    ):
        super().__init__("contact_episodes", landing, lakehouse, accounts, late_days)
        self._gap_days = gap_days
        self.closed = DeliveryLog(lakehouse, GOLD, "contact_episodes", _EPISODE_SCHEMA)

    def _count(self, delivery_id: str, contacts: DataFrame) -> None:
        if self.lakehouse.written_by(STATE, self._OPEN) == delivery_id:
            return
        daily_counts = contacts.groupBy(
            "account_id", F.col("activity_date").alias("first_date")
        ).agg(
            F.max("activity_date").alias("last_date"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("outcome") == PROMISE_TO_PAY).alias("promises"),
        )
        (max_landed_date,) = contacts.agg(F.max("landed_date")).first()
        inactive_days = F.datediff(F.lit(max_landed_date), "last_date")
        is_closed = (inactive_days > self._gap_days + self._late_days).eqNullSafe(True)
        with cached(
            self._joined(union_by_name([self.still_open(), daily_counts]))
        ) as episodes:
            self.closed.append(delivery_id, episodes.filter(is_closed))
            self.lakehouse.replace(
                STATE, self._OPEN, episodes.filter(~is_closed), delivery_id
            )

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge date intervals into episodes. Each spans at least a day, so there are few per account."""
        account_window = Window.partitionBy("account_id").orderBy("first_date")
        max_prev_end = F.max("last_date").over(
            account_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "follows_gap", F.datediff("first_date", max_prev_end) > self._gap_days
            )
            .withColumn("episode", F.count_if("follows_gap").over(account_window))
            .groupBy("account_id", "episode")
            .agg(
                F.min("first_date"),
                F.max("last_date"),
                F.sum("attempts"),
                F.sum("promises"),
            )
            .drop("episode")
            .toDF(*_EPISODE_SCHEMA.names)
        )

    def still_open(self) -> DataFrame:
        """Return the open episodes, which new contacts can still extend."""
        if self.lakehouse.written_by(STATE, self._OPEN) is None:
            return self.closed.read().limit(0)
        return self.lakehouse.read(STATE, self._OPEN)

    def result(self) -> DataFrame:
        """Return all closed and open episodes, flagging those that produced a promise to pay.

        Call only between runs: while a batch is being written, an episode can appear in both tables.
        """
        if self.is_running():
            raise RuntimeError("All episodes can be read only between runs.")
        episodes = self._joined(union_by_name([self.closed.read(), self.still_open()]))
        return episodes.withColumn("won_promise", F.col("promises") > 0).drop(
            "promises"
        )
