"""Incremental account upserts and the agent leaderboard derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.accounts import balance_recovered
from duebook.functions.money import amount_or_zero
from duebook.incremental.backlog import INITIAL_LOAD_ID, iter_pending_updates
from duebook.operators.extracts import (
    RECENCY_COLUMNS,
    get_invalid_updates,
    valid_updates,
)
from duebook.operators.frames import union_by_name
from duebook.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    MONEY_TOTAL,
    STRING,
    LONG,
    build_schema,
)
from duebook.sources.book import open_book
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import GOLD, QUARANTINE, SILVER, Lakehouse

# Each row also stores the values it replaced, so totals can be updated from the changed rows alone.
_STORED_ACCOUNT_SCHEMA = build_schema(
    *ACCOUNT_UPDATES.schema,
    origin=STRING,
    replaced_agent=STRING,
    replaced_recovery=MONEY_TOTAL
)
_AGENT_TOTALS_SCHEMA = build_schema(
    assigned_agent=STRING,
    account_rows=LONG,
    accounts_managed=LONG,
    total_recovered=MONEY_TOTAL,
    recovered_change=MONEY_TOTAL,
)


class CurrentAccounts:
    """The latest valid record for each account, regardless of the order in which extracts arrive."""

    def __init__(self, lakehouse: Lakehouse):
        bucket = lakehouse.bucket("account_id")
        self.table = UpsertTable(
            lakehouse,
            SILVER,
            "accounts_current",
            _STORED_ACCOUNT_SCHEMA,
            ["account_id"],
            part=bucket,
        )
        self.quarantine = DeliveryLog(
            lakehouse, QUARANTINE, ACCOUNT_UPDATES.name, ACCOUNT_UPDATES.schema
        )

    def start(self, clean_accounts: DataFrame) -> DataFrame:
        """Run the initial load before any merge. Rows have no extract date, so any update supersedes them."""
        null_columns = dict.fromkeys(
            ["extract_date", "replaced_agent", "replaced_recovery"], F.lit(None)
        )
        return self.table.append(
            INITIAL_LOAD_ID,
            clean_accounts.withColumns({"origin": F.lit("kept"), **null_columns}),
        )

    def merge(self, delivery_id: str, updates: DataFrame) -> DataFrame:
        """Upsert valid updates that are newer than the stored rows, and return the changed rows."""
        self.quarantine.append(delivery_id, get_invalid_updates(updates))
        previous = F.col("previous")
        changes = self.table.newer_rows(
            valid_updates(updates), RECENCY_COLUMNS
        ).withColumns(
            {
                "origin": F.when(previous["origin"] != "inserted", "updated").otherwise(
                    "inserted"
                ),
                "replaced_agent": previous["assigned_agent"],
                "replaced_recovery": previous["original_balance"]
                - previous["current_balance"],
            }
        )
        return self.table.append(delivery_id, changes)

    def read(self) -> DataFrame:
        """Return the accounts with their extract date and origin (kept, updated or inserted)."""
        columns = [field.name for field in ACCOUNTS.business_fields]
        return self.table.read().select(*columns, "extract_date", "origin")


class IncrementalLeaderboard:
    """Per-agent totals, updated incrementally from account changes without a full recompute."""

    def __init__(self, lakehouse: Lakehouse):
        self._accounts = CurrentAccounts(lakehouse)
        self.table = UpsertTable(
            lakehouse,
            GOLD,
            "agent_leaderboard_current",
            _AGENT_TOTALS_SCHEMA,
            ["assigned_agent"],
        )

    def start(self, clean_accounts: DataFrame) -> None:
        """Store the initial leaderboard, the baseline against which changes are measured."""
        self.table.add(
            INITIAL_LOAD_ID, _compute_agent_deltas(self._accounts.start(clean_accounts))
        )

    def merge(self, delivery_id: str, updates: DataFrame) -> None:
        """Subtract each changed account from its previous agent's totals and add it to its current agent's."""
        self.table.add(
            delivery_id,
            _compute_agent_deltas(self._accounts.merge(delivery_id, updates)),
        )

    def read(self) -> DataFrame:
        """Return the totals for agents with at least one account."""
        return self.table.read().filter(F.col("account_rows") > 0).drop("account_rows")


def _compute_agent_deltas(changes: DataFrame) -> DataFrame:
    def build_deltas(agent_column: str, recovered: Column, sign: int) -> DataFrame:
        amount = amount_or_zero(recovered) * sign
        return changes.filter(F.col(agent_column).isNotNull()).select(
            F.col(agent_column).alias("assigned_agent"),
            F.lit(sign).alias("account_rows"),
            F.when(F.col("account_id").isNull(), 0)
            .otherwise(sign)
            .alias("accounts_managed"),
            amount.alias("total_recovered"),
            F.when(F.col("origin") == "kept", 0)
            .otherwise(amount)
            .alias("recovered_change"),
        )

    return union_by_name(
        [
            build_deltas("assigned_agent", balance_recovered(), 1),
            build_deltas("replaced_agent", F.col("replaced_recovery"), -1),
        ]
    )


def accounts_upsert(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3
) -> DataFrame:
    """Upsert pending extracts into the clean accounts and return each account's latest valid state."""
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    accounts = CurrentAccounts(lakehouse)
    accounts.start(book.accounts)
    for delivery_id, updates in iter_pending_updates(
        book, lakehouse, deliveries, accounts.table.deliveries()
    ):
        accounts.merge(delivery_id, updates)
    return accounts.read()


def agent_leaderboard_refresh(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3
) -> DataFrame:
    """Refresh the stored leaderboard from pending extracts and report each agent's change in recovery.

    When an account is reassigned, its entire recovered amount is attributed to the new agent.
    """
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    leaderboard = IncrementalLeaderboard(lakehouse)
    leaderboard.start(book.accounts)
    for delivery_id, updates in iter_pending_updates(
        book, lakehouse, deliveries, leaderboard.table.deliveries()
    ):
        leaderboard.merge(delivery_id, updates)
    return leaderboard.read()
