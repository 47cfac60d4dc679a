"""Type 2 slowly changing dimension (SCD) tracking each account's status, agent and balance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.domain import AS_OF
from duebook.incremental.backlog import INITIAL_LOAD_ID, iter_pending_updates
from duebook.operators.extracts import valid_updates
from duebook.operators.frames import union_by_name
from duebook.operators.ranking import keep_last
from duebook.schemas import DATE, BOOLEAN, MONEY, STRING, LONG, build_schema
from duebook.sources.book import open_book
from duebook.sources.deliveries import UpsertTable
from duebook.sources.lakehouse import SILVER, Lakehouse

_TRACKED_COLUMNS = {
    "status": STRING,
    "assigned_agent": STRING,
    "current_balance": MONEY,
}
_STATE_SCHEMA = build_schema(
    account_id=STRING, extract_date=DATE, src_order=LONG, **_TRACKED_COLUMNS
)
_VERSIONED_STATE_SCHEMA = build_schema(
    *_STATE_SCHEMA, opens_version=BOOLEAN, valid_to=DATE
)


def _with_versions(snapshots: DataFrame) -> DataFrame:
    """Flag changes in the tracked columns and set ``valid_to``. Expects one snapshot per account and day."""
    account_window = Window.partitionBy("account_id")
    tracked = F.struct(*_TRACKED_COLUMNS)
    lookahead_window = account_window.orderBy(F.desc("extract_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return snapshots.withColumn(
        "opens_version",
        ~tracked.eqNullSafe(
            F.lag(tracked).over(account_window.orderBy("extract_date"))
        ),
    ).withColumn(
        "valid_to",
        F.min(F.when(F.col("opens_version"), F.col("extract_date"))).over(
            lookahead_window
        ),
    )


class AccountHistory:
    """Version history for all accounts. Each delivery rewrites only the accounts it contains.

    Unchanged snapshots are also stored, because a late-arriving extract dated just before one
    can turn it into a new version.
    """

    def __init__(self, lakehouse: Lakehouse):
        bucket = lakehouse.bucket("account_id")
        self.table = UpsertTable(
            lakehouse,
            SILVER,
            "account_history",
            _VERSIONED_STATE_SCHEMA,
            ["account_id"],
            part=bucket,
        )

    def start(self, clean_accounts: DataFrame, as_of: date) -> None:
        """Create each account's initial version before any merge. A same-day update supersedes it."""
        initial_columns = {
            "extract_date": F.lit(as_of),
            "src_order": F.lit(None),
            "opens_version": F.lit(True),
            "valid_to": F.lit(None),
        }
        self.table.append(
            INITIAL_LOAD_ID,
            clean_accounts.filter(F.col("account_id").isNotNull()).withColumns(
                initial_columns
            ),
        )

    def merge(self, delivery_id: str, updates: DataFrame) -> None:
        """Merge valid updates into each account's stored history, ordered by extract date."""
        valid_df = valid_updates(updates)
        snapshots = union_by_name([self.table.matching(valid_df), valid_df]).select(
            *_STATE_SCHEMA.names
        )
        self.table.append(
            delivery_id,
            _with_versions(
                keep_last(snapshots, ["account_id", "extract_date"], ["src_order"])
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is exclusive, and null for the current version."""
        versions = self.table.read().filter("opens_version")
        return versions.select(
            "account_id",
            F.col("extract_date").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            *_TRACKED_COLUMNS,
        )


def account_history(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    deliveries: int = 3,
) -> DataFrame:
    """Seed the account history from the clean accounts at ``as_of``, then merge pending extracts."""
    book = open_book(spark, book_dir)
    lakehouse = Lakehouse(spark, output_dir)
    history = AccountHistory(lakehouse)
    history.start(book.accounts, as_of)
    for delivery_id, updates in iter_pending_updates(
        book, lakehouse, deliveries, history.table.deliveries()
    ):
        history.merge(delivery_id, updates)
    return history.read()
