"""Access to the raw tables and cleaned views of a book of accounts, the input to every job."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import utc_day
from duebook.operators.cash import cash_entries
from duebook.operators.cleaning import (
    clean_accounts,
    select_valid_account_ids,
    filter_well_formed_facts,
)
from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join, semi_join
from duebook.operators.ranking import keep_first
from duebook.schemas import (
    ACCOUNTS,
    DEBTORS,
    FACT_FEEDS,
    INGESTED_TS,
    PAYMENTS,
    RAW_FEEDS,
    SETTLEMENTS,
    FactFeed,
    Feed,
)
from duebook.sources.files import exists, join_path
from duebook.sources.lakehouse import BRONZE, SILVER, Lakehouse
from duebook.sources.scratch import materialize

# Column metadata key marking values that were imputed rather than supplied by the feed.
ASSUMED_METADATA_KEY = "assumed"


class Book:
    """Reader for a directory with one Parquet file or directory per feed, named ``<feed>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._raw_tables: dict[Feed, DataFrame] = {}

    def raw(self, feed: Feed) -> DataFrame:
        """Return all rows and columns of a feed, as delivered."""
        if feed not in self._raw_tables:
            path = join_path(self.folder, f"{feed.name}.parquet")
            self._raw_tables[feed] = self.spark.read.parquet(path)
        return self._raw_tables[feed]

    def raw_fact_index(self) -> DataFrame:
        """Union the raw rows of the four fact feeds, projected to their common columns."""
        return union_by_name(
            self.raw(feed).select(
                F.lit(feed.name).alias("source_table"),
                F.col(feed.id_column).alias("record_id"),
                "account_id",
                F.col(feed.date_column).alias("event_date"),
                "landed_date",
            )
            for feed in FACT_FEEDS
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """The cleaned accounts, one of which may have a null ID."""
        return clean_accounts(self.raw(ACCOUNTS))

    def store_accounts(self, *columns: str) -> None:
        """Materialize the deduplicated accounts for jobs that read them more than once.

        If ``columns`` are given, only those columns and ``account_id`` are retained.
        """
        accounts_df = (
            self.accounts.select("account_id", *columns) if columns else self.accounts
        )
        self.accounts = materialize(accounts_df)

    @property
    def identified_accounts(self) -> DataFrame:
        """The cleaned accounts with a non-null ID."""
        return self.accounts.filter(F.col("account_id").isNotNull())

    @cached_property
    def account_ids(self) -> DataFrame:
        """The IDs of the cleaned accounts. May contain duplicates."""
        return select_valid_account_ids(self.raw(ACCOUNTS))

    @cached_property
    def debtors(self) -> DataFrame:
        """The debtors with a non-null ID, deduplicated to the first row per ID in source order."""
        debtors_df = self.raw(DEBTORS).filter(F.col("debtor_id").isNotNull())
        deduplicated_df = keep_first(debtors_df, ["debtor_id"], ["src_order"])
        return deduplicated_df.select(
            *(field.name for field in DEBTORS.business_fields)
        )

    def well_formed(self, feed: FactFeed) -> DataFrame:
        """Return the facts that pass validation, without checking that their account is valid.

        Jobs that already join to the cleaned accounts use this to avoid a second join.
        """
        return filter_well_formed_facts(feed, self.raw(feed))

    def well_formed_cash(self, *extra_columns: str) -> DataFrame:
        """Return the well-formed payments and settlements as cash entries."""
        return cash_entries(
            self.well_formed(PAYMENTS), self.well_formed(SETTLEMENTS), *extra_columns
        )

    def clean(self, feed: Feed) -> DataFrame:
        """Return the account or fact rows that qualify for the Silver layer."""
        return (
            self.accounts
            if feed is ACCOUNTS
            else self._of_valid_accounts(self.well_formed(feed))
        )

    def clean_cash(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned payments and settlements as cash entries."""
        return self._of_valid_accounts(self.well_formed_cash(*extra_columns))

    def with_account(self, facts_df: DataFrame, *columns: str) -> DataFrame:
        """Inner join facts to the cleaned accounts, adding the given account columns."""
        return lookup_join(
            facts_df,
            self.identified_accounts.select("account_id", *columns),
            ["account_id"],
        )

    def with_debtor(self, accounts_df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given debtor columns onto a DataFrame with one row per account."""
        debtors_df = self.debtors.select("debtor_id", *columns)
        return lookup_join(
            accounts_df, debtors_df, ["debtor_id"], "left", skew_from=self.raw(ACCOUNTS)
        )

    def _of_valid_accounts(self, facts_df: DataFrame) -> DataFrame:
        return semi_join(facts_df, self.account_ids, ["account_id"])


class PublishedBook(Book):
    """Reader for the output of a pipeline run or the Silver jobs. Silver rows are not cleaned again."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lakehouse = Lakehouse(spark, self.folder)
        self._runs_seen: set[str] = set()

    def raw(self, feed: Feed) -> DataFrame:
        """Read a Bronze table. Fact tables without a ``landed_date`` column use the ingestion date."""
        if feed not in RAW_FEEDS:
            return super().raw(feed)
        bronze_df = self._read(BRONZE, feed.name)
        return _with_landed_date(bronze_df) if isinstance(feed, FactFeed) else bronze_df

    @cached_property
    def accounts(self) -> DataFrame:
        """The Silver accounts."""
        return self._read(SILVER, ACCOUNTS.silver_table)

    def store_accounts(self, *columns: str) -> None:
        """Do nothing, since the accounts are already materialized in Silver."""

    @cached_property
    def account_ids(self) -> DataFrame:
        """The IDs of the Silver accounts."""
        return self.identified_accounts.select("account_id")

    def well_formed(self, feed: FactFeed) -> DataFrame:
        """Read a Silver fact table."""
        return _with_landed_date(self._read(SILVER, feed.silver_table))

    def _of_valid_accounts(self, facts_df: DataFrame) -> DataFrame:
        return facts_df

    def _read(self, layer: str, table: str) -> DataFrame:
        if run_id := self._lakehouse.written_by(layer, table):
            self._runs_seen.add(run_id)
        if len(self._runs_seen) > 1:
            raise RuntimeError(
                f"The tables in {self.folder} are from different runs. Resume the latest."
            )
        return self._lakehouse.read(layer, table)


def _with_landed_date(facts_df: DataFrame) -> DataFrame:
    if "landed_date" in facts_df.columns:
        return facts_df
    return facts_df.select(
        "*",
        utc_day(INGESTED_TS).alias(
            "landed_date", metadata={ASSUMED_METADATA_KEY: True}
        ),
    )


def open_book(spark: SparkSession, folder: str) -> Book:
    """Open the book in ``folder``, which may hold a medallion run, raw Parquet tables or only Silver tables."""

    def path_exists(*segments: str) -> bool:
        return exists(spark, join_path(folder, *segments))

    is_raw = not path_exists(BRONZE, ACCOUNTS.name) and (
        path_exists(f"{ACCOUNTS.name}.parquet") or not path_exists(SILVER)
    )
    return Book(spark, folder) if is_raw else PublishedBook(spark, folder)
