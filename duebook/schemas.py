"""Feed definitions and schemas for a book of accounts.

Monetary columns use decimals so that sums are exact and independent of partitioning. Every
column may be null except the delivery metadata: ``src_order`` (position in the extract),
``extract_date`` and ``landed_date`` (the date a row was delivered).
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
STRING = StringType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

INGESTED_TS = "_ingested_ts"
DELIVERY_COLUMNS = ("src_order", "landed_date")


@dataclass(frozen=True, kw_only=True)
class Feed:
    """A source table definition, with the name of its cleaned Silver table if it has one."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    silver_table: str | None = None

    @property
    def business_fields(self) -> list[StructField]:
        """The source system fields, excluding delivery metadata."""
        return [column for column in self.schema if column.name not in DELIVERY_COLUMNS]


@dataclass(frozen=True, kw_only=True)
class FactFeed(Feed):
    """A fact table of dated account events. ``amount_column`` must be positive in a clean row."""

    id_column: str
    date_column: str
    amount_column: str | None = None


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable column per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_ACCOUNT_COLUMNS = {
    "account_id": STRING,
    "debtor_id": STRING,
    "original_creditor": STRING,
    "original_balance": MONEY,
    "current_balance": MONEY,
    "placement_date": DATE,
    "days_overdue": LONG,
    "debt_age_bucket": STRING,
    "status": STRING,
    "assigned_agent": STRING,
}

DEBTORS = Feed(
    name="debtors",
    schema=build_schema(
        src_order=LONG,
        debtor_id=STRING,
        region=STRING,
        age_band=STRING,
        employment_status=STRING,
    ),
)
ACCOUNTS = Feed(
    name="accounts",
    schema=build_schema(src_order=LONG, **_ACCOUNT_COLUMNS),
    silver_table="accounts_clean",
)
ACTIVITIES = FactFeed(
    name="collection_activities",
    schema=build_schema(
        activity_id=STRING,
        account_id=STRING,
        agent_id=STRING,
        activity_date=DATE,
        channel=STRING,
        outcome=STRING,
        landed_date=DATE,
    ),
    silver_table="activities_clean",
    id_column="activity_id",
    date_column="activity_date",
)
PTPS = FactFeed(
    name="ptps",
    schema=build_schema(
        ptp_id=STRING,
        account_id=STRING,
        created_date=DATE,
        promised_date=DATE,
        promised_amount=MONEY,
        status=STRING,
        landed_date=DATE,
    ),
    silver_table="ptps_clean",
    id_column="ptp_id",
    date_column="created_date",
    amount_column="promised_amount",
)
PAYMENTS = FactFeed(
    name="payments",
    schema=build_schema(
        payment_id=STRING,
        account_id=STRING,
        payment_date=DATE,
        amount=MONEY,
        payment_method=STRING,
        landed_date=DATE,
    ),
    silver_table="payments_clean",
    id_column="payment_id",
    date_column="payment_date",
    amount_column="amount",
)
SETTLEMENTS = FactFeed(
    name="settlements",
    schema=build_schema(
        settlement_id=STRING,
        account_id=STRING,
        original_balance=MONEY,
        settled_amount=MONEY,
        discount_pct=DOUBLE,
        settlement_date=DATE,
        approved_by=STRING,
        landed_date=DATE,
    ),
    silver_table="settlements_clean",
    id_column="settlement_id",
    date_column="settlement_date",
    amount_column="settled_amount",
)

# Incremental feeds: full account records from weekly extracts, and unparsed lines from CSV files.
ACCOUNT_UPDATES = Feed(
    name="account_updates",
    schema=build_schema(src_order=LONG, extract_date=DATE, **_ACCOUNT_COLUMNS),
)
LANDING_LINES = Feed(
    name="landing_lines",
    schema=build_schema(file_name=STRING, feed=STRING, line_no=LONG, line_text=STRING),
)

FACT_FEEDS = (ACTIVITIES, PTPS, PAYMENTS, SETTLEMENTS)
CLEANED_FEEDS = (ACCOUNTS, *FACT_FEEDS)
RAW_FEEDS = (DEBTORS, *CLEANED_FEEDS)
