"""Test cleaning rules and KPIs on a dataset small enough to verify by hand."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from duebook.operators.cleaning import clean_accounts, clean_facts, keep_positive
from duebook.plans import silver
from duebook.schemas import ACCOUNTS, PAYMENTS
from duebook.sources.book import open_book
from duebook.sources.lakehouse import Lakehouse
from tests.support.books import create_df, table, write_book
from tests.support.compare import assert_same_rows, rows, texts

ACCOUNT_ROWS = table(
    "account_id original_balance current_balance debt_age_bucket assigned_agent",
    ("A1", 0, 0, "31-60", "G1"),
    ("A1", 1000, 400, "31-60", "G1"),
    ("A1", 9000, 0, "365+", "G2"),
    ("A2", 2000, 1500, "31-60", "G1"),
    ("A3", -5, 0, "61-90", "G2"),
    ("A4", None, 10, "61-90", "G2"),
    ("A5", 100, 150, "181-365", "G2"),
    ("A6", 500, None, "365+", "G3"),
    ("A7", 300, 0, None, None),
)
PAYMENT_ROWS = table(
    "payment_id account_id payment_date amount",
    ("Y1", "A1", "2025-01-31", 100),
    ("Y2", "A2", "2025-02-01", 50),
    ("Y2", "A2", "2025-02-01", 50),
    ("Y3", "A3", "2025-02-10", 70),
    ("Y4", "A1", "2025-02-11", 0),
    ("Y5", "A99", "2025-02-12", -1),
    ("Y6", "A1", None, 5),
)
SETTLEMENT_ROWS = table(
    "settlement_id account_id original_balance settled_amount discount_pct settlement_date",
    ("S1", "A1", 1000, 700, 0.3, "2025-02-15"),
    ("S2", "A2", 2000, 600, 0.7, "2025-04-01"),
    ("S3", "A5", 100, 100, 0.0, "2025-04-02"),
    ("S4", "A7", 300, 0, 1.0, "2025-04-03"),
)
PROMISE_ROWS = table(
    "account_id promised_amount status",
    ("A1", 10, "kept"),
    ("A2", 10, "kept"),
    ("A2", 10, "broken"),
    ("A2", 10, "pending"),
    ("A2", 10, "Kept"),
    ("A2", 10, None),
    ("A2", None, "broken"),
    ("A3", 10, "broken"),
)


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("book"),
        accounts=ACCOUNT_ROWS,
        collection_activities=table(
            "activity_id account_id", ("C1", "A1"), ("C2", "A99"), ("C3", None)
        ),
        ptps=PROMISE_ROWS,
        payments=PAYMENT_ROWS,
        settlements=SETTLEMENT_ROWS,
    )


def test_deduplication_keeps_first_valid_row_per_account(spark, book):
    accounts = silver.silver_accounts(spark, book).select("src_order", "recovery_pct")
    assert_same_rows(accounts, [(2, 0.6), (4, 0.25), (7, -0.5), (8, None), (9, 1.0)])


def test_contacts_without_a_known_account_are_rejected(spark, book):
    assert texts(silver.silver_activities(spark, book), "activity_id") == ["C1"]


def test_orphaned_facts_are_rejected_and_duplicates_are_kept(spark, book):
    payments = silver.publish_silver(open_book(spark, book), Lakehouse(spark), PAYMENTS)
    assert sorted(texts(payments.rows, "payment_id")) == ["Y1", "Y2", "Y2", "Y6"]
    assert (payments.clean, payments.rejected) == (4, 3)


def test_null_account_id_is_deduplicated_and_matches_no_facts(spark):
    accounts = clean_accounts(
        create_df(
            spark, ACCOUNTS, table("account_id original_balance", (None, 5), (None, 6))
        )
    )
    payments = create_df(spark, PAYMENTS, table("account_id amount", (None, 1)))
    assert texts(accounts, "original_balance") == ["5.00"]
    assert clean_facts(PAYMENTS, payments, accounts).isEmpty()


def test_nan_is_not_a_positive_amount(spark):
    amounts = spark.createDataFrame(
        [(1.0,), (0.0,), (float("nan"),), (None,)], "amount double"
    )
    assert rows(keep_positive(amounts, "amount")) == [(1.0,)]


def test_cleaning_is_idempotent_and_ignores_row_order(spark, hostile_book):
    book = open_book(spark, hostile_book)
    assert_same_rows(clean_accounts(book.accounts), book.accounts)
    assert_same_rows(
        clean_accounts(book.raw(ACCOUNTS).orderBy(F.rand(1)).repartition(7)),
        book.accounts,
    )
    assert_same_rows(
        clean_facts(PAYMENTS, book.clean(PAYMENTS), book.accounts), book.clean(PAYMENTS)
    )
