"""Tests that incremental merges are idempotent, independent of delivery order and safe to retry."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook.domain import AS_OF
from duebook.incremental.accounts import (
    CurrentAccounts,
    IncrementalLeaderboard,
    accounts_upsert,
    agent_leaderboard_refresh,
)
from duebook.incremental.backlog import Backlog
from duebook.incremental.history import AccountHistory, account_history
from duebook.incremental.payments import MergedPayments, payments_merge
from duebook.incremental.restatement import MonthlyCashLedger, monthly_cash_restatement
from duebook.schemas import (
    ACCOUNT_UPDATES,
    ACCOUNTS,
    PAYMENTS,
    STRING,
    LONG,
    build_schema,
)
from duebook.session import run_concurrently
from duebook.sources.book import ASSUMED_METADATA_KEY, open_book
from duebook.sources.deliveries import DeliveryLog, UpsertTable
from duebook.sources.lakehouse import GOLD, Lakehouse
from duebook.sources.versions import commit_version, list_committed_versions
from duebook.specs import load_spec_sql
from tests.support.books import create_df, table, to_arrow, write_book
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    fetch_sql_rows,
    texts,
)
from tests.support.failures import crash_before_commit

TOTALS_SCHEMA = build_schema(key=STRING, total=LONG)


def test_log_ignores_duplicate_and_uncommitted_deliveries(spark):
    log = DeliveryLog(Lakehouse(spark), GOLD, "log", TOTALS_SCHEMA)
    assert rows(log.read()) == []
    log.append("monday", spark.createDataFrame([("a", 1)], TOTALS_SCHEMA))
    with crash_before_commit("log"):
        log.append("tuesday", spark.createDataFrame([("b", 2)], TOTALS_SCHEMA))
    assert rows(log.read()) == [("a", 1)]
    log.append("wednesday", spark.createDataFrame([("c", 3)], TOTALS_SCHEMA))
    assert rows(
        log.append("monday", spark.createDataFrame([("x", 9)], TOTALS_SCHEMA))
    ) == [("a", 1)]
    assert_same_rows(log.read(), [("a", 1), ("c", 3)])


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    def commit_competing_version(_):
        commit_version(spark, str(tmp_path), "fast", lambda version: None)

    with pytest.raises(RuntimeError, match="Another writer"):
        commit_version(spark, str(tmp_path), "slow", commit_competing_version)
    assert [
        version.label for version in list_committed_versions(spark, str(tmp_path))
    ] == ["fast"]


def test_compaction_preserves_totals(spark):
    totals = UpsertTable(
        Lakehouse(spark), GOLD, "totals", TOTALS_SCHEMA, ["key"], compact_every=2
    )
    for day in [1, 2, 3, 2, 4]:
        totals.add(
            f"in/day {day}:00",
            spark.createDataFrame(
                [(None, day), (f"k{day}", 1), (f"k{day}", 1)], TOTALS_SCHEMA
            ),
        )
    assert_same_rows(
        totals.read(), [(None, 10), ("k1", 2), ("k2", 2), ("k3", 2), ("k4", 2)]
    )
    assert totals.changes().count() == 8
    assert len({path.rpartition("/")[0] for path in totals.read().inputFiles()}) == 1


def test_compaction_limits_number_of_directories_scanned(spark):
    log = DeliveryLog(
        Lakehouse(spark), GOLD, "log", build_schema(id=LONG), compact_every=3
    )
    dir_counts = []
    for number in range(27):
        log.append(str(number), spark.range(number, number + 1, numPartitions=1))
        dir_counts.append(
            len({path.rpartition("/")[0] for path in log.read().inputFiles()})
        )
    assert (max(dir_counts), dir_counts[-1]) == (6, 1)
    assert_same_rows(log.read(), [(number,) for number in range(27)])


def test_partitions_are_sorted_and_lookups_push_down_key_range(spark, capsys):
    lakehouse = Lakehouse(spark, buckets=2)
    target = UpsertTable(
        lakehouse,
        GOLD,
        "t",
        build_schema(key=LONG),
        ["key"],
        part=lakehouse.bucket("key"),
    )
    keys_df = spark.range(500).selectExpr("nullif(id * 37 % 500, 0) AS key")
    target.append("first", keys_df)
    for file in target.read().inputFiles():
        file_keys = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["key"]
            .drop_null()
            .to_pylist()
        )
        assert file_keys == sorted(file_keys)

    matched_df = target.matching(keys_df.filter("key IN (40, 45)"))
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(key,40), LessThanOrEqual(key,45)" in capsys.readouterr().out
    )
    for predicate in (
        "key IN (40, 45)",
        "key = 7 OR key IS NULL",
        "key IS NULL",
        "key < 0",
    ):
        assert_same_rows(
            target.matching(keys_df.filter(predicate)), keys_df.filter(predicate)
        )


def test_single_key_lookup_prunes_to_one_bucket(spark):
    lakehouse = Lakehouse(spark, buckets=20)
    initial_df = create_df(
        spark, ACCOUNTS, [{"account_id": f"A{number}"} for number in range(500)]
    )
    CurrentAccounts(lakehouse).start(initial_df)
    target = CurrentAccounts(Lakehouse(spark, lakehouse.root, buckets=7)).table
    matched_df = target.matching(initial_df.filter("account_id = 'A7'"))
    assert texts(matched_df, "account_id") == ["A7"]
    assert (len(matched_df.inputFiles()), len(target.read().inputFiles())) == (1, 20)


def make_out_of_order_deliveries(df):
    """Split rows by hash into two out-of-order deliveries, followed by a replay of the first."""
    in_first_delivery = F.xxhash64(*df.columns) > 0
    return [
        ("one", df.filter(in_first_delivery)),
        ("two", df.filter(~in_first_delivery)),
        ("one", df.filter(in_first_delivery)),
    ]


def test_accounts_and_leaderboard_handle_out_of_order_deliveries_and_partial_commit(
    spark, hostile_book
):
    book = open_book(spark, hostile_book)
    lakehouse = Lakehouse(spark)
    deliveries = make_out_of_order_deliveries(book.raw(ACCOUNT_UPDATES))
    IncrementalLeaderboard(lakehouse).start(book.accounts)
    with crash_before_commit("agent_leaderboard_current"):
        IncrementalLeaderboard(lakehouse).merge(*deliveries[1])
    for delivery in deliveries:
        IncrementalLeaderboard(lakehouse).merge(*delivery)
    invalid_rows = fetch_sql_rows(
        hostile_book, "FROM account_updates EXCEPT FROM valid_updates"
    )
    assert_same_rows(CurrentAccounts(lakehouse).quarantine.read(), invalid_rows)

    IncrementalLeaderboard(lakehouse).merge("resent under a new name", deliveries[0][1])
    assert_matches_sql(
        IncrementalLeaderboard(lakehouse).read(),
        hostile_book,
        load_spec_sql("agent_leaderboard_refresh"),
    )
    assert_matches_sql(
        CurrentAccounts(lakehouse).read(),
        hostile_book,
        load_spec_sql("accounts_upsert"),
    )


def test_late_extract_creates_version_for_previously_unchanged_record(spark):
    def make_extract(extract_date, status):
        return create_df(
            spark,
            ACCOUNT_UPDATES,
            table(
                "account_id original_balance extract_date status",
                ("A", 1, extract_date, status),
            ),
        )

    history = AccountHistory(Lakehouse(spark))
    history.start(
        create_df(spark, ACCOUNTS, table("account_id status", ("A", "active"))), AS_OF
    )
    history.merge("third week", make_extract("2026-06-22", "active"))
    assert history.read().count() == 1
    history.merge("second week", make_extract("2026-06-15", "legal"))
    assert sorted(
        texts(history.read(), "valid_from", "valid_to", "is_current", "status")
    ) == [
        "2026-06-01 2026-06-15 False active",
        "2026-06-15 2026-06-22 False legal",
        "2026-06-22 None True active",
    ]


def test_every_payment_row_is_merged_or_quarantined_once(spark, hostile_book):
    book = open_book(spark, hostile_book)
    payments = MergedPayments(Lakehouse(spark), book.raw(ACCOUNTS))
    deliveries = make_out_of_order_deliveries(book.raw(PAYMENTS))
    with crash_before_commit("payments_merged"):
        payments.merge(*deliveries[0])
    for delivery in deliveries:
        payments.merge(*delivery)
    assert_matches_sql(payments.read(), hostile_book, load_spec_sql("payments_merge"))
    merged_count = payments.read().agg(F.sum("times_delivered")).first()[0]
    assert (
        merged_count + payments.quarantine.read().count() == book.raw(PAYMENTS).count()
    )


def test_rerun_after_append_merges_only_new_rows(spark, tmp_path):
    accounts = table("account_id original_balance", ("A", 100))
    payments = table(
        "payment_id account_id amount landed_date",
        ("P1", "A", 10, "2026-01-01"),
        ("P2", "A", 20, "2026-01-09"),
        ("P1", "A", 5, "2026-03-01"),
    )
    output_dir = str(tmp_path / "output")
    payments_merge(
        spark,
        write_book(tmp_path / "january", accounts=accounts, payments=payments[:2]),
        output_dir,
        deliveries=1,
    )
    merged_df = payments_merge(
        spark,
        write_book(tmp_path / "march", accounts=accounts, payments=payments),
        output_dir,
    )
    assert sorted(texts(merged_df, "payment_id", "amount", "times_delivered")) == [
        "P1 5.00 2",
        "P2 20.00 1",
    ]


def test_merges_late_rows_at_or_below_high_watermark(spark, tmp_path):
    payment_columns = "payment_id account_id payment_date amount landed_date"
    update_columns = "src_order extract_date account_id original_balance current_balance assigned_agent"
    january_rows = [
        ("P1", "A", "2026-01-01", 10, "2026-01-05"),
        ("P2", "A", "2026-01-02", 25, "2026-02-09"),
    ]
    book_dir = write_book(
        tmp_path / "book",
        accounts=table(
            "account_id original_balance current_balance assigned_agent",
            ("A", 100, 90, "G"),
        ),
        payments=table(payment_columns, *january_rows),
        account_updates=table(update_columns, (50, "2026-06-08", "A", 100, 80, "G")),
    )
    jobs = [
        payments_merge,
        monthly_cash_restatement,
        accounts_upsert,
        agent_leaderboard_refresh,
        account_history,
    ]

    def run_and_compare(job):
        result_df = job(spark, book_dir, str(tmp_path / job.__name__), deliveries=1)
        assert_matches_sql(result_df, book_dir, load_spec_sql(job.__name__))

    run_concurrently(spark, run_and_compare, jobs)
    late_rows_by_feed = {
        PAYMENTS: table(
            payment_columns,
            january_rows[1],
            ("P3", "A", "2025-12-30", 40, "2026-01-01"),
        ),
        ACCOUNT_UPDATES: table(update_columns, (7, "2026-06-15", "A", 100, 5, "H")),
    }
    for feed, late_rows in late_rows_by_feed.items():
        pq.write_table(
            to_arrow(feed, late_rows), f"{book_dir}/{feed.name}.parquet/later.parquet"
        )
    run_concurrently(spark, run_and_compare, jobs)


@pytest.mark.parametrize("day_is_assumed", [False, True])
def test_overwritten_feed_yields_only_added_rows_including_duplicates(
    spark, tmp_path, day_is_assumed
):
    backlog = Backlog(Lakehouse(spark), "payments", "landed_date")
    merged = {}
    date_col = F.col("landed_date").alias(
        "landed_date", metadata={ASSUMED_METADATA_KEY: day_is_assumed}
    )
    for amounts in ([1, 2], [1, 1, 2, 3]):
        landed_date = date(2026, 1, len(amounts) if day_is_assumed else 1)
        feed = to_arrow(
            PAYMENTS,
            [{"amount": amount, "landed_date": landed_date} for amount in amounts],
        )
        pq.write_table(feed, tmp_path / "feed.parquet")
        feed_dfs = [spark.read.parquet(str(tmp_path))]
        for name, new_df in backlog.deliveries(
            feed_dfs, lambda df: df.select("amount", date_col), 3, merged
        ):
            merged[name] = sorted(rows(new_df, "amount"))
    assert list(merged.values()) == [[(1,), (2,)], [(1,), (3,)]]


def test_late_payment_rewrites_only_affected_month(spark):
    def make_cash_df(*entries):
        payments_df = create_df(
            spark, PAYMENTS, table("payment_date landed_date amount", *entries)
        )
        return payments_df.withColumnRenamed("payment_date", "cash_date")

    ledger = MonthlyCashLedger(Lakehouse(spark))
    ledger.load(
        "first",
        make_cash_df(
            ("2026-01-31", "2026-01-31", 10), ("2026-02-03", "2026-02-03", 20)
        ),
    )
    for _ in range(2):
        written_df = ledger.load(
            "second", make_cash_df(("2026-01-31", "2026-03-01", 5))
        )
    assert rows(written_df) == [("2026-01", 10, 5, 1, date(2026, 3, 1), 15)]
    assert sorted(rows(ledger.read(), "month", "final_cash")) == [
        ("2026-01", 15),
        ("2026-02", 20),
    ]
