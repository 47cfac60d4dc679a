"""Incremental tests for the streaming jobs. Each ``catch_up`` call restarts from the checkpoint."""

from datetime import date

import pytest

from duebook.operators.skew import HotKeys
from duebook.schemas import (
    ACCOUNTS,
    ACTIVITIES,
    INGESTED_TS,
    PAYMENTS,
    PTPS,
    SETTLEMENTS,
)
from duebook.sources.lakehouse import Lakehouse
from duebook.streaming.alerts import BrokenPromiseAlerts
from duebook.streaming.base import LandingZone
from duebook.streaming.contacts import AgentActivity, ContactEpisodes
from duebook.streaming.ingest import ActivityIngest, OrphanReplay, SilverAccounts
from duebook.streaming.kpis import KeptRates, MonthlyCash
from tests.support.books import create_df, write_landing_file, table
from tests.support.compare import rows, texts
from tests.support.failures import crash_after_commit, crash_before_commit


@pytest.fixture
def landing(tmp_path):
    return LandingZone(str(tmp_path))


@pytest.fixture
def lakehouse(spark):
    return Lakehouse(spark)


@pytest.fixture
def accounts(spark):
    return create_df(
        spark,
        ACCOUNTS,
        table("account_id original_balance", ("A", 100), ("A", 50), ("B", 9), ("Z", 0)),
    )


@pytest.fixture
def deliver(landing):
    return lambda feed, columns, *records: write_landing_file(
        landing.folder, feed, table(columns, *records)
    )


def test_csv_files_are_ingested_exactly_once_after_crash(tmp_path, lakehouse, accounts):
    def write_csv(name, *account_ids):
        lines = [
            f"{name},{account_id},NA,2026-06-01,call,dispute,2026-06-02"
            for account_id in account_ids
        ]
        (tmp_path / ACTIVITIES.name / name).write_text(
            "\n".join([",".join(ACTIVITIES.schema.names), *lines])
        )

    (tmp_path / ACTIVITIES.name).mkdir()
    job = ActivityIngest(
        LandingZone(str(tmp_path), "csv", max_files_per_batch=1), lakehouse, accounts
    )
    write_csv("first", "A", "A", "Z")
    write_csv("second", "")
    with crash_before_commit("quarantine"):
        job.catch_up()
    write_csv("third", "B", "unknown")
    job.catch_up()
    assert texts(job.result()) == ["2026-06-02 6 3 3"]
    assert sorted(texts(job.silver.read(), "activity_id", "agent_id")) == [
        "first None",
        "first None",
        "third None",
    ]
    assert all(ingested_ts for (ingested_ts,) in rows(job.bronze.read(), INGESTED_TS))


def test_account_deduplication_uses_source_order_not_arrival_order(
    landing, lakehouse, deliver
):
    columns = "src_order account_id original_balance"
    deliver(ACCOUNTS, columns, (5, "A", 50), (6, "B", 60), (7, None, 70))
    SilverAccounts(landing, lakehouse).catch_up()
    deliver(ACCOUNTS, columns, (1, "A", 10), (2, "B", 0), (8, "B", 80), (3, None, 30))
    job = SilverAccounts(landing, lakehouse)
    job.catch_up()
    assert sorted(texts(job.result(), "src_order", "account_id")) == [
        "1 A",
        "3 None",
        "6 B",
    ]


def test_job_with_processing_time_trigger_runs_until_stopped(
    landing, lakehouse, deliver
):
    job = SilverAccounts(landing, lakehouse)
    (query,) = job.start("100 milliseconds")
    try:
        deliver(ACCOUNTS, "account_id original_balance", ("A", 1))
        query.processAllAvailable()
        assert job.is_running()
    finally:
        query.stop()
    assert texts(job.result(), "account_id") == ["A"]


def test_orphan_payments_are_replayed_exactly_once(landing, lakehouse, deliver):
    job = OrphanReplay(landing, lakehouse)
    deliver(PAYMENTS, "account_id amount", ("A", 1), ("A", 1), ("A", 0), (None, 2))
    deliver(ACCOUNTS, "account_id original_balance", ("A", 0))
    job.catch_up()
    assert set(texts(job.result(), "state")) == {"parked"}

    deliver(ACCOUNTS, "account_id original_balance", ("A", 5), ("A", 6), (None, 7))
    with crash_before_commit("payments_live"):
        job.catch_up()
    deliver(ACCOUNTS, "account_id original_balance", ("A", 8))
    deliver(PAYMENTS, "account_id amount", ("A", 3))
    job.catch_up()
    assert sorted(texts(job.result(), "amount", "state")) == [
        "1.00 released",
        "1.00 released",
        "2.00 parked",
        "3.00 released",
    ]


def test_late_arriving_cash_is_counted_once_in_its_event_month(
    landing, lakehouse, accounts, deliver
):
    job = MonthlyCash(landing, lakehouse, accounts)
    deliver(
        PAYMENTS,
        "account_id payment_date amount",
        ("A", "2024-01-31", 10),
        ("A", "2026-05-01", 1),
        ("B", None, 2),
    )
    job.catch_up()
    deliver(
        SETTLEMENTS,
        "account_id settlement_date settled_amount",
        ("A", "2024-01-01", 5),
        ("Z", "2024-01-01", 7),
        ("B", None, 4),
    )
    with crash_before_commit("monthly_cash_live"):
        job.catch_up()
    job.catch_up()
    assert sorted(texts(job.result())) == [
        "2024-01 10.00 5.00 15.00",
        "2026-05 1.00 0.00 1.00",
        "None 2.00 4.00 6.00",
    ]


def test_state_recovers_from_crash_after_batch_commit(
    landing, lakehouse, accounts, deliver
):
    job = MonthlyCash(landing, lakehouse, accounts)
    deliver(PAYMENTS, "account_id payment_date amount", ("A", "2026-05-01", 1))
    with crash_after_commit("monthly_cash_live"):
        job.catch_up()
    deliver(PAYMENTS, "account_id payment_date amount", ("A", "2026-05-02", 2))
    job.catch_up()
    assert texts(job.result()) == ["2026-05 3.00 0.00 3.00"]


def test_new_hot_key_triggers_skew_handling_mid_stream(
    large_spark, every_row_sampled, landing, deliver, monkeypatch
):
    is_hot_calls, original_is_hot = [], HotKeys.is_hot
    monkeypatch.setattr(
        HotKeys,
        "is_hot",
        lambda keys: is_hot_calls.append(keys) or original_is_hot(keys),
    )
    accounts_df = create_df(
        large_spark, ACCOUNTS, table("account_id original_balance", ("A", 1), ("B", 1))
    )
    job = MonthlyCash(landing, Lakehouse(large_spark), accounts_df)
    (query,) = job.start("1 second")
    try:
        for account_id, row_count in {"B": 1, "A": 50}.items():
            assert not is_hot_calls
            deliver(
                PAYMENTS,
                "account_id payment_date amount",
                *[(account_id, "2026-05-01", 1)] * row_count,
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert is_hot_calls and texts(job.result()) == ["2026-05 51.00 0.00 51.00"]


def test_corrected_promise_is_removed_from_its_original_month(
    landing, lakehouse, accounts, deliver
):
    columns = "ptp_id account_id promised_amount promised_date status landed_date"
    job = KeptRates(landing, lakehouse, accounts)
    deliver(
        PTPS,
        columns,
        ("P1", "A", 1, "2026-01-31", "broken", "2026-02-01"),
        ("P2", "A", 1, "2026-02-05", "broken", "2026-02-09"),
    )
    job.catch_up()
    deliver(
        PTPS,
        columns,
        ("P1", "A", 1, "2026-02-01", "kept", "2026-02-02"),
        ("P2", "A", 1, "2026-02-05", "kept", "2026-02-08"),
    )
    with crash_before_commit("kept_rates_live"):
        job.catch_up()
    job.catch_up()
    assert texts(job.result()) == ["2026-02 2 1 1 50.0"]


def test_alerts_are_raised_when_due_then_lowered_then_withdrawn(
    landing, lakehouse, accounts, deliver
):
    def ingest_payments(*payments):
        deliver(PAYMENTS, "account_id payment_date amount landed_date", *payments)
        job.catch_up()

    job = BrokenPromiseAlerts(landing, lakehouse, accounts, last_day=date(2026, 6, 1))
    ingest_payments()
    deliver(
        PTPS,
        "ptp_id account_id created_date promised_date promised_amount landed_date",
        ("P1", "A", "2026-01-01", "2026-01-10", 100, "2026-01-01"),
        ("P2", "B", "2026-01-01", "2026-06-01", 7, "2026-01-01"),
        ("P3", "B", "2026-01-01", "2026-06-02", 7, "2026-01-01"),
    )
    ingest_payments(("A", "2026-01-01", 30, "2026-01-10"))
    assert rows(job.result()) == []
    with crash_before_commit("broken_promise_alerts"):
        ingest_payments(("A", "2026-01-11", 500, "2026-01-11"))
    ingest_payments(("A", "2026-01-10", 20, "2026-02-01"))
    assert texts(job.result(), "ptp_id", "shortfall") == ["P1 50.00"]
    ingest_payments(("A", "2026-01-05", 50, "2026-03-01"))
    job.close_day(date(2026, 6, 1))
    assert sorted(
        texts(job.events(), "closed_day", "ptp_id", "event", "paid_amount")
    ) == [
        "2026-01-10 P1 raised 30.00",
        "2026-01-31 P1 lowered 50.00",
        "2026-02-28 P1 withdrawn 100.00",
        "2026-06-01 P2 raised 0.00",
    ]
    assert texts(job.result(), "ptp_id") == ["P2"]


CONTACT_COLUMNS = "account_id agent_id activity_date landed_date outcome"


def test_agent_windows_include_contacts_up_to_seven_days_late(
    landing, lakehouse, accounts, deliver
):
    job = AgentActivity(landing, lakehouse, accounts)
    deliver(
        ACTIVITIES,
        CONTACT_COLUMNS,
        ("A", "G", "2026-03-10", "2026-03-10", "promise_to_pay"),
        ("A", "H", "2026-03-17", "2026-03-17", None),
    )
    job.catch_up()
    deliver(
        ACTIVITIES,
        CONTACT_COLUMNS,
        ("B", "G", "2026-03-10", "2026-03-17", None),
        ("B", "G", "2026-03-10", "2026-03-18", None),
        ("B", "G", None, "2026-03-18", None),
    )
    job.catch_up()
    assert sorted(rows(job.result().filter("agent_id = 'G'"))) == [
        ("G", date(2026, 3, day), 2, 1, 0.5) for day in range(4, 11)
    ]
    assert texts(job.set_aside.read(), "landed_date") == ["2026-03-18"] * 2


@pytest.mark.parametrize("keeps_running", [False, True])
def test_contacts_in_out_of_order_files_are_counted(
    tmp_path, lakehouse, accounts, deliver, keeps_running
):
    landing = LandingZone(str(tmp_path), max_files_per_batch=1)
    agent_job, episode_job = (
        cls(landing, lakehouse, accounts) for cls in (AgentActivity, ContactEpisodes)
    )
    queries = (
        [*agent_job.start("1 second"), *episode_job.start("1 second")]
        if keeps_running
        else []
    )
    try:
        for day in ("2026-01-01", "2026-01-25", "2026-05-01", "2026-01-12"):
            deliver(ACTIVITIES, CONTACT_COLUMNS, ("A", "G", day, day, None))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for job in [] if keeps_running else (agent_job, episode_job):
        job.catch_up()
    assert rows(agent_job.result(), "contacts") == [(1,)] * 28
    assert sorted(texts(episode_job.result())) == [
        "A 2026-01-01 2026-01-25 3 False",
        "A 2026-05-01 2026-05-01 1 False",
    ]


def test_expired_episodes_close_and_open_episodes_survive_restarts(
    landing, lakehouse, accounts, deliver
):
    job = ContactEpisodes(landing, lakehouse, accounts)
    assert rows(job.result()) == []
    deliver(
        ACTIVITIES,
        CONTACT_COLUMNS,
        ("A", "G", "2026-03-01", "2026-03-01", None),
        ("A", "G", "2026-03-22", "2026-03-22", None),
    )
    job.catch_up()
    assert (job.closed.read().count(), job.still_open().count()) == (0, 2)

    # The first contact arrives at the lateness limit and merges both episodes over a gap of exactly 14 days.
    deliver(
        ACTIVITIES,
        CONTACT_COLUMNS,
        ("A", "G", "2026-03-15", "2026-03-22", "promise_to_pay"),
        ("A", "G", "2026-04-06", "2026-04-06", None),
        ("A", "G", "2026-04-20", "2026-04-20", None),
    )
    job.catch_up()
    assert job.closed.read().count() == 1
    assert sorted(texts(job.result())) == [
        "A 2026-03-01 2026-03-22 3 True",
        "A 2026-04-06 2026-04-20 2 False",
    ]
