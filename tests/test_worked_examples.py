"""Report and quarantine tests on small datasets, with expected results computed by hand instead of SQL."""

from duebook.quality.integrity import integrity_checks
from duebook.quality.rejections import data_quality_report
from duebook.reports.agents import agent_ptp_kept_rate
from duebook.reports.contacts import channel_ptp_conversion
from duebook.reports.portfolio import month_end_ageing, recoverable_book
from duebook.reports.settlements import settlement_effectiveness
from duebook.schemas import ACCOUNTS, ACTIVITIES, PAYMENTS, PTPS, SETTLEMENTS
from duebook.sources.lakehouse import QUARANTINE, Lakehouse
from tests.support.books import table, to_arrow, write_book
from tests.support.compare import assert_same_rows, texts


def test_agents_with_equal_kept_rates_share_a_rank(spark, tmp_path):
    accounts = [
        ("A", 1, "G1"),
        ("A", 1, "G9"),
        ("B", 1, "G2"),
        ("C", 1, "G3"),
        ("D", 0, "G4"),
    ]
    promises = [
        ("A", "kept"),
        ("A", "broken"),
        ("A", "broken"),
        ("A", "Kept"),
        ("D", "kept"),
    ]
    promises += [("B", "kept"), ("B", "broken"), ("B", "broken"), ("B", "pending")] * 2
    dataset = write_book(
        tmp_path,
        accounts=table("account_id original_balance assigned_agent", *accounts),
        ptps=table(
            "account_id status promised_amount",
            *((*promise, 5) for promise in promises)
        ),
    )
    rankings = sorted(texts(agent_ptp_kept_rate(spark, dataset)))
    assert rankings == ["G1 1 2 33.33 1", "G2 2 4 33.33 1", "G3 0 0 0.0 2"]


def test_promise_is_attributed_to_latest_contact_with_ptp_outcome(spark, tmp_path):
    dataset = write_book(
        tmp_path,
        accounts=table("account_id original_balance", ("A", 1)),
        collection_activities=table(
            "activity_id account_id activity_date channel outcome",
            ("T1", "A", "2026-01-05", "sms", "promise_to_pay"),
            ("T2", "A", "2026-01-05", "call", "promise_to_pay"),
            ("T3", "A", "2026-01-08", "email", "no_answer"),
            ("T4", "A", "2026-01-20", None, "promise_to_pay"),
        ),
        ptps=table(
            "account_id created_date promised_amount status",
            ("A", "2026-01-04", 1, "kept"),
            ("A", "2026-01-05", 20, "kept"),
            ("A", "2026-01-19", 300, "broken"),
            ("A", "2026-01-20", 4000, "pending"),
            ("A", None, 7, "broken"),
        ),
    )
    assert sorted(texts(channel_ptp_conversion(spark, dataset))) == [
        "False None 2 1 1 1.00 50.0",
        "True None 1 0 0 0.00 0.0",
        "True call 2 1 1 20.00 50.0",
    ]


def test_account_is_counted_once_in_its_latest_settlement_discount_band(
    spark, tmp_path
):
    dataset = write_book(
        tmp_path,
        accounts=table(
            "account_id original_balance",
            ("A", 1000),
            ("B", 200),
            ("C", 400),
            (None, 100),
        ),
        payments=table(
            "account_id amount", ("A", 50), ("A", 50), ("C", 125), ("C", -9)
        ),
        settlements=table(
            "account_id settled_amount discount_pct settlement_date",
            ("A", 100, 0.8, "2025-01-01"),
            ("A", 300, 0.3, "2025-06-01"),
            ("A", 0, 0.6, "2025-09-01"),
            ("B", 20, 35.0, None),
        ),
    )
    assert sorted(texts(settlement_effectiveness(spark, dataset))) == [
        "0-30% 1 1000.00 500.00 0.5",
        "no_band 1 200.00 20.00 0.1",
        "unsettled 2 500.00 125.00 0.25",
    ]


def test_recoverable_book_sums_to_open_balance_at_every_rollup_level(spark, tmp_path):
    dataset = write_book(
        tmp_path,
        debtors=table(
            "debtor_id region employment_status",
            ("D", "North", "employed"),
            ("D", "South", None),
        ),
        accounts=table(
            "account_id debtor_id original_creditor original_balance current_balance status",
            ("A", "D", "Bank", 9, 100, "active"),
            ("B", "D", "Bank", 9, -10, "legal"),
            ("C", "unknown", "Bank", 9, None, "ptp_pending"),
            ("E", "D", "Shop", 9, 500, "written_off"),
        ),
    )
    assert sorted(texts(recoverable_book(spark, dataset))) == [
        "0 None None None 3 90.00",
        "1 Bank None None 3 90.00",
        "2 Bank None None 1 0.00",
        "2 Bank North None 2 90.00",
        "3 Bank None None 1 0.00",
        "3 Bank North employed 2 90.00",
    ]


def test_accounts_age_month_by_month_until_paid_or_settled(spark, tmp_path):
    dataset = write_book(
        tmp_path,
        accounts=table(
            "account_id original_balance placement_date",
            ("open", 100, "2026-03-01"),
            ("paid", 50, "2026-03-31"),
            ("settled", 70, "2026-03-31"),
            ("undated", 9, None),
        ),
        payments=table(
            "account_id amount payment_date",
            ("open", 40, "2026-04-30"),
            ("open", 5, None),
            ("paid", 50, "2026-05-01"),
        ),
        settlements=table(
            "account_id settled_amount settlement_date", ("settled", 1, "2026-04-30")
        ),
    )
    assert sorted(texts(month_end_ageing(spark, dataset))) == [
        "2026-03-31 0-30 3 220.00",
        "2026-04-30 0-30 1 50.00",
        "2026-04-30 31-60 1 60.00",
        "2026-05-31 91-180 1 60.00",
    ]


def assert_quarantined(lakehouse, suffix, reason_column, cases):
    """Assert each quarantine table has exactly one full source row per entry in a case's ``reasons``."""
    for feed, records in cases.items():
        expected = [
            (*source_row.values(), reason)
            for source_row, record in zip(to_arrow(feed, records).to_pylist(), records)
            for reason in record["reasons"].split()
        ]
        quarantine_df = lakehouse.read(QUARANTINE, feed.name + suffix)
        assert_same_rows(
            quarantine_df.select(*feed.schema.names, reason_column), expected
        )


def test_rejected_rows_are_quarantined_with_all_columns_and_first_failed_rule(
    spark, tmp_path
):
    cases = {
        ACCOUNTS: table(
            "account_id original_balance status reasons",
            ("A", None, "legal", "missing_amount"),
            ("A", 5, "active", ""),
            ("A", 6, "settled", "duplicate_id"),
            ("Z", 0, "active", "non_positive_amount"),
        ),
        ACTIVITIES: table(
            "account_id channel reasons",
            ("A", "sms", ""),
            (None, "call", "missing_account"),
        ),
        PTPS: table(
            "account_id promised_amount reasons", ("Z", -1, "rejected_account")
        ),
        PAYMENTS: table(
            "payment_id account_id amount reasons",
            *[("P", "Q", 3, "unknown_account")] * 2
        ),
        SETTLEMENTS: table(
            "account_id settled_amount approved_by reasons",
            ("A", 0, "M", "non_positive_amount"),
        ),
    }
    dataset = write_book(tmp_path, **{feed.name: cases[feed] for feed in cases})
    lakehouse = Lakehouse(spark)
    for _ in range(2):
        data_quality_report(spark, dataset, lakehouse.root)
    assert_quarantined(lakehouse, "", "verdict", cases)


def test_integrity_violations_are_quarantined_with_all_columns_once_per_failed_check(
    spark, tmp_path
):
    cases = {
        ACCOUNTS: table(
            "account_id debtor_id original_balance current_balance status placement_date reasons",
            ("A", "D", 10, 10, "active", "2026-02-01", ""),
            ("B", "D", 10, 11, "settled", None, "balance_grew closed_with_balance"),
            ("C", None, 10, -1, "legal", None, "unknown_debtor negative_balance"),
        ),
        ACTIVITIES: table(
            "account_id activity_date reasons",
            ("A", "2026-01-31", "contact_before_placement"),
            ("B", "2026-01-31", ""),
        ),
        PAYMENTS: table(
            "account_id amount payment_date reasons",
            ("A", 4, "2026-01-01", "payment_before_placement"),
        ),
        PTPS: table(
            "account_id promised_amount created_date promised_date reasons",
            ("A", 1, "2026-03-02", "2026-03-01", "due_before_created"),
        ),
        SETTLEMENTS: table(
            "account_id settled_amount original_balance reasons",
            ("A", 5, 9, "balance_mismatch"),
        ),
    }
    dataset = write_book(
        tmp_path,
        debtors=[{"debtor_id": "D"}],
        **{feed.name: cases[feed] for feed in cases}
    )
    lakehouse = Lakehouse(spark)
    integrity_checks(spark, dataset, lakehouse.root)
    assert_quarantined(lakehouse, "_contradictions", "check_name", cases)
