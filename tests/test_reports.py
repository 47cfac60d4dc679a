"""Test reports with no SQL equivalent against brute-force results or their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.domain import CLOSED_STATUSES, OPEN_STATUSES
from duebook.reports.contacts import audit_sample
from duebook.reports.promises import ptp_payment_allocation
from duebook.reports.sketches import approx_accounts_contacted, approx_balance_quantiles
from duebook.reports.transitions import absorption_probabilities, account_outcome_odds
from duebook.sources.lakehouse import GOLD, Lakehouse
from tests.support.books import table, write_book
from tests.support.compare import assert_same_rows, rows, fetch_sql_rows, texts


@pytest.fixture(params=["sample", "hostile", "empty"])
def setting(
    request, spark, large_spark, data_dir, hostile_book, empty_book, every_row_sampled
):
    """Return the Spark session and book directory for each test dataset."""
    return {
        "sample": (spark, str(data_dir / "sf0.01")),
        "hostile": (large_spark, hostile_book),
        "empty": (spark, empty_book),
    }[request.param]


def brute_force_allocation(book):
    """Allocate each account's daily payments to its open promises in due date order."""
    promises = fetch_sql_rows(
        book,
        """SELECT ptp_id, account_id, created_date, promised_date, promised_amount FROM clean_ptps
        WHERE created_date IS NOT NULL AND promised_date IS NOT NULL
        ORDER BY promised_date, created_date, ptp_id NULLS FIRST, promised_amount""",
    )
    shortfalls = [promise[4] for promise in promises]
    queues = defaultdict(list)
    for index, (_, account_id, created, due, _) in enumerate(promises):
        queues[account_id].append((index, created, due))
    payments_sql = "SELECT account_id, payment_date, sum(amount) FROM clean_payments GROUP BY ALL ORDER BY 2"
    for account_id, day, cash in fetch_sql_rows(book, payments_sql):
        for index, created, due in queues[account_id]:
            allocated = (
                min(cash, shortfalls[index]) if day and created <= day <= due else 0
            )
            shortfalls[index] -= allocated
            cash -= allocated
    return [
        (*promise, promise[4] - shortfall, shortfall)
        for promise, shortfall in zip(promises, shortfalls)
    ]


def test_allocation_matches_brute_force(setting):
    assert_same_rows(
        ptp_payment_allocation(*setting), brute_force_allocation(setting[1])
    )


def test_allocation_pays_earliest_due_first_without_carrying_over_surplus(
    spark, tmp_path
):
    book = write_book(
        tmp_path,
        accounts=table("account_id original_balance", ("A", 1000)),
        ptps=table(
            "ptp_id account_id created_date promised_date promised_amount",
            ("long", "A", "2026-01-01", "2026-01-31", 100),
            ("urgent", "A", "2026-01-10", "2026-01-12", 50),
            ("later", "A", "2026-02-02", "2026-02-09", 10),
        ),
        payments=table(
            "account_id payment_date amount",
            ("A", "2026-01-09", 30),
            ("A", "2026-01-12", 60),
            ("A", "2026-02-01", 999),
        ),
    )
    allocated = texts(ptp_payment_allocation(spark, book), "ptp_id", "allocated_amount")
    assert sorted(allocated) == ["later 0.00", "long 40.00", "urgent 50.00"]


def test_allocation_handles_duplicate_promises_on_hot_key(
    large_spark, every_row_sampled, tmp_path
):
    book = write_book(
        tmp_path,
        accounts=table("account_id original_balance", ("A", 1000)),
        ptps=table(
            "account_id created_date promised_date promised_amount",
            *[("A", "2026-01-01", "2026-01-31", 10)] * 90,
        ),
        payments=table("account_id payment_date amount", ("A", "2026-01-09", "402.50")),
    )
    allocated = rows(ptp_payment_allocation(large_spark, book), "allocated_amount")
    assert Counter(amount for (amount,) in allocated) == {
        10: 40,
        Decimal("2.50"): 1,
        0: 49,
    }


def test_outcome_odds_match_markov_chain_limit(setting):
    statuses = [*OPEN_STATUSES, *CLOSED_STATUSES]
    histories = fetch_sql_rows(
        setting[1],
        f"""SELECT list(status ORDER BY extract_date) FROM (
            SELECT account_id, extract_date, arg_max(status, src_order) AS status FROM valid_updates
            WHERE status IN {statuses} GROUP BY ALL) GROUP BY account_id""",
    )
    transitions = Counter(
        transition for (history,) in histories for transition in pairwise(history)
    )
    counts = np.array(
        [
            [transitions[start, end] * (start in OPEN_STATUSES) for end in statuses]
            for start in statuses
        ]
    )
    transition_matrix = [
        row / row.sum() if row.any() else self_loop
        for row, self_loop in zip(counts, np.eye(6))
    ]
    limit = np.linalg.matrix_power(transition_matrix, 100_000)
    expected = [
        (
            statuses[start],
            statuses[end],
            int(counts[start].sum()),
            float(limit[start, end]),
        )
        for start in range(3)
        for end in range(3, 6)
    ]
    assert_same_rows(account_outcome_odds(*setting), expected)


def test_absorption_probability_is_zero_for_cycle_with_no_exit():
    transitions = np.array([[2, 1, 0, 1, 0, 0], [0, 0, 5, 0, 0, 0], [0, 5, 0, 0, 0, 0]])
    assert absorption_probabilities(transitions).tolist() == [
        [0.5, 0, 0],
        [0, 0, 0],
        [0, 0, 0],
    ]


def test_approx_distinct_account_counts_are_within_five_percent(setting):
    exact = fetch_sql_rows(
        setting[1],
        """SELECT strftime(activity_date, '%Y-%m') AS month, channel, count(DISTINCT account_id) AS n
        FROM clean_activities WHERE activity_date IS NOT NULL AND channel IS NOT NULL
        GROUP BY CUBE (month, channel) HAVING n > 0""",
    )
    estimates = {
        (month, channel): count
        for month, channel, count in rows(approx_accounts_contacted(*setting))
    }
    assert estimates == {
        (month, channel): pytest.approx(count, rel=0.05, abs=2)
        for month, channel, count in exact
    }


def test_stored_hll_sketches_merge_across_months(spark, hostile_book):
    lakehouse = Lakehouse(spark)
    approx_accounts_contacted(spark, hostile_book, lakehouse.root)
    sketches = lakehouse.read(GOLD, "contacted_account_sketches").filter(
        F.col("month").startswith("2026")
    )
    query = """SELECT count(DISTINCT account_id) FROM clean_activities
        WHERE year(activity_date) = 2026 AND channel IS NOT NULL"""
    assert rows(
        sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")))
    ) == fetch_sql_rows(hostile_book, query)


def test_approx_quantiles_are_observed_balances_within_half_a_percentile(setting):
    query = """SELECT debt_age_bucket, list(current_balance ORDER BY current_balance) FROM open_accounts
        WHERE current_balance IS NOT NULL GROUP BY ALL"""
    balances = dict(fetch_sql_rows(setting[1], query))
    estimates = rows(approx_balance_quantiles(*setting))
    assert len(estimates) == 5 * len(balances)
    for bucket, percentile, count, balance in estimates:
        assert count == len(balances[bucket]) and balance in balances[bucket]
        assert (
            bisect_left(balances[bucket], balance) <= count * (percentile + 0.5) / 100
        )
        assert (
            bisect_right(balances[bucket], balance) >= count * (percentile - 0.5) / 100
        )


def test_audit_sample_covers_every_agent_and_is_unbiased(setting):
    query = """SELECT agent_id, list(DISTINCT activity_id ORDER BY activity_id) FROM clean_activities
        WHERE agent_id IS NOT NULL AND activity_id IS NOT NULL GROUP BY ALL"""
    contacts = dict(fetch_sql_rows(setting[1], query))
    sampled = set(rows(audit_sample(*setting)))
    assert Counter(agent for agent, _, _ in sampled) == {
        agent: min(25, len(ids)) for agent, ids in contacts.items()
    }
    assert all(total == len(contacts[agent]) for agent, _, total in sampled)
    sign_statistic = sum(
        np.sign(contacts[agent].index(contact) - (total - 1) / 2)
        for agent, contact, total in sampled
    )
    assert abs(sign_statistic) <= 4 * len(sampled) ** 0.5


def test_audit_sample_is_deterministic_per_seed(spark, large_spark, hostile_book):
    sampled = set(rows(audit_sample(spark, hostile_book, seed=1)))
    assert sampled == set(rows(audit_sample(large_spark, hostile_book, seed=1)))
    assert sampled != set(rows(audit_sample(spark, hostile_book, seed=2)))
