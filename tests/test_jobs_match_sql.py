"""Tests that every job with a SQL spec returns the same columns and rows as that spec."""

import pytest

from duebook.cli import discover_book_jobs, parse_job_options
from duebook.specs import list_spec_names, load_spec_sql
from tests.support.background import run_selected_cases
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, large_spark, data_dir, hostile_book, empty_book):
    jobs = discover_book_jobs()
    scenarios = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "hostile": (large_spark, hostile_book),
        "empty": (spark, empty_book),
    }

    def run_and_compare(job: str, book: str) -> None:
        session, book_dir = scenarios[book]
        assert_matches_sql(jobs[job](session, book_dir), book_dir, load_spec_sql(job))

    # With every row sampled and broadcast joins disabled, the adversarial book exercises skew handling.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("duebook.operators.skew.SAMPLE_FRACTION", 1.0)
        yield from run_selected_cases(request, run_and_compare)


@pytest.mark.parametrize("book", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("job", list_spec_names())
def test_job_matches_sql_spec(request, sql_comparisons, job, book):
    sql_comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    ("job", "option", "default_sql", "changed_sql"),
    [
        ("account_ageing", "as_of=2025-07-31", "2026-06-01", "2025-07-31"),
        (
            "agent_worklist",
            "quiet_days=0",
            "last_contact_date > 30",
            "last_contact_date > 0",
        ),
        (
            "approx_hot_accounts",
            "one_row_in=10",
            "estimated_rows * 1000",
            "estimated_rows * 10",
        ),
        (
            "broken_ptp_streaks",
            "least_streak=3",
            "max(length) >= 2",
            "max(length) >= 3",
        ),
        (
            "contact_frequency_breaches",
            "weekly_limit=1",
            "week_contacts > 7",
            "week_contacts > 1",
        ),
        ("expected_ptp_cash", "as_of=2026-01-01", "2026-06-01", "2026-01-01"),
        (
            "instalment_terms",
            "promise_terms=100,0.25,1",
            "promise_base * 0.1e0",
            "promise_base * 0.25e0",
        ),
        ("month_end_ageing", "last_day=2025-01-15", "range(29)", "range(12)"),
        (
            "payment_contact_attribution",
            "within_days=0",
            "BETWEEN 0 AND 30",
            "BETWEEN 0 AND 0",
        ),
        ("ptp_payment_match", "as_of=2025-07-01", "2026-06-01", "2025-07-01"),
        ("settlement_payment_overlap", "within_days=30", "<= 7", "<= 30"),
    ],
)
def test_job_with_option_override_matches_equivalent_sql(
    spark, hostile_book, job, option, default_sql, changed_sql
):
    job_fn = discover_book_jobs()[job]
    statement = load_spec_sql(job)
    assert default_sql in statement
    result_df = job_fn(spark, hostile_book, **parse_job_options(job_fn, [option]))
    assert_matches_sql(
        result_df, hostile_book, statement.replace(default_sql, changed_sql)
    )
