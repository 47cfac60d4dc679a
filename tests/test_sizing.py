"""Test that partition sizes stay bounded as input grows and that results do not depend on partitioning."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from duebook.cli import discover_book_jobs
from duebook.operators import joins, sizing
from duebook.specs import load_spec_sql
from tests.support.compare import assert_matches_sql, assert_same_rows, rows


@pytest.fixture
def small_tasks(monkeypatch, every_row_sampled):
    """Lower ROWS_PER_TASK so a few hundred rows need more partitions than the session default."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)


@pytest.fixture
def run_job(large_spark, hostile_book, monkeypatch, capsys):
    """Provide a job runner that returns the result and the physical plans of the result and all writes."""

    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    def run(job_name):
        capsys.readouterr()
        result = discover_book_jobs()[job_name](large_spark, hostile_book)
        result.explain()
        return result, capsys.readouterr().out

    monkeypatch.setattr(
        type(large_spark.range(0)), "write", property(explain_and_get_writer)
    )
    return run


def is_repartitioned(plans: str, *keys: str) -> bool:
    """Return whether any shuffle on these keys uses more than the session's default of four partitions."""
    pattern = (
        r"Exchange hashpartitioning\("
        + "".join(rf"{key}#\w+, " for key in keys)
        + r"(\d+)\)"
    )
    return any(int(count) > 4 for count in re.findall(pattern, plans))


@pytest.mark.parametrize("size", [200, 800])
def test_groups_per_partition_stay_bounded_as_table_grows(
    large_spark, small_tasks, tmp_path, size
):
    large_spark.range(size).selectExpr("if(id % 2 = 0, NULL, id) AS key").write.parquet(
        str(tmp_path / "t")
    )
    source_df = large_spark.read.parquet(str(tmp_path / "t"))
    counts = sizing.aggregate_by_key(
        source_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert_same_rows(
        counts, [(None, size // 2), *((key, 1) for key in range(1, size, 2))]
    )
    joined = joins.lookup_join(source_df, source_df.dropna(), ["key"])
    for result in (counts, joined):
        assert (
            max(
                count
                for _, count in rows(result.groupBy(F.spark_partition_id()).count())
            )
            <= 25
        )


def test_next_best_channel_repartitions_without_sorting_candidates(
    run_job, every_row_sampled, monkeypatch
):
    expected, _ = run_job("next_best_channel")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    recommendations, plans = run_job("next_best_channel")
    assert is_repartitioned(plans, "account_id") and not re.search(
        r"Sort .*kept_promise_chance", plans
    )
    assert_same_rows(recommendations, expected)


def test_temporal_joins_repartition_by_salted_key(run_job, small_tasks, hostile_book):
    matches, plans = run_job("ptp_payment_match")
    assert is_repartitioned(plans, "account_id", "_salt")
    assert_matches_sql(matches, hostile_book, load_spec_sql("ptp_payment_match"))


def test_large_fact_table_is_hash_joined_to_accounts_without_sorting(
    run_job, small_tasks, hostile_book
):
    activities, plans = run_job("silver_activities")
    assert "ShuffledHashJoin" in plans and "Sort" not in plans
    assert_matches_sql(activities, hostile_book, load_spec_sql("silver_activities"))


def test_contacts_are_repartitioned_before_sampling(
    run_job, every_row_sampled, monkeypatch
):
    expected, _ = run_job("audit_sample")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    sampled, plans = run_job("audit_sample")
    assert is_repartitioned(plans, "agent_id", "activity_id")
    assert_same_rows(sampled, expected)


def test_recovery_cube_repartitions_by_debtor_without_expand(
    run_job, small_tasks, hostile_book
):
    cube, plans = run_job("recovery_cube")
    assert is_repartitioned(plans, "debtor_id") and "Expand" not in plans
    assert_matches_sql(cube, hostile_book, load_spec_sql("recovery_cube"))


def test_exposure_repartitions_by_debtor_without_expand(
    run_job, small_tasks, hostile_book
):
    exposure, plans = run_job("debtor_exposure")
    assert is_repartitioned(plans, "debtor_id") and "Expand" not in plans
    assert_matches_sql(exposure, hostile_book, load_spec_sql("debtor_exposure"))


def test_contacts_are_repartitioned_for_daily_counts_and_sliding_window(
    run_job, small_tasks, hostile_book
):
    breaches, plans = run_job("contact_frequency_breaches")
    assert is_repartitioned(plans, "debtor_id", "activity_date") and is_repartitioned(
        plans, "debtor_id"
    )
    assert_matches_sql(
        breaches, hostile_book, load_spec_sql("contact_frequency_breaches")
    )
