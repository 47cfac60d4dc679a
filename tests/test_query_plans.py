"""Test the physical plan properties that job performance at scale depends on."""

import re

import pytest

from duebook.operators.joins import semi_join
from duebook.operators.skew import is_auto_broadcastable
from duebook.reports.accounts import account_lookup
from duebook.reports.agents import agent_worklist
from duebook.reports.cash import creditor_monthly_statement
from duebook.reports.contacts import collection_funnel, payment_contact_attribution
from duebook.reports.portfolio import month_end_ageing, vintage_recovery_curves
from duebook.reports.promises import ptp_payment_match
from duebook.reports.settlements import settlement_payment_overlap
from duebook.schemas import PAYMENTS
from duebook.sources.book import open_book


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange \w+partitioning", plan))


def test_accounts_are_deduplicated_before_shuffle(spark, hostile_book, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(open_book(spark, hostile_book).accounts)
    )


def test_facts_are_not_shuffled_when_accounts_table_is_small(
    spark, hostile_book, plan_of
):
    assert count_shuffles(plan_of(open_book(spark, hostile_book).clean(PAYMENTS))) == 0


def test_large_join_shuffles_each_side_once_without_shuffling_hot_keys(
    large_spark, hostile_book, every_row_sampled, plan_of
):
    plan = plan_of(open_book(large_spark, hostile_book).clean(PAYMENTS))
    regular_key_plan, hot_key_plan = plan.split("BroadcastHashJoin")
    assert count_shuffles(regular_key_plan) == 2
    assert count_shuffles(hot_key_plan.split("BroadcastExchange")[0]) == 0


def test_both_skew_join_branches_reuse_deduplicated_accounts(
    large_spark, hostile_book, every_row_sampled, plan_of
):
    book = open_book(large_spark, hostile_book)
    plan = plan_of(book.with_account(book.well_formed(PAYMENTS), "assigned_agent"))
    assert "Union" in plan and "Window" not in plan


@pytest.mark.parametrize("job", [creditor_monthly_statement, vintage_recovery_curves])
def test_jobs_that_read_accounts_twice_deduplicate_once(
    spark, hostile_book, plan_of, job
):
    assert "WindowGroupLimit" not in plan_of(job(spark, hostile_book))


def test_millions_of_ids_in_a_small_file_are_not_broadcast(spark, tmp_path, plan_of):
    source_df = spark.range(2_000_000).selectExpr(
        "concat('ACC', id + 100000000) AS account_id"
    )
    source_df.write.parquet(str(tmp_path / "ids"), compression="zstd")
    ids = spark.read.parquet(str(tmp_path / "ids"))
    assert is_auto_broadcastable(ids)
    assert "Broadcast" not in plan_of(semi_join(source_df, ids, ["account_id"]))
    assert "Broadcast" in plan_of(
        semi_join(source_df, ids.filter("account_id LIKE '%000'"), ["account_id"])
    )


@pytest.mark.parametrize(
    "job",
    [
        account_lookup,
        agent_worklist,
        collection_funnel,
        month_end_ageing,
        payment_contact_attribution,
        ptp_payment_match,
        settlement_payment_overlap,
    ],
)
def test_no_cross_join_python_udf_or_single_partition(
    large_spark, hostile_book, every_row_sampled, plan_of, job
):
    plan = plan_of(job(large_spark, hostile_book))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan)
