"""Tests for the medallion pipeline from raw CSV to Gold: reruns, restarts, formats and the CLI."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook.cli import main
from duebook.schemas import PAYMENTS, RAW_FEEDS
from duebook.sources.lakehouse import Lakehouse
from tests.support.compare import connect, rows


def export_as_source_system(book_dir, raw_dir: Path) -> str:
    """Export one CSV file per feed, omitting delivery metadata and adding a column not in any schema."""
    connection = connect(book_dir)
    for feed in RAW_FEEDS:
        columns = ", ".join(column.name for column in feed.business_fields)
        order_by = "ORDER BY src_order" if "src_order" in feed.schema.names else ""
        relation = connection.sql(
            f"SELECT {columns}, 'north' AS branch FROM {feed.name} {order_by}"
        )
        relation.write_csv(str(raw_dir / f"{feed.name}.csv"))
    return str(raw_dir)


@pytest.fixture(scope="module")
def book(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def raw_dir(book, tmp_path_factory):
    return export_as_source_system(book, tmp_path_factory.mktemp("raw"))


class FailsInSilverPayments(Lakehouse):
    """Lakehouse that injects a row-level failure when writing the Silver payments table."""

    def replace(self, layer, table, df, run_id=""):
        if table == PAYMENTS.silver_table:
            df = df.filter(
                F.when(F.col("amount") < 5000, True).otherwise(
                    F.raise_error("disk full")
                )
            )
        return super().replace(layer, table, df, run_id)


@pytest.fixture
def command(spark, capsys, monkeypatch):
    """Return a helper that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr("duebook.cli.build_session", lambda master: spark)

    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_job_command_accepts_options_and_writes_result(command, spark, book, tmp_path):
    command(
        "job",
        "agent_worklist",
        book,
        "per_agent=1",
        "as_of=2026-03-01",
        "--output-dir",
        tmp_path,
    )
    assert set(
        rows(
            Lakehouse(spark, str(tmp_path)).read("results", "agent_worklist"),
            "position",
        )
    ) == {(1,)}
