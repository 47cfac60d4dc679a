"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from duebook.specs import with_shared_ctes
from tests.support.books import ALL_FEEDS


def connect(book_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the book's tables registered as views."""
    connection = duckdb.connect()
    for feed in ALL_FEEDS:
        path = Path(book_dir) / f"{feed.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(feed.name)
    return connection


def fetch_sql_rows(book_dir: Path | str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the specs' shared CTEs."""
    return connect(book_dir).sql(with_shared_ctes(query)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def texts(df: DataFrame, *columns: str) -> list[str]:
    """Collect a DataFrame as one space-separated string per row, preserving row order."""
    return [" ".join(map(str, row)) for row in rows(df, *columns)]


def _sort_key(row: tuple) -> list[str]:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats may differ by rounding."""
    actual, expected = (
        sorted(rows(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, book_dir: Path | str, statement: str
) -> None:
    """Assert that the column names, types and rows match those of a self-contained SQL statement."""
    connection = connect(book_dir)
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(statement)
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert_same_rows(actual.fetchall(), expected.fetchall())
