"""Parse landed CSV files that may have differing headers and malformed lines.

Files are represented as a DataFrame of lines: ``feed``, ``file_name``, ``line_no`` and ``line_text``.
Each line is joined to its file's header, so files of any size can be parsed in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.csv_text import (
    is_day,
    is_number,
    is_whole_number,
    null_if_token,
    split_fields,
)
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import keep_first
from duebook.schemas import LANDING_LINES, Feed
from duebook.sources.positions import with_file_positions
from duebook.sources.scratch import UNCOMPRESSED_OPTIONS, materialize

FILE_KEY = ("feed", "file_name")
LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class _ValueRule:
    """A validation rule for the values in columns whose names match a pattern."""

    name: str
    column_pattern: str
    fits: Callable[[Column], Column]
    reason: str


_VALUE_RULES = (
    _ValueRule("numbers", r"(amount|_balance|_pct)\z", is_number, "bad_number"),
    _ValueRule("whole_numbers", r"\Adays_overdue\z", is_whole_number, "bad_number"),
    _ValueRule("days", r"_date\z", is_day, "bad_date"),
)


def read_lines(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read the text files under ``path`` as one row per line, tagged with the feed name."""
    renames = {"_file": "file_name", "_row_in_file": "line_no", "value": "line_text"}
    lines_df = (
        with_file_positions(spark.read.text(path))
        .withColumnsRenamed(renames)
        .withColumn("feed", F.lit(feed_name))
    )
    return lines_df.select(*LANDING_LINES.schema.names)


def parse_file_headers(lines_df: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return each file's header line number, ``width``, ``columns`` and any ``derived_columns``.

    ``columns`` maps each name to the 1-based position of its first occurrence. It and ``width`` are null
    if the header has malformed quoting. The result is materialized so that Spark has accurate size statistics.
    """
    first_lines_df = keep_first(lines_df, FILE_KEY, ["line_no"]).withColumn(
        "names", split_fields(F.col("line_text"))
    )
    distinct_names = F.array_distinct("names")
    positions = F.transform(
        distinct_names, lambda name: F.array_position("names", name).cast("int")
    )
    headers_df = first_lines_df.select(
        *FILE_KEY,
        F.col("line_no").alias("header_line_no"),
        F.array_size("names").alias("width"),
        F.map_from_arrays(distinct_names, positions).alias("columns"),
    )
    return materialize(headers_df.withColumns(derived_columns), UNCOMPRESSED_OPTIONS)


def split_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split the non-empty lines after each header into ``fields`` and add their file's ``columns``.

    ``reason`` is ``bad_quoting`` or ``field_count`` if a line cannot be matched to its header.
    """
    records_df = (
        lookup_join(lines_df.filter(F.col("line_text") != ""), headers_df, FILE_KEY)
        .filter(F.col("line_no") > F.col("header_line_no"))
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    reason = F.when(
        F.col("fields").isNull() | F.col("width").isNull(), "bad_quoting"
    ).when(F.array_size("fields") != F.col("width"), "field_count")
    return records_df.withColumn("reason", reason).drop("header_line_no", "width")


def value_at(position: Column) -> Column:
    """Return the text of the field at ``position``, or null for a null token or null position."""
    return null_if_token(F.try_element_at("fields", position))


def parse_lines(lines_df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Parse and validate every record once, materializing the result for downstream readers.

    All columns are validated unless ``only`` specifies a subset. The column positions that
    each rule applies to are computed once per file.
    """

    def get_rule_positions(rule: _ValueRule) -> Column:
        checked_columns = (
            F.map_filter("columns", lambda name, _: name.isin(*only))
            if only
            else F.col("columns")
        )
        return F.map_values(
            F.map_filter(
                checked_columns, lambda name, _: name.rlike(rule.column_pattern)
            )
        )

    def get_failure_reason(rule: _ValueRule) -> Column:
        return F.when(
            F.exists(rule.name, lambda position: ~rule.fits(value_at(position))),
            rule.reason,
        )

    headers_df = parse_file_headers(
        lines_df, **{rule.name: get_rule_positions(rule) for rule in _VALUE_RULES}
    )
    records_df = split_records(lines_df, headers_df).withColumn(
        "reason", F.coalesce("reason", *map(get_failure_reason, _VALUE_RULES))
    )
    malformed_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return materialize(
        records_df.select(
            *LINE_KEY, "feed", "reason", malformed_text, "columns", "fields"
        )
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and first failure reason."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "feed", "reason", "line_text"
    )


def _values_by_name(columns: Column) -> Column:
    return F.transform_values(columns, lambda _, position: value_at(position))


def get_typed_records(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid records, cast to its schema. Missing columns are null.

    Monetary amounts are rounded to cents, with ties away from zero. Columns not in the feed's schema
    are kept as strings in the ``other_columns`` map.
    """
    declared_fields = feed.business_fields
    typed_columns = [
        value_at(F.try_element_at("columns", F.lit(field.name)))
        .cast(field.dataType)
        .alias(field.name)
        for field in declared_fields
    ]
    extra_columns = F.map_filter(
        "columns", lambda name, _: ~name.isin([field.name for field in declared_fields])
    )
    valid_df = parsed_df.filter((F.col("feed") == feed.name) & F.col("reason").isNull())
    return valid_df.select(
        *LINE_KEY, *typed_columns, _values_by_name(extra_columns).alias("other_columns")
    )


def get_untyped_records(parsed_df: DataFrame, known_feeds: Sequence[Feed]) -> DataFrame:
    """Return valid records from feeds not in ``known_feeds``, as maps of column name to string value."""
    is_unknown = ~F.col("feed").isin([feed.name for feed in known_feeds])
    valid_df = parsed_df.filter(is_unknown & F.col("reason").isNull())
    return valid_df.select(
        *LINE_KEY, "feed", _values_by_name(F.col("columns")).alias("other_columns")
    )
