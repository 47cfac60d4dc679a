"""Read CSV tables by header name and write them losslessly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from duebook.functions.csv_text import (
    ISO_DATE_PATTERN,
    NULL_TOKENS,
    narrowest_type,
    null_if_token,
)
from duebook.operators.frames import quote_column_name
from duebook.schemas import DATE, STRING, Feed, build_schema
from duebook.sources.csv_records import read_records
from duebook.sources.files import exists, join_path

# RFC 4180: a quote is escaped by doubling it, and spaces are part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Fail the read if a header differs from the first file's or a row has the wrong field count.
STRICT_READ_OPTIONS = CSV_OPTIONS | {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_RECORD_OPTIONS = {"escape": CSV_OPTIONS["escape"], "mode": "FAILFAST"}


def _build_cast_sql(name: str, data_type: DataType) -> str:
    """Build the cast for one column. SQL strings let all of a table's casts reach Spark in one call."""
    column = quote_column_name(name)
    type_name = data_type.simpleString()
    value_sql = column
    if data_type != STRING:
        value_sql = f"try_cast({column} AS {type_name})"
        if data_type == DATE:
            # A plain cast would parse "2026" as January 1 and ignore any text after the day.
            value_sql = f"if({column} RLIKE r'{ISO_DATE_PATTERN}', {value_sql}, NULL)"
        error_message = f"concat('Not a {type_name}: ', to_json(struct({column})))"
        value_sql = f"coalesce({value_sql}, raise_error({error_message}))"
    return f"CASE WHEN {column} NOT IN {NULL_TOKENS} THEN {value_sql} END AS {column}"


def apply_types(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Columns not in the schema remain strings.

    Null tokens become null. A value that cannot be cast fails the job.
    """
    types = {field.name: field.dataType for field in schema}
    return text_df.selectExpr(
        *(_build_cast_sql(name, types.get(name, STRING)) for name in text_df.columns)
    )


def infer_schema(text_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values of each string column."""
    values = [null_if_token(F.col(quote_column_name(name))) for name in text_df.columns]
    type_names = text_df.agg(*map(narrowest_type, values)).first()
    return build_schema(**dict(zip(text_df.columns, map(DataType.fromDDL, type_names))))


def _parse_text_fields(records_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Return each data record's fields and ``position``, validating headers against ``column_names``."""
    aliases = [f"_{index}" for index in range(len(column_names))]
    # The parser treats U+FFFF as the end of a record, so escape it before parsing and restore it after.
    escaped = F.expr(r"replace(replace(record, '%', '%25'), '\uffff', '%FF')")
    unescaped = [
        rf"replace(replace(fields.{alias}, '%FF', '\uffff'), '%25', '%')"
        for alias in aliases
    ]
    # Fast path: split unquoted records on commas. The CSV parser handles or rejects the rest.
    comma_split = F.when(~F.col("record").contains('"'), F.split("record", ",")).alias(
        "cut"
    )
    use_fast_path = f"array_size(cut) <=> {len(aliases)}"
    values = [
        f"if({use_fast_path}, cut[{index}], {value}) AS _{index}"
        for index, value in enumerate(unescaped)
    ]
    parse = partial(
        F.from_csv,
        schema=", ".join(f"{alias} string" for alias in aliases),
        options=_RECORD_OPTIONS,
    )
    expected_header = F.struct(
        *(F.lit(name).alias(alias) for name, alias in zip(column_names, aliases))
    )
    error_message = F.concat(
        F.lit(f"A CSV header does not conform to {','.join(column_names)}: "), "record"
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(
            F.lower(F.to_json(parse("record"))) == F.lower(F.to_json(expected_header)),
            False,
        )
        .otherwise(F.raise_error(error_message))
    )
    fields = F.when(~F.expr(use_fast_path), parse(escaped)).alias("fields")
    parsed_df = (
        records_df.filter(is_data)
        .select("*", comma_split)
        .select("cut", fields, F.col("position").cast(STRING))
    )
    return parsed_df.selectExpr(*values, "position")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching columns by name.

    If ``schema`` is omitted, types are inferred, which requires an extra pass.

    If ``order_column`` is not in the files, it is added as a 1-based record number,
    with files ordered by path.

    Each file is read with one task per split, and the result does not depend on split size. Values may
    contain line breaks and unescaped quotes. Lines must end in LF or CRLF, unless all files use CR.
    """
    column_names = spark.read.options(**STRICT_READ_OPTIONS).csv(path).columns
    numbered_df = _parse_text_fields(read_records(spark, path), column_names)
    if order_column is None or order_column in column_names:
        text_df = numbered_df.drop("position").toDF(*column_names)
    else:
        text_df = numbered_df.toDF(*column_names, order_column)
    return apply_types(text_df, infer_schema(text_df) if schema is None else schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_raw_feed(spark: SparkSession, raw_dir: str, feed: Feed) -> DataFrame:
    """Read ``<feed>.csv`` or the directory ``<feed>`` under ``raw_dir``.

    Deduplication depends on source order, so if the feed requires ``src_order`` and
    the files lack it, it is derived from row position.
    """
    path = join_path(raw_dir, f"{feed.name}.csv")
    if not exists(spark, path):
        path = join_path(raw_dir, feed.name)
    df = read_csv(
        spark,
        path,
        feed.schema,
        "src_order" if "src_order" in feed.schema.names else None,
    )
    missing_columns = [
        field.name for field in feed.business_fields if field.name not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    return df
