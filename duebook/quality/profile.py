"""Data profiling of the raw feeds, before any cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from duebook.functions.dates import month_key, month_start
from duebook.operators.frames import create_literal_df, quote_column_name, union_by_name
from duebook.operators.skew import estimate_task_slots
from duebook.schemas import FACT_FEEDS, RAW_FEEDS, FactFeed, Feed
from duebook.sources.book import open_book


def _as_text(field: StructField) -> Column:
    value = F.col(quote_column_name(field.name))
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    return (value + 0.0 if isinstance(field.dataType, DoubleType) else value).cast(
        "string"
    )


def column_profile(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute the null count, distinct count and top value frequency per column of the six raw tables.

    Each table is scanned once regardless of its column count, and all counts are exact.
    """
    book = open_book(spark, book_dir)

    def unpivot_feed(table_no: int, feed: Feed) -> DataFrame:
        df = book.raw(feed)
        values = F.array(*(_as_text(field) for field in df.schema))
        return df.select(
            F.lit(table_no).alias("table_no"),
            F.posexplode(values).alias("column_no", "value"),
        )

    is_not_null = F.col("value").isNotNull()
    metrics = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(~is_not_null, F.col("count"))),
        "distinct_count": F.count("value"),
        "top_count": F.max(F.when(is_not_null, F.col("count"))),
    }
    profile = (
        union_by_name(
            unpivot_feed(table_no, feed) for table_no, feed in enumerate(RAW_FEEDS)
        )
        .groupBy("table_no", "column_no", "value")
        .count()
        .groupBy("table_no", "column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    # Integer indexes keep the shuffle small; table and column names are joined back after aggregation.
    name_lookup = create_literal_df(
        spark,
        ["table_no", "column_no", "table_name", "column_name"],
        [
            (table_no, column_no, feed.name, column)
            for table_no, feed in enumerate(RAW_FEEDS)
            for column_no, column in enumerate(book.raw(feed).columns)
        ],
    )
    named_profile = name_lookup.join(profile, ["table_no", "column_no"], "left")
    return named_profile.select("table_name", "column_name", *metrics).fillna(0)


def feed_lateness(spark: SparkSession, book_dir: str) -> DataFrame:
    """Summarize the lag in days from event to landing, per fact feed and landing month.

    Percentiles are exact. They are computed from a histogram with one row per distinct lag,
    regardless of the month's row count.
    """
    group_keys = ["table_name", "landed_month"]
    lag = F.col("lag")
    histogram = (
        open_book(spark, book_dir)
        .raw_fact_index()
        .groupBy(
            F.col("source_table").alias("table_name"),
            month_start("landed_date").alias("landed_month"),
            F.datediff("landed_date", "event_date").cast("bigint").alias("lag"),
        )
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("lags_so_far") * 100 >= F.col("lags") * percent, lag))

    group_window = Window.partitionBy(*group_keys)
    lag_count = count_rows_where(lag.isNotNull())
    return (
        histogram.withColumns(
            {
                "lags": lag_count.over(group_window),
                "lags_so_far": lag_count.over(group_window.orderBy(lag)),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(lag.isNull()).alias("undated_rows"),
            count_rows_where(lag < 0).alias("future_rows"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
        .withColumn("landed_month", month_key("landed_month"))
    )


def approx_hot_accounts(
    spark: SparkSession, book_dir: str, *, one_row_in: int = 1000
) -> DataFrame:
    """Find account ids with a frequency of at least ``1 / one_row_in`` in a fact feed.

    These hot keys are suspense or default accounts. A fixed-size frequent-items sketch finds
    candidates without shuffling the feed. It has no false negatives but may have false positives,
    so a second scan computes exact counts for the candidates only.
    """
    book = open_book(spark, book_dir)

    def match_candidate_ids(feed: FactFeed) -> DataFrame:
        ids = book.raw(feed).select("account_id").dropna()
        # Coalesce to merge fewer sketches than one per file. Each holds at most 2 * one_row_in ids.
        sketch = ids.coalesce(estimate_task_slots(spark)).freqItems(
            ["account_id"], 0.5 / one_row_in
        )
        candidates = sketch.select(F.explode("account_id_freqItems").alias("candidate"))
        return ids.join(
            F.broadcast(candidates), F.col("account_id") == F.col("candidate"), "left"
        ).select(
            F.lit(feed.name).alias("table_name"), F.col("candidate").alias("account_id")
        )

    return (
        union_by_name(match_candidate_ids(feed) for feed in FACT_FEEDS)
        .groupBy("table_name", "account_id")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "table_rows", F.sum("estimated_rows").over(Window.partitionBy("table_name"))
        )
        .filter(
            F.col("account_id").isNotNull()
            & (F.col("estimated_rows") * one_row_in >= F.col("table_rows"))
        )
    )
