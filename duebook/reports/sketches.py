"""Approximate reports that use fixed-size sketches to avoid shuffling every value."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.accounts import is_open
from duebook.functions.dates import month_key, month_start
from duebook.schemas import ACTIVITIES, MONEY
from duebook.sources.book import open_book
from duebook.sources.lakehouse import GOLD, Lakehouse

# HyperLogLog with 2**14 registers: about 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# KLL top-level capacity (k), giving a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096


def approx_accounts_contacted(
    spark: SparkSession, book_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct accounts contacted by month, by channel, by both and overall.

    A null month or channel marks a total over that dimension. One sketch per month and channel is
    written to ``contacted_account_sketches``; merge them with ``hll_union_agg`` for other periods.
    """
    # Hash IDs first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("account_id"), DISTINCT_SKETCH_BITS)
    sketches = (
        open_book(spark, book_dir)
        .clean(ACTIVITIES)
        .dropna(subset=["activity_date", "channel"])
        .groupBy(month_start("activity_date").alias("month"), "channel")
        .agg(sketch.alias("sketch"))
        .withColumn("month", month_key("month"))
    )
    stored_sketches = Lakehouse(spark, output_dir).replace(
        GOLD, "contacted_account_sketches", sketches
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return stored_sketches.cube("month", "channel").agg(
        estimate.alias("accounts_contacted")
    )


def approx_balance_quantiles(
    spark: SparkSession,
    book_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate open balance percentiles per age bucket. Values are observed balances, not interpolated."""
    balance_cents = (F.col("current_balance") * 100).cast("bigint")
    bucket_sketches = (
        open_book(spark, book_dir)
        .accounts.filter(is_open() & F.col("current_balance").isNotNull())
        .groupBy("debt_age_bucket")
        .agg(
            F.count("*").alias("accounts"),
            F.kll_sketch_agg_bigint(balance_cents, QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percentiles])
    )
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    return bucket_sketches.select(
        "*", percentile_entries.alias("percentile", "cents")
    ).select(
        "debt_age_bucket",
        F.col("percentile").cast("bigint"),
        "accounts",
        (F.col("cents") * Decimal("0.01")).cast(MONEY).alias("balance"),
    )
