"""Segment debtors by number of accounts, total debt and fraction repaid."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.accounts import balance_recovered
from duebook.functions.money import clamp_share, money_sum, safe_divide
from duebook.session import run_concurrently
from duebook.sources.book import open_book
from duebook.sources.lakehouse import GOLD, Lakehouse
from duebook.sources.scratch import materialize

DEBTORS_PER_TASK = 500_000
MIN_TASKS = 8


def _clustering_features() -> list[Column]:
    return [F.log("accounts"), F.log("total_original"), F.col("repaid_share")]


def _with_segment(
    debtors: DataFrame, segments: int, seed: int, attempts: int
) -> DataFrame:
    means, stddevs, num_debtors = debtors.agg(
        F.array(*map(F.avg, _clustering_features())),
        F.array(*map(F.stddev_pop, _clustering_features())),
        F.count("*"),
    ).first()
    if num_debtors == 0:
        return debtors.withColumn("segment", F.lit(0).cast("bigint"))
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_clustering_features(), means, stddevs)
    ]
    features_df = debtors.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # MLlib samples initial centroids per partition. Partitioning and sorting based only on the data makes
    # a given seed produce the same segments on any Spark cluster.
    num_partitions = max(MIN_TASKS, math.ceil(num_debtors / DEBTORS_PER_TASK))
    train_df = (
        features_df.repartition(num_partitions, "debtor_id")
        .sortWithinPartitions("debtor_id")
        .select("features")
        .persist()
    )
    try:
        models = run_concurrently(
            debtors.sparkSession,
            lambda attempt: KMeans(
                k=segments, seed=seed + attempt, maxIter=50, tol=0.01
            ).fit(train_df),
            range(attempts),
        )
    finally:
        train_df.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    # Number the segments in ascending order of debt.
    centroids = best_model.clusterCenters()
    clusters_by_debt = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][1]
    )
    segment = F.array_position(F.lit(clusters_by_debt), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *debtors.columns, segment.alias("segment")
    )


def debtor_segments(
    spark: SparkSession,
    book_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 5,
    seed: int = 0,
    attempts: int = 3,
) -> DataFrame:
    """Cluster debtors with k-means, keeping the lowest-cost model from ``attempts`` runs.

    Each segment's size and centroid, in the original units, are published as ``debtor_segment_centres``.
    """
    total_original = money_sum("original_balance")
    debtors = materialize(
        open_book(spark, book_dir)
        .accounts.filter(F.col("debtor_id").isNotNull())
        .groupBy("debtor_id")
        .agg(
            F.count("*").alias("accounts"),
            total_original.alias("total_original"),
            clamp_share(
                safe_divide(money_sum(balance_recovered()), total_original)
            ).alias("repaid_share"),
        )
    )
    segmented = _with_segment(debtors, segments, seed, attempts)
    log_accounts, log_debt, repaid_share = map(F.avg, _clustering_features())
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("debtors"),
        F.exp(log_accounts).alias("accounts"),
        F.exp(log_debt).alias("total_original"),
        repaid_share.alias("repaid_share"),
    )
    Lakehouse(spark, output_dir).replace(GOLD, "debtor_segment_centres", centroids)
    return segmented
