"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration shortens every path by a constant factor and never adds edges, so even very long paths
converge quickly. Neighbours are combined only with ``min``, which is partially aggregated before the
shuffle, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.sources.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, skew_from: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other lower neighbours to that one."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], skew_from=skew_from)
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, identified by the smallest node in it."""
    edges = materialize(
        links.filter(F.col(src_column) != F.col(dst_column))
        .select(
            F.greatest(src_column, dst_column).alias("high"),
            F.least(src_column, dst_column).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), skew_from=edges))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select("component").distinct().withColumn("node", F.col("component"))
    return union_by_name([leaves, roots])
