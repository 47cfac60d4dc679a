"""Find each distinct page's nearest preceding and following pages, by URL, with a different article.

The search compares line hashes rather than text. A run of consecutive revisions of any length is skipped in
one step. An exponential search then continues from both ends until it reaches a different article or host.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.operators.frames import union_by_name
from duebook.operators.joins import lookup_join
from duebook.operators.skew import get_shuffle_partitions
from duebook.sources.scratch import materialize

# The number of pages searched grows by this factor on each iteration. Does not affect results.
_SEARCH_GROWTH_FACTOR = 8


def number_by_key(pages_df: DataFrame) -> DataFrame:
    """Replace ``key`` with a global row ``number`` in key order and the range partition id, ``part``."""
    sort_cols = ["key", "digest"]
    partitioned_df = pages_df.repartitionByRange(
        get_shuffle_partitions(pages_df.sparkSession), *sort_cols
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
        .drop("key")
    )
    sizes_df = sorted_df.groupBy("part").agg(
        F.count("*").alias("pages"), F.max("place").alias("last")
    )
    offset = F.sum("pages").over(Window.orderBy("part")) - F.col("last")
    joined_df = sorted_df.join(
        F.broadcast(materialize(sizes_df.select("part", offset.alias("shift")))), "part"
    )
    return joined_df.withColumn("number", F.col("place") + F.col("shift")).drop(
        "place", "shift"
    )


def find_reference_pages(pages_df: DataFrame) -> DataFrame:
    """Return up to two rows per numbered page: its ``number`` and a reference page's number, ``partner``."""
    page = F.struct("host", "title", "longest", "content").alias("page")
    candidate = F.struct(
        "host", "title", F.concat("content", "furniture").alias("lines")
    ).alias("other")
    candidates_df = pages_df.select(F.col("number").alias("partner"), candidate)
    targets_df = pages_df.filter(
        (F.col("host") != "") & (F.size("content") > 0)
    ).select("number", page)
    pending_df = _find_search_starts(pages_df)
    match_dfs = []
    width = 1
    step, start = F.col("side"), F.col("start")
    is_same_host = F.col("other.host").eqNullSafe(F.col("page.host"))
    while not match_dfs or not pending_df.isEmpty():
        probes_df = pending_df.withColumn(
            "partner", F.explode(F.sequence(start, start + step * (width - 1)))
        )
        probes_df = materialize(probes_df)
        pairs_df = lookup_join(
            probes_df.join(targets_df, "number"), candidates_df, ["partner"], "left"
        )
        ranked_candidate = F.struct(
            step * F.col("partner"),
            F.when(is_same_host, F.col("partner")).alias("partner"),
        )
        nearest = F.min(
            F.when(~is_same_host | ~_is_same_article(), ranked_candidate)
        ).alias("nearest")
        nearest_df = materialize(
            pairs_df.groupBy("number", "side", "start").agg(nearest)
        )
        match_dfs.append(
            nearest_df.select("number", "nearest.partner").filter("partner IS NOT NULL")
        )
        pending_df = (
            nearest_df.filter("nearest IS NULL")
            .drop("nearest")
            .withColumn("start", start + step * width)
        )
        width *= _SEARCH_GROWTH_FACTOR
    return union_by_name(match_dfs)


def _is_same_article() -> Column:
    """Check whether ``other`` has the title and longest line of ``page``, or contains all of its content."""
    is_same_title = F.coalesce(
        F.col("page.title") == F.col("other.title"), F.lit(False)
    )
    is_revision = is_same_title & F.array_contains("other.lines", F.col("page.longest"))
    return is_revision | (F.size(F.array_except("page.content", "other.lines")) == 0)


def _find_search_starts(pages_df: DataFrame) -> DataFrame:
    """Return the search ``start`` per ``number`` and ``side`` (-1 or 1): the first page outside its run.

    Adjacent pages on a host form a run if they have the same title and longest line, or the same content.
    """
    number = F.col("number")
    revision_hash = F.when(
        F.col("title").isNotNull(), F.xxhash64("host", "title", "longest")
    ).alias("revision")
    fingerprint = F.struct(
        revision_hash, F.xxhash64("host", "content").alias("content")
    )
    previous_df = pages_df.select(
        (number + 1).alias("number"), fingerprint.alias("previous")
    )
    paired_df = pages_df.select("number", "part", fingerprint.alias("own")).join(
        previous_df, "number", "left"
    )
    continues_run = F.expr(
        "own.revision = previous.revision OR own.content = previous.content"
    )
    run_start = F.when(continues_run, None).otherwise(number)
    run_starts_df = materialize(
        paired_df.select("number", "part", run_start.alias("opens"))
    )

    def preceding_rows(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # Aggregate to one row per partition to propagate runs across partition boundaries.
    partitions_df = run_starts_df.groupBy("part").agg(
        F.min("opens").alias("first"),
        F.max("opens").alias("last"),
        F.max(number + 1).alias("end"),
    )
    asc_window = Window.orderBy("part")
    desc_window = Window.orderBy(F.desc("part"))
    boundaries_df = partitions_df.select(
        "part",
        F.max("last").over(preceding_rows(asc_window)).alias("opened"),
        F.coalesce(
            F.min("first").over(preceding_rows(desc_window)),
            F.max("end").over(desc_window),
        ).alias("next"),
    )
    partition_window = Window.partitionBy("part")
    before = (
        F.coalesce(F.max("opens").over(partition_window.orderBy(number)), "opened") - 1
    )
    after = F.coalesce(
        F.min("opens").over(preceding_rows(partition_window.orderBy(number.desc()))),
        "next",
    )
    runs_df = run_starts_df.join(F.broadcast(boundaries_df), "part").withColumns(
        {"before": before, "after": after}
    )
    return runs_df.selectExpr(
        "number", "stack(2, -1, before, 1, after) AS (side, start)"
    )
