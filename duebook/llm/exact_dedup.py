"""Incremental exact deduplication against a digest index that persists across document batches.

Texts are duplicates if they are identical after lowercasing A-Z, with null treated as an empty string.
Only DataFrame and SQL operations are used. Duplicates are aggregated map-side before any shuffle, so a
text that makes up much of the corpus does not cause skew.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing, nullcontext
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.rows import (
    ROW_KEY,
    ascii_lower,
    select_rows_by_key,
    row_key,
    valid_utf8_text,
)
from duebook.operators.joins import lookup_join
from duebook.operators.skew import get_shuffle_partitions
from duebook.sources.files import (
    delete_on_exit,
    join_path,
    make_folder,
    read_json,
    write_json,
)
from duebook.sources.scratch import materialize, new_scratch_path

_ID_COLUMN = f"{ROW_KEY}.id"


class DigestIndex:
    """A table mapping every ``digest`` seen to its canonical ``keep_id``, bucketed and sorted by digest.

    The index is stored in ``folder`` and can be reopened by later sessions. Without a folder, it is a
    scratch table scoped to this application. The bucket count and id type are fixed at creation.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int | None = None,
        id_type: str = "long",
    ):
        self._spark = spark
        self.folder = folder or new_scratch_path(spark, "digest-index")
        layout_path = join_path(self.folder, "_layout.json")
        data_path = join_path(self.folder, "digests")
        layout = read_json(spark, layout_path)
        if layout is None:
            layout = {
                "buckets": buckets or get_shuffle_partitions(spark),
                "id_type": id_type,
            }
            make_folder(spark, data_path)
            write_json(spark, layout_path, layout)
        if folder is None:
            delete_on_exit(spark, self.folder)
        self.buckets = layout["buckets"]
        self._id_type = layout["id_type"]
        self.table = f"digest_index_{sha256(self.folder.encode()).hexdigest()[:16]}"
        location = data_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id {self._id_type}) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return the index as a DataFrame. Bucketing lets joins on ``digest`` avoid shuffling it."""
        return self._spark.table(self.table).hint("merge")

    def unseen(self, candidates: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return candidates.repartition(self.buckets, "digest").join(
            self.entries(), "digest", "left_anti"
        )

    def admit(self, candidates: DataFrame) -> None:
        """Idempotently insert new digests with their ``keep_id``. Candidate digests must be distinct."""
        # Materialize first so that a retried task never reads its own partial append.
        new_entries = materialize(self.unseen(candidates.select("digest", "keep_id")))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self.table)

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new ``folder``, compacting the per-batch files into one sorted file per bucket.

        Pass ``buckets`` to increase the bucket count as the index grows. The original index is unchanged.
        """
        compacted_index = DigestIndex(
            self._spark, folder, buckets or self.buckets, self._id_type
        )
        compacted_index.admit(self._spark.table(self.table))
        return compacted_index


def mark_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    *,
    deliveries: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the documents to the index (a new one by default) and flag which ones to keep.

    A text that is already indexed keeps its existing id. Among new duplicates, the largest id is kept,
    with null ordered lowest. Set ``deliveries`` to load a backfill in that many batches, largest ids
    first, so that a failed run loses only one batch; the result is the same.

    Returns each row's id, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with that text),
    ``kept`` (whether its id equals ``keep_id``, so true for every repeat of the kept row) and ``text_sha256``.
    """
    digests = _compute_digests(docs, id_col, text_col)
    batches = (
        _group_by_digest(digests.filter(predicate))
        for predicate in _id_range_filters(digests, deliveries)
    )
    groups = _merge_into_index(_group_by_digest(digests), index, batches).select(
        "digest", "keep_id", "group_size"
    )
    return lookup_join(digests, groups, ["digest"]).select(
        F.col(_ID_COLUMN).alias(id_col),
        "keep_id",
        "group_size",
        F.col(_ID_COLUMN).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``mark_duplicates`` keeps, with all columns and repeated rows deduplicated.

    Rerunning with the same index and documents returns the same rows, so a failed job is safe to retry.
    """
    digests = _compute_digests(docs, id_col, text_col)
    batch = materialize(_group_by_digest(digests))
    groups = _merge_into_index(batch, index, [batch])
    return select_rows_by_key(
        docs,
        digests,
        groups.filter(F.col(_ID_COLUMN).eqNullSafe(F.col("keep_id"))),
        id_col,
        text_col,
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digest = F.unhex(F.sha2(ascii_lower(valid_utf8_text(text_col)), 256))
    return materialize(docs.select(row_key(id_col, text_col), digest.alias("digest")))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    """Return the maximum row key and the ``group_size`` for each digest."""
    return digests.groupBy("digest").agg(
        F.max(ROW_KEY).alias(ROW_KEY), F.count("*").alias("group_size")
    )


def _merge_into_index(
    groups: DataFrame, index: DigestIndex | None, deliveries: Iterable[DataFrame]
) -> DataFrame:
    """Insert the grouped batches into the index in order, then join its ``keep_id`` onto ``groups``."""
    id_type = groups.schema[ROW_KEY].dataType["id"].dataType.simpleString()
    with (
        nullcontext(index)
        if index
        else closing(DigestIndex(groups.sparkSession, id_type=id_type))
    ) as index:
        for batch in deliveries:
            index.admit(batch.select("digest", F.col(_ID_COLUMN).alias("keep_id")))
        return materialize(
            groups.repartition(index.buckets, "digest").join(index.entries(), "digest")
        )


def _id_range_filters(df: DataFrame, num_ranges: int) -> Iterator[Column]:
    """Yield predicates that split numeric ids into roughly equal-sized ranges, descending with nulls last."""
    quantiles = [step / num_ranges for step in range(num_ranges - 1, 0, -1)]
    boundaries = (
        df.agg(F.percentile_approx(_ID_COLUMN, quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = F.lit(True)
    for boundary in boundaries or []:
        yield remaining & (F.col(_ID_COLUMN) > boundary)
        remaining = (F.col(_ID_COLUMN) <= boundary) | F.col(_ID_COLUMN).isNull()
    yield remaining
