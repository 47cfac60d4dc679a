"""Tests for exact deduplication within and across batches."""

import pytest

from duebook.llm.exact_dedup import DigestIndex, drop_exact_duplicates, mark_duplicates
from tests.llm.corpora import documents, create_df
from tests.support.compare import assert_same_rows


def test_keeps_largest_id_across_batches(large_spark, every_row_sampled):
    edge_cases = [
        (1, "Été"),
        (2, "été"),
        (3, "ÉTé"),
        (4, None),
        (5, ""),
        (None, "x"),
        (6, "X"),
        (None, "y"),
        (6, "X"),
    ]
    docs_df = create_df(
        large_spark,
        "documents",
        edge_cases + [(doc_id, "Hot") for doc_id in range(100, 400)],
    )
    assert_same_rows(
        mark_duplicates(docs_df, deliveries=3).drop("text_sha256"),
        [
            (1, 3, 2, False),
            (2, 2, 1, True),
            (3, 3, 2, True),
            (4, 5, 2, False),
            (5, 5, 2, True),
        ]
        + [(None, 6, 3, False), (6, 6, 3, True), (6, 6, 3, True), (None, None, 1, True)]
        + [(doc_id, 399, 300, doc_id == 399) for doc_id in range(100, 400)],
    )


def test_index_drops_duplicates_across_batches(spark, monkeypatch):
    original_unseen = DigestIndex.unseen
    row_counts = []

    def spy_unseen(index, candidates_df):
        new_df = original_unseen(index, candidates_df)
        row_counts.append((candidates_df.count(), new_df.count()))
        return new_df

    monkeypatch.setattr(DigestIndex, "unseen", spy_unseen)
    marked_df = mark_duplicates(
        create_df(spark, "documents", list(enumerate("abcABd"))), deliveries=2
    )
    assert row_counts == [(3, 3), (3, 1)]
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size"),
        [(0, 3, 2), (1, 4, 2), (2, 2, 1), (3, 3, 2), (4, 4, 2), (5, 5, 1)],
    )


def test_reopened_index_drops_seen_texts_and_reruns_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    index = DigestIndex(spark, index_dir, buckets=3)
    first_df = create_df(
        spark,
        "documents",
        [(1, "a", "en"), (2, "A", "fr"), (2, "A", "de"), (3, "b", "en")],
    )
    assert_same_rows(
        drop_exact_duplicates(first_df, index).select("doc_id", "lang"),
        [(2, "de"), (3, "en")],
    )

    index.close()
    index = DigestIndex(spark, index_dir)
    second_df = create_df(spark, "documents", [(7, "B"), (8, "c")])
    for _ in range(2):
        assert_same_rows(
            drop_exact_duplicates(second_df, index).select("doc_id"), [(8,)]
        )
    assert index.buckets == 3
    assert_same_rows(index.entries().select("keep_id"), [(2,), (3,), (8,)])


def test_compaction_preserves_digests_and_writes_one_file_per_bucket(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    entries_df = spark.range(90).selectExpr(
        "unhex(sha2(CAST(id AS string), 256)) AS digest", "id AS keep_id"
    )
    for end in (30, 60):
        index.admit(entries_df.filter(f"keep_id < {end}"))
    compacted_index = index.compacted(str(tmp_path / "compact"), buckets=3)
    assert (
        len(index.entries().inputFiles()),
        len(compacted_index.entries().inputFiles()),
    ) == (4, 3)
    assert_same_rows(
        compacted_index.unseen(entries_df).select("keep_id"),
        [(keep_id,) for keep_id in range(60, 90)],
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, capsys):
    index = DigestIndex(spark, buckets=4)
    index.unseen(
        spark.range(10).selectExpr("CAST(CAST(id AS string) AS binary) AS digest")
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_dedup_shuffles_texts_once(large_spark, capsys):
    drop_exact_duplicates(
        create_df(large_spark, "documents", [(1, "a"), (2, "A")])
    ).explain()
    # One exchange shuffles the texts; the other shuffles the keys of the retained rows.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_dedup_avoids_sort_and_shuffle_with_few_duplicates(spark, tmp_path, capsys):
    documents(spark, ["one", "ONE", "two"]).write.parquet(str(tmp_path / "docs"))
    deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert_same_rows(deduped_df.select("text"), [("ONE",), ("two",)])


def get_shuffle_bytes(plan) -> int:
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def test_dedup_shuffles_few_texts_when_duplicates_exceed_broadcast_threshold(own_spark):
    own_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    own_spark.conf.set("spark.sql.adaptive.enabled", "false")
    docs = [(doc_id, f"{doc_id % 900:04} " * 400) for doc_id in range(1000)]
    deduped_df = drop_exact_duplicates(create_df(own_spark, "documents", docs)).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, deduped_df.collect())) == docs[100:]
    assert (
        get_shuffle_bytes(deduped_df._jdf.queryExecution().executedPlan())
        < sum(len(text) for _, text in docs) / 5
    )


@pytest.mark.parametrize("threshold", ["32", "256", "2k"])
def test_dedup_result_is_independent_of_broadcast_threshold(own_spark, threshold):
    own_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    docs = [(doc_id, str(doc_id % 300)) for doc_id in range(400)] + [
        (None, None),
        (None, "x"),
        (399, "y"),
    ]
    deduped_df = drop_exact_duplicates(
        create_df(own_spark, "documents", docs + docs[::3] + [(None, "7")])
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), docs[100:])
