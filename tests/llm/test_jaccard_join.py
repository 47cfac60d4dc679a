"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pyarrow.parquet as pq
import pytest

from duebook.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    brute_force_jaccard_pairs,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    create_df,
    label_connected_components,
    random_words,
    get_shingles,
)
from tests.support.compare import assert_same_rows, rows


def generate_near_threshold_texts(seed: int) -> list[str | None]:
    """Generate text clusters in every size band, with similarities above and below typical thresholds."""
    rng, texts = random.Random(seed), []
    for length in [1, 3, 4, 5, 9, 17, 19, 33, 36, 60, 66, 70, 125, 135, 260, 520]:
        words = random_words(rng, length)
        texts += [words, [word.replace("a", "A") for word in words]]
        texts += [
            apply_random_edits(rng, words, rng.randint(1, 1 + length // 18))
            for _ in range(3)
        ]
        texts += [words[: round(length * fraction)] for fraction in (0.7, 0.82, 0.87)]
    cluster_words = random_words(rng, 150)
    chain_words = random_words(rng, 200)
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 9)) for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 100, 7)]
    return [
        *(" ".join(words) for words in texts),
        "a a a a a a a a a",
        "a a a a a a",
        None,
        "",
        " ",
        "",
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.4)])
def test_pairs_and_components_match_brute_force(
    spark, small_shards, monkeypatch, width, threshold
):
    monkeypatch.setattr("duebook.llm.tiles.BLOCK_TEXTS", 8)
    texts = generate_near_threshold_texts(seed=width)
    pairs = brute_force_jaccard_pairs(texts, width, threshold)
    join = JaccardJoin(documents(spark, texts), width, threshold)
    shingle_counts = [len(get_shingles(text, width)) for text in texts]
    expected = list(
        zip(shingle_counts, label_connected_components(len(texts), list(pairs)))
    )
    assert (
        collect_sorted_by_id(join.components(), "n_shingles", "component_id")
        == expected
    )

    representatives = [
        rep_id
        for (rep_id,) in collect_sorted_by_id(join.membership(), "representative_id")
    ]
    representative_pairs = {
        (*sorted((representatives[left], representatives[right])), similarity)
        for (left, right), similarity in pairs.items()
        if representatives[left] != representatives[right]
    }
    assert sorted(rows(join.pairs())) == sorted(representative_pairs)
    assert all(
        pairs[rep_id, doc_id] == 1
        for doc_id, rep_id in enumerate(representatives)
        if rep_id != doc_id
    )


def test_keeps_one_document_per_component_with_null_or_duplicate_ids(
    large_spark, every_row_sampled
):
    rng = random.Random(1)
    first, second, third = (" ".join(random_words(rng, 80)) for _ in range(3))
    docs = [
        (9, first + " more"),
        (None, second),
        (5, second + " too"),
        (7, third),
        (8, None),
        (8, None),
    ]
    deduped_df = drop_near_duplicates(
        create_df(large_spark, "documents", docs + [(7, first)] * 200)
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(7, first), (None, second), (7, third), (8, None)],
    )


def test_drop_near_duplicates_leaves_only_keys_in_scratch_dir(own_spark, tmp_path):
    rng = random.Random(2)
    first, second = (" ".join(random_words(rng, 80)) for _ in range(2))
    deduped_df = drop_near_duplicates(
        documents(own_spark, [first, first + " more", second])
    )
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "row_key" in stored_columns and not stored_columns & {"content", "words"}
    assert_same_rows(deduped_df.select("text"), [(first,), (second,)])
