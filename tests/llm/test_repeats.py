"""Tests for word- and byte-level substring deduplication against brute-force window counts."""

import random

import pytest

from duebook.llm.substring_dedup import remove_repeated_words
from duebook.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    brute_force_repeats,
    collect_sorted_by_id,
    documents,
    random_words,
    generate_repetitive_texts,
    split_words,
)


@pytest.mark.parametrize("window", [1, 6, 35])
def test_repeated_words_match_brute_force(spark, small_shards, window):
    texts = generate_repetitive_texts(seed=window, window=window)
    deduped_df = remove_repeated_words(
        documents(spark, texts), window, keep_spacing=False
    )
    tokenized = [tuple(split_words(text)) for text in texts]
    assert collect_sorted_by_id(
        deduped_df, "n_words", "n_removed", "removed_spans", "kept_text"
    ) == [
        (len(original), len(original) - len(retained), spans, " ".join(retained))
        for original, (spans, retained) in zip(
            tokenized, brute_force_repeats(tokenized, window)
        )
    ]


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = documents(spark, ["one\n\ntwo a b c three", "a\tb  c", None])
    assert collect_sorted_by_id(remove_repeated_words(docs_df, 3), "kept_text") == [
        ("one\n\ntwo  three",),
        ("",),
        ("",),
    ]


def assert_bytes_match_brute_force(spark, texts, window):
    encoded = [(text or "").encode() for text in texts]
    deduped_df = remove_repeated_bytes(documents(spark, texts), window)
    assert collect_sorted_by_id(
        deduped_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ) == [
        (len(original), len(original) - len(retained), spans, bytes(retained))
        for original, (spans, retained) in zip(
            encoded, brute_force_repeats(encoded, window)
        )
    ]


@pytest.mark.parametrize("window", [2, 45, 400])
def test_repeated_bytes_match_brute_force(spark, small_shards, window):
    rng = random.Random(window)
    full_window, too_short = (
        "".join(rng.choices("klmnopq", k=size)) for size in (window, window - 1)
    )
    edge_cases = [
        f"<{full_window}>",
        f"[{full_window}]",
        f"({too_short})",
        f"{{{too_short}}}",
        "-" * window,
        "=" * 50 * window,
    ]
    texts = (
        generate_repetitive_texts(seed=window, window=max(1, window // 7)) + edge_cases
    )
    assert_bytes_match_brute_force(spark, texts, window)


def test_finds_matches_when_common_passage_spans_multiple_buckets(spark, small_shards):
    # Matching texts share the prefix before the common passage but not the suffix, so a suffix sort separates them.
    rng = random.Random(3)
    passage = " ".join(random_words(rng, 70))[:330]
    prefixes = ["".join(rng.choices("rst", k=75)) for _ in range(300)]
    texts = [
        prefix + passage + str(rng.random()) for prefix in prefixes + prefixes[:100]
    ]
    assert_bytes_match_brute_force(spark, texts, 400)
