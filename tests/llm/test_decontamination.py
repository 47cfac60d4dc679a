"""Tests for benchmark contamination detection against hand-computed results."""

import pytest

from duebook.llm.decontamination import find_contamination
from tests.llm.corpora import collect_sorted_by_id, documents, create_df

BENCHMARK_ITEMS = [
    (9, "What is the capital of Perú?"),
    (10, "the capital of Chad"),
    (10, "Two words"),
    (None, "nameless"),
    (11, None),
    (12, "?!"),
]
TEXTS = [
    "Ask: WHAT is\nthe capital, of Perú? Then stop.",
    "what is",
    "the capital",
    "capital of PERÚ; two-words two words and nameless",
    None,
    "what is unknown the capital",
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_merges_and_removes_spans_regardless_of_block_size(spark, block_bytes):
    docs_df = documents(spark, TEXTS).coalesce(1)
    benchmark_df = create_df(spark, "benchmark", BENCHMARK_ITEMS)
    result_df = find_contamination(docs_df, benchmark_df, 3, block_bytes=block_bytes)
    assert collect_sorted_by_id(
        result_df, "n_words", "n_hit", "hit_spans", "item_ids", "cleaned_text"
    ) == [
        (9, 6, [(1, 7)], ["10", "9"], "Ask: ? Then stop."),
        (2, 0, [], [], None),
        (2, 0, [], [], None),
        (9, 5, [(3, 7), (8, 9)], ["10"], "capital of PERÚ;  and "),
        (0, 0, [], [], None),
        (5, 0, [], [], None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, TEXTS), create_df(spark, "benchmark", [])
    )
    assert collect_sorted_by_id(result_df, "n_hit") == [(0,)] * len(TEXTS)
