"""Tests for the task-local algorithms against naive reference implementations."""

import os
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.alignment import longest_common_subsequence
from duebook.llm.arrays import mix64, argsort_rows
from duebook.llm.fm_index import FMIndex
from duebook.llm.pigeonhole import Signatures, TokenSets
from duebook.llm.rows import rebatch_by_size
from duebook.llm.string_sort import multikey_quicksort, common_prefix_lengths
from duebook.llm.text import WHITE_SPACE, Texts, column_bytes, build_word_translation

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

byte_strings = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=8
).map(b"".join)


@deterministic_settings
@given(st.lists(byte_strings, min_size=1, max_size=40))
def test_multikey_quicksort_and_common_prefix_lengths_match_reference(values):
    data, offsets = column_bytes(pa.array(values))
    order = multikey_quicksort(data, offsets[:-1], np.diff(offsets))
    sorted_values = [values[row] for row in order]
    assert sorted_values == sorted(values) and sorted(order) == list(range(len(values)))
    expected = [0] + [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_values, sorted_values[1:])
    ]
    assert (
        common_prefix_lengths(data, offsets[order], np.diff(offsets)[order]).tolist()
        == expected
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from([0, 1, 2**20, 2**62])), max_size=30
    )
)
def test_argsort_rows_is_stable_for_narrow_and_wide_keys(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert argsort_rows(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(byte_strings | st.sampled_from([b" ", b"\n\t"]), max_size=9).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Texts.of(pa.array(texts)).words(
        build_word_translation(WHITE_SPACE, fold_case=False)
    )
    expected = [word for text in texts for word in text.split()]
    assert words.column().to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert words.joined(np.ones(len(expected), bool)).to_pylist() == [
        b" ".join(t.split()) for t in texts
    ]


@deterministic_settings
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_locates_all_occurrences(text, phrases):
    padded = np.array(
        [[0] * (4 - len(phrase)) + phrase for phrase in phrases], np.int64
    ).reshape(-1, 4)
    matches = FMIndex(
        np.array(text, np.int64), alphabet_size=6, sample_rate=5
    ).occurrences(padded)
    assert sorted(zip(*matches)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@deterministic_settings
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_a_longest_common_subsequence(source, target):
    @cache
    def lcs_length(left: str, right: str) -> int:
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    indices = longest_common_subsequence(source, target)
    target_iter = iter(target)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(
        source, target
    )
    assert all(source[i] in target_iter for i in indices)


def test_allocate_assigns_minimum_budget_to_lowest_cost_segments():
    tokens = np.sort(mix64(np.arange(60)))
    signatures = Signatures.of(TokenSets(tokens[:45], np.array([45])), Fraction(4, 5))
    first_costs, second_costs = np.full((2, len(signatures.subsets)), 1000)
    first_costs[:7], second_costs[:4] = 0, 5
    # Two 45-token sets with Jaccard similarity >= 4/5 differ in at most 10 tokens.
    assert signatures.allocate(first_costs, second_costs).tolist() == [2] * 4 + [
        1
    ] * 3 + [0] * (len(first_costs) - 7)


def test_rebatch_by_size_preserves_rows_and_splits_after_reaching_limit():
    sizes = [[3000, 3000, 50_000], [], [2000] * 3, [2000] * 4]
    batches = [
        pa.record_batch({"text": pa.array([b"x" * n for n in row_sizes], pa.binary())})
        for row_sizes in sizes
    ]
    rebatched_sizes = [
        list(map(len, batch["text"].to_pylist()))
        for batch in rebatch_by_size(iter(batches), 10_000)
    ]
    assert rebatched_sizes == [[3000, 3000, 50_000], [2000] * 5, [2000] * 2]
