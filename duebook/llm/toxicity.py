"""Toxicity severity scoring using ordinal regression on hashed word and stem features.

The full text is tokenized into lowercase runs of letters, marks and digits. Short byte prefixes serve
as stems, so the model generalizes across forms of the same word. Each feature is ``log1p`` of the
length-normalized frequency of a word or stem.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import lengths_to_offsets, parent_indices, find_runs
from duebook.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from duebook.llm.rows import Columns, build_text_carrier, named
from duebook.llm.text import (
    NON_ALPHANUMERIC,
    Texts,
    list_column,
    build_word_translation,
)
from duebook.operators.ranking import keep_first

FEATURE_BITS = 21
STEM_BYTES = (4, 6)

# Term frequencies are per this many words. Half of it is added to each word count to avoid inflating short texts.
RATE_WORDS = 200

_WORD_TRANSLATION = build_word_translation(NON_ALPHANUMERIC, fold_case=True)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def _extract_features(texts: pa.Array) -> SparseRows:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = Texts.of(normalized).words(_WORD_TRANSLATION)
    row_bits, terms = parent_indices(words.counts) << FEATURE_BITS, [
        (slice(None), words.hashes())
    ]
    terms += [words.stem_hashes(length) for length in STEM_BYTES]
    packed_keys = np.concatenate(
        [
            row_bits[word_indices] | (hashes >> 64 - FEATURE_BITS).view(np.int64)
            for word_indices, hashes in terms
        ]
    )
    packed_keys.sort()
    starts, counts = find_runs(packed_keys)
    features = (packed_keys[starts] & (1 << FEATURE_BITS) - 1).astype(np.int32)
    row_sizes = np.bincount(packed_keys[starts] >> FEATURE_BITS, minlength=len(texts))
    term_freqs = counts * np.repeat(
        RATE_WORDS / (words.counts + RATE_WORDS / 2), row_sizes
    )
    return SparseRows(features, np.log1p(term_freqs, dtype=np.float32), row_sizes)


def _feature_columns(texts: pa.Array) -> Columns:
    rows = _extract_features(texts)
    return [
        list_column(array, lengths_to_offsets(rows.sizes))
        for array in (rows.features, rows.values)
    ]


def train_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    *,
    max_examples: int = 10_000,
    l1: float = 0.5,
    l2: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> OrdinalModel:
    """Train a model on the documents labelled in ``grades``. Grades are integers, with 0 meaning non-toxic.

    Training runs on the driver with at most ``max_examples`` documents, sampled by ID hash. Null IDs
    and grades are ignored. An ID with multiple grades uses the highest, and an ID with multiple texts
    is deduplicated to one. ``l1`` and ``l2`` are the regularization strengths.
    """
    labels = grades.select(
        named(id_col).alias("id"), named(grade_col).cast("long").alias("grade")
    ).dropna()
    max_labels = labels.groupBy("id").agg(F.max("grade").alias("grade"))
    sampled_labels = max_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "id")
    carrier = build_text_carrier(
        sample, "text", ["id", "grade"], "features array<int>, values array<float>"
    )
    examples = keep_first(
        carrier.map(_feature_columns), ["id"], [F.xxhash64("features", "values")]
    )
    table = examples.toArrow().sort_by("id")
    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features, values, pc.list_value_length(table["features"]).to_numpy()
    )
    return fit_ordinal(rows, table["grade"].to_numpy(), l1, l2)


def score_severity(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` (probability of a grade
    above 0) and ``toxic`` (whether ``p_toxic`` exceeds 0.5).

    Null text and text with no words get the baseline scores of an all-zero feature vector.
    """

    def score_batch(texts: pa.Array) -> Columns:
        p_above = model.exceedance(_extract_features(texts))
        p_at_least = np.column_stack(
            [np.ones(len(p_above)), p_above, np.zeros(len(p_above))]
        )
        p_toxic = p_at_least[:, model.grades.searchsorted(0, "right")].copy()
        severity = model.grades[0] + p_above @ np.diff(model.grades)
        return (
            severity,
            model.grades[(p_above > 0.5).sum(axis=1)],
            p_toxic,
            p_toxic > 0.5,
        )

    result_schema = "severity double, grade long, p_toxic double, toxic boolean"
    return build_text_carrier(docs, text_col, keep, result_schema).map(score_batch)
