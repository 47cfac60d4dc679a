"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists character n-grams by descending frequency, with ties broken by code point. N-grams of one
to three characters are extracted from the lowercased words of a text, where a word is a run of letters
padded with a space on either side. Each document is assigned the language whose profile has the smallest
out-of-place distance to the document's most frequent n-grams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    argsort_rows,
    segment_sums,
)
from duebook.llm.rows import (
    Batches,
    Columns,
    build_text_carrier,
    rebatch_by_size,
    named,
    valid_utf8_text,
)
from duebook.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# An n-gram is packed into an integer as three code points. Shorter n-grams are right-padded with zeros.
_CODE_POINT_BITS = 21
_BLANK = 1

# Keeps chunks small enough that a row index and an n-gram fit in one 32-bit key for alphabetic scripts.
_CHUNK_BYTES = 1 << 20


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group. Return group ids, n-grams and counts, sorted by group and n-gram."""
    padded = [f" {text} " for text in texts.cast(pa.string()).to_pylist()]
    code_points = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), np.uint32)
    is_present = np.zeros(int(code_points.max()) + 1, bool)
    is_present[code_points] = True
    unique_points = np.flatnonzero(is_present)
    normalized = [
        ord(chr(point).lower()[0] if chr(point).isalpha() else " ")
        for point in unique_points
    ]
    alphabet, codes = np.unique([0, *normalized], return_inverse=True)
    bits = len(alphabet).bit_length()
    key_type = (
        np.uint32 if 3 * bits + int(group_ids.max()).bit_length() <= 32 else np.uint64
    )
    symbol_lookup = np.zeros(unique_points[-1] + 1, key_type)
    symbol_lookup[unique_points] = codes[1:]

    symbols = symbol_lookup[code_points]
    windows = np.repeat(group_ids.astype(key_type), list(map(len, padded)))
    for pos in range(3):
        windows <<= bits
        windows |= symbols[pos : pos + len(windows)]
    keys, counts = _count_prefixes(windows, bits)
    mask = (1 << bits) - 1
    ngrams = sum(
        (alphabet << pos * _CODE_POINT_BITS)[keys >> pos * bits & mask]
        for pos in range(3)
    )
    return (keys >> 3 * bits).astype(np.int64), ngrams, counts


def _count_prefixes(windows: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram prefixes of packed (group id, three symbols) windows, with their counts.

    Sorts ``windows`` in place, so windows that share a prefix of any length are contiguous.
    """
    windows.sort()
    starts, _ = find_runs(windows)
    distinct, mask = windows[starts], (1 << bits) - 1
    first_is_letter, second_is_letter = (
        distinct >> pos * bits & mask > _BLANK for pos in (2, 1)
    )
    keys = np.empty((len(distinct), 3), windows.dtype)
    counts = np.zeros((len(distinct), 3), np.uint32)
    for last_pos, is_ngram in enumerate(
        (first_is_letter, first_is_letter | second_is_letter, second_is_letter)
    ):
        unused_bits = (2 - last_pos) * bits
        keys[:, last_pos] = prefixes = distinct >> unused_bits << unused_bits
        run_starts, _ = find_runs(prefixes)
        counts[run_starts, last_pos] = (
            np.diff(starts[run_starts], append=len(windows)) * is_ngram[run_starts]
        )
    nonzero = np.flatnonzero(counts.ravel() > 0)
    return keys.take(nonzero), counts.take(nonzero).astype(np.int64)


def _count_by_language(batches: Batches) -> Batches:
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        languages = chunk["lang"].dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_ids),
                "ngram": ngrams,
                "count": counts,
            }
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` packed n-grams per language, ordered by descending frequency."""

    ngrams: dict[str, list[int]]
    size: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        size: int = 1000,
        *,
        max_languages: int = 2000,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageProfiles":
        """Build profiles from all documents with a non-null language. Rows are not deduplicated.

        The profiles are broadcast to every task, so more than ``max_languages`` of them raise ValueError.
        """
        labelled_df = docs.select(
            named(lang_col).cast("string").alias("lang"),
            valid_utf8_text(text_col).cast("binary").alias("text"),
        ).filter(F.col("lang").isNotNull())
        counts_df = (
            labelled_df.mapInArrow(
                _count_by_language, "lang string, ngram long, count long"
            )
            .groupBy("lang", "ngram")
            .agg(F.sum("count").alias("count"))
        )
        ranked_df = top_n_per_group(
            counts_df, ["lang"], [F.desc("count"), "ngram"], size, "rank"
        )
        ngrams_by_rank = F.sort_array(F.collect_list(F.struct("rank", "ngram")))[
            "ngram"
        ]
        profiles = (
            ranked_df.groupBy("lang")
            .agg(ngrams_by_rank)
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(profiles) > max_languages:
            raise ValueError(
                f"The column {lang_col} holds more than {max_languages} languages."
            )
        return cls(dict(profiles), size)


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    doc_profile_size: int = 300,
    *,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` using the ``doc_profile_size`` most frequent n-grams of each full text.

    An n-gram's out-of-place distance is the difference between its document and language ranks, or the
    profile size if the language lacks it. The score is ``1 - distance / max_distance``. Ties are broken
    by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    there are no profiles.
    """
    languages = sorted(profiles.ngrams)
    penalty = max(profiles.size, doc_profile_size)
    profiles_bc = docs.sparkSession.sparkContext.broadcast(
        [np.array(profiles.ngrams[lang]) for lang in languages]
    )

    def predict(texts: pa.Array) -> Columns:
        nearest, score = _find_nearest_profile(
            texts, profiles_bc.value, doc_profile_size, penalty
        )
        return pa.array([*languages, UNDETERMINED]).take(nearest), score

    return build_text_carrier(
        docs, text_col, keep, "lang_pred string, score double"
    ).map(predict, _CHUNK_BYTES)


def _find_nearest_profile(
    texts: pa.Array, profiles: list[np.ndarray], doc_profile_size: int, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    if not profiles:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    row_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    bounds = row_ids.searchsorted(np.arange(len(texts) + 1))
    sizes = np.minimum(np.diff(bounds), doc_profile_size)
    top_ngrams = ngrams[
        argsort_rows(row_ids, counts.max(initial=0) - counts)[
            concat_ranges(bounds[:-1], sizes)
        ]
    ]

    vocab = np.unique(np.concatenate(profiles))
    vocab_ids = np.full(len(top_ngrams), len(vocab))
    found, positions = find_in_sorted(vocab, top_ngrams)
    vocab_ids[found] = positions
    doc_ranks = concat_ranges(0, sizes)
    offsets = lengths_to_offsets(sizes)
    distances = []
    for profile in profiles:
        lang_ranks = np.full(len(vocab) + 1, 2 * penalty)
        lang_ranks[vocab.searchsorted(profile)] = np.arange(len(profile))
        distances.append(
            segment_sums(
                np.minimum(np.abs(lang_ranks[vocab_ids] - doc_ranks), penalty), offsets
            )
        )
    score = 1 - np.min(distances, axis=0) / (penalty * np.maximum(sizes, 1))
    return np.where(sizes > 0, np.argmin(distances, axis=0), len(profiles)), score * (
        sizes > 0
    )
