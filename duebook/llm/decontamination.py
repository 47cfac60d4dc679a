"""Benchmark contamination detection in training documents, using one FM-index per shard.

Documents are not shuffled. Each task builds a word-level index for one shard at a time, searches it for
all benchmark n-grams, locates the matches and merges them into spans to remove.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    argsort_rows,
)
from duebook.llm.fm_index import END, FMIndex
from duebook.llm.rows import (
    CHUNK_BYTES,
    Batches,
    Carrier,
    Columns,
    build_text_carrier,
    rebatch_by_size,
    named,
    valid_utf8_text,
)
from duebook.llm.text import (
    NON_ALPHANUMERIC,
    SPANS_TYPE,
    Spans,
    Texts,
    Words,
    list_column,
    build_word_translation,
)
from duebook.sources.scratch import materialize

_WORD_TRANSLATION = build_word_translation(NON_ALPHANUMERIC, fold_case=True)
_MATCHES_SCHEMA = f"hit_spans {SPANS_TYPE}, item_ids array<string>"
_RESULT_SCHEMA = f"{_MATCHES_SCHEMA}, n_words long, n_hit long, cleaned_text string"

# Replaces each run of words that are not in the benchmark vocabulary, and separates documents.
_GAP_SYMBOL = END + 1
_FIRST_WORD_SYMBOL = _GAP_SYMBOL + 1


class _Phrases(NamedTuple):
    """Distinct benchmark n-grams, encoded as rows of word ids, with the ids of the items containing each."""

    vocabulary: pa.Array
    symbols: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Texts.of(items["text"].combine_chunks()).words(_WORD_TRANSLATION)
        encoded = words.column().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
        ngram_counts = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        item_indices = parent_indices(ngram_counts)
        ends = concat_ranges(words.offsets[1:] - ngram_counts + 1, ngram_counts)
        columns = [
            np.where(
                ends - lag >= words.offsets[item_indices],
                word_ids.take(ends - lag, mode="clip"),
                END,
            )
            for lag in range(window, 0, -1)
        ]
        order = argsort_rows(*columns)
        starts, frequencies = find_runs(*(column[order] for column in columns))
        item_ids = items["item_id"].combine_chunks().take(item_indices[order])
        return cls(
            encoded.dictionary,
            np.column_stack(columns)[order[starts]],
            lengths_to_offsets(frequencies),
            item_ids,
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Index a shard and return the phrase index and starting word position of every match."""
        word_ids = (
            pc.index_in(words.column(), self.vocabulary)
            .fill_null(_GAP_SYMBOL - _FIRST_WORD_SYMBOL)
            .to_numpy()
        )
        symbols = np.insert(
            word_ids + _FIRST_WORD_SYMBOL, words.offsets[:-1], _GAP_SYMBOL
        )
        word_positions = np.insert(np.arange(len(word_ids)), words.offsets[:-1], 0)
        indexed_positions = np.flatnonzero(
            (symbols != _GAP_SYMBOL) | (np.roll(symbols, 1) != _GAP_SYMBOL)
        )
        index = FMIndex(
            symbols[indexed_positions], len(self.vocabulary) + _FIRST_WORD_SYMBOL
        )
        phrase_indices, positions = index.occurrences(self.symbols)
        return phrase_indices, word_positions[indexed_positions[positions]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    block_bytes: int = 4 << 20,
    shard_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Flag every word covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window`` is treated as a single n-gram. Text that is null or has no words produces no n-grams.

    Adds ``hit_spans`` (merged spans, as zero-based word offsets), ``item_ids`` (sorted, distinct string
    ids of the matched items; items with a null id match but are not listed), ``n_words``, ``n_hit`` and
    ``cleaned_text`` (the text with the spans removed, or null if nothing matched).

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block takes one pass over the
    documents, and increasing ``shard_bytes`` makes a multi-block benchmark cheaper to search.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    carrier = build_text_carrier(docs, text_col, keep, _RESULT_SCHEMA)
    passthrough_cols = carrier.rows.columns[:-1]
    empty_match_cols = [
        F.array().cast(carrier.schema[name].dataType).alias(name)
        for name in ("hit_spans", "item_ids")
    ]
    df = carrier.rows.select(*passthrough_cols, *empty_match_cols, "value")
    items = benchmark.select(
        named(item_id_col).cast("string").alias("item_id"),
        valid_utf8_text(item_text_col).cast("binary").alias("text"),
    )
    *earlier_blocks, last_block = _split_benchmark(items, block_bytes)
    for block in earlier_blocks:
        df = materialize(
            _search_block(df, _Phrases.of(block.toArrow(), window), shard_bytes, None)
        )
    return _search_block(
        df, _Phrases.of(last_block.toArrow(), window), shard_bytes, carrier
    ).toDF(*carrier.names)


def _split_benchmark(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    return (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
        for block in range(num_blocks)
    )


def _search_block(
    df: DataFrame, phrases: _Phrases, shard_bytes: int, output_carrier: Carrier | None
) -> DataFrame:
    """Add one block's matches to those in ``df``. If ``output_carrier`` is set, return the result in its schema."""
    broadcast_phrases = df.sparkSession.sparkContext.broadcast(tuple(phrases))
    assemble = output_carrier.assembler() if output_carrier else None

    def search_partition(batches: Batches) -> Batches:
        for shard in rebatch_by_size(batches, shard_bytes):
            texts = Texts.of(shard["value"])
            words = texts.words(_WORD_TRANSLATION)
            spans, item_ids = _accumulate_matches(
                shard, words, _Phrases(*broadcast_phrases.value)
            )
            inputs = shard.drop_columns(["hit_spans", "item_ids"])
            if assemble:
                yield assemble(
                    inputs,
                    [
                        spans.column(),
                        item_ids,
                        *_remove_contaminated_spans(texts, words, spans),
                    ],
                )
            else:
                columns = [
                    *inputs.columns[:-1],
                    spans.column(),
                    item_ids,
                    shard["value"],
                ]
                yield pa.record_batch(columns, shard.schema.names)

    return df.mapInArrow(
        search_partition, output_carrier.schema if output_carrier else df.schema
    )


def _accumulate_matches(
    shard: pa.RecordBatch, words: Words, phrases: _Phrases
) -> tuple[Spans, pa.Array]:
    """Merge the matches for ``phrases`` with each document's existing spans and item ids."""
    phrase_indices, starts = phrases.occurrences(words)
    ends = starts + np.count_nonzero(phrases.symbols[phrase_indices] != END, axis=1)
    existing_spans = shard["hit_spans"].flatten()
    doc_offsets = words.offsets[pc.list_parent_indices(shard["hit_spans"]).to_numpy()]
    existing_starts, existing_ends = (
        existing_spans.field(name).to_numpy() + doc_offsets for name in ("start", "end")
    )
    spans = Spans.merged(
        np.append(starts, existing_starts),
        np.append(ends, existing_ends),
        words.offsets,
    )

    doc_indices, phrase_indices = np.unique(
        [words.offsets.searchsorted(starts, "right") - 1, phrase_indices], axis=1
    )
    frequencies = np.diff(phrases.item_offsets)[phrase_indices]
    new_ids = phrases.item_ids.take(
        concat_ranges(phrases.item_offsets[phrase_indices], frequencies)
    )
    matches = pa.table(
        {
            "text": np.append(
                np.repeat(doc_indices, frequencies),
                pc.list_parent_indices(shard["item_ids"]),
            ),
            "item": pa.concat_arrays([new_ids, shard["item_ids"].flatten()]),
        }
    )
    distinct_matches = (
        matches.drop_null().group_by(["text", "item"], use_threads=False).aggregate([])
    )
    distinct_matches = distinct_matches.sort_by(
        [("text", "ascending"), ("item", "ascending")]
    )
    offsets = (
        distinct_matches["text"].to_numpy().searchsorted(np.arange(shard.num_rows + 1))
    )
    return spans, list_column(distinct_matches["item"].combine_chunks(), offsets)


def _remove_contaminated_spans(texts: Texts, words: Words, spans: Spans) -> Columns:
    n_hit = spans.totals()
    cleaned = texts.without(words.starts[spans.starts], words.ends[spans.ends - 1])
    return words.counts, n_hit, pc.if_else(n_hit > 0, cleaned, None)
