"""Word-level substring deduplication using fixed-block anchors.

1. Split each document into non-overlapping blocks of half a window and index them. Every occurrence
   of a repeat at least one window long contains a complete block.
2. Probe the index with the word n-gram starting at each position.
3. Extend each hit in both directions, word by word, against the other hits of the same block (see
   ``repeats``), and merge the extensions into maximal repeats.

The first two steps shuffle only hashes, and the third shuffles only the text around hits.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import LOW_32_MASK, spans_to_mask, concat_ranges, rolling_hashes
from duebook.llm.hash_index import ENTRIES_PER_PARTITION, REQUEST_SCHEMA, HashIndex
from duebook.llm.repeats import (
    BUCKET_BYTES,
    CONTEXT_SCHEMA,
    extract_contexts,
    collapse_periodic_anchors,
    select_anchors,
    unpack_repeated_spans,
    find_repeated_spans,
)
from duebook.llm.rows import Columns, build_text_carrier
from duebook.llm.shards import Shard, ShardedCorpus
from duebook.llm.text import (
    SPANS_TYPE,
    WHITE_SPACE,
    Spans,
    Texts,
    Words,
    build_word_translation,
)

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)
_WORD_TRANSLATION = build_word_translation(WHITE_SPACE, fold_case=False)

# A word and its separator take at least this many bytes.
_MIN_WORD_BYTES = 2

# When every block is a hit, a new anchor is selected every quarter window, so contexts overlap fivefold.
_CONTEXT_OVERLAP = 5


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    *,
    keep_spacing: bool = True,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences may be in the
    same document and may overlap. All occurrences are removed, so duplicate rows lose all their words
    unless they are shorter than a window. Null or empty text has no words.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal, 0-based word offsets) and ``kept_text``.
    With ``keep_spacing``, ``kept_text`` preserves the whitespace around removed spans; otherwise it is
    the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    block_size = (window + 1) // 2
    corpus = ShardedCorpus(build_text_carrier(docs, text_col, keep, _RESULT_SCHEMA))
    index = HashIndex(
        corpus.parts(ENTRIES_PER_PARTITION * block_size * _MIN_WORD_BYTES)
    )
    hits = index.answer(
        corpus.visit(
            lambda shard: _index_and_probe(shard, index, window, block_size),
            REQUEST_SCHEMA,
        )
    )
    contexts = corpus.visit(
        lambda shard: _extract_hit_contexts(shard, index, window, block_size),
        CONTEXT_SCHEMA,
        hits,
    )
    repeats = find_repeated_spans(
        contexts, window, corpus.parts(BUCKET_BYTES / _CONTEXT_OVERLAP), _encode_words
    )
    return corpus.results(
        lambda shard: _remove_repeated_spans(shard, keep_spacing), repeats
    )


def _hash_word_blocks(
    words: Words, window: int, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, hash and in-text position of each ``block_size``-gram in texts at least a window long."""
    counts = np.where(words.counts >= window, words.counts - block_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return (
        starts,
        rolling_hashes(words.hashes(), starts, block_size),
        concat_ranges(0, counts),
    )


def _index_and_probe(
    shard: Shard, index: HashIndex, window: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    _, hashes, positions = _hash_word_blocks(
        shard.texts().words(_WORD_TRANSLATION), window, block_size
    )
    # Indexed blocks are matched against each other on insertion, so they need no separate probe.
    is_indexed = positions % block_size == 0
    yield index.requests(shard, hashes[is_indexed], is_probe=False)
    yield index.requests(shard, hashes[~is_indexed], is_probe=True)


def _extract_hit_contexts(
    shard: Shard, index: HashIndex, window: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the context of one hit per window, if any. Identical windows share hits and select the same one."""
    words = shard.texts().words(_WORD_TRANSLATION)
    starts, hashes, _ = _hash_word_blocks(words, window, block_size)
    is_hit = index.hits(shard, hashes)[0] > 0
    ranks = np.full(len(words.starts), LOW_32_MASK, np.uint64)
    ranks[starts[is_hit]] = hashes[is_hit] >> 33
    anchors = np.array(
        select_anchors(
            ranks, words.offsets[:-1], words.counts, window, window - block_size + 1
        )
    )
    data = words.spaced()
    hits = words.spaced_offsets()[anchors[:, ranks[anchors[0]] != LOW_32_MASK]]
    yield extract_contexts(shard, data, collapse_periodic_anchors(data, *hits))


def _encode_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Texts(data, np.array([0, len(data)])).words(_WORD_TRANSLATION)
    return words.column().dictionary_encode().indices.to_numpy(), np.append(
        words.starts, len(data)
    )


def _remove_repeated_spans(shard: Shard, keep_spacing: bool) -> Columns:
    texts = shard.texts()
    words = texts.words(_WORD_TRANSLATION)
    word_offsets = words.spaced_offsets()
    spans = Spans.merged(
        *map(word_offsets.searchsorted, unpack_repeated_spans(shard)), words.offsets
    )
    if keep_spacing:
        deduplicated = texts.without(
            words.starts[spans.starts], words.ends[spans.ends - 1]
        )
    else:
        deduplicated = words.joined(
            ~spans_to_mask(spans.starts, spans.ends, len(words.starts))
        )
    return words.counts, spans.totals(), spans.column(), deduplicated
