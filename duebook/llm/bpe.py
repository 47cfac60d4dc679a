"""Byte-pair encoding (BPE) and decoding of whole texts, matching the output of the ``tokenizers`` library.

Each task processes its partition in size-bounded slices. It pre-tokenizes a slice, applies merges to the
distinct pre-tokens using a pair occurrence index (see ``bpe_merges``), and copies the resulting tokens to
every occurrence. No shuffle is required.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.arrays import lengths_to_offsets, segment_sums
from duebook.llm.bpe_merges import apply_merges
from duebook.llm.bpe_vocabulary import PreTokenizer, Vocabulary
from duebook.llm.rows import Carrier, Columns, build_text_carrier, named
from duebook.llm.text import (
    WHITE_SPACE,
    Texts,
    column_bytes,
    list_column,
    build_word_translation,
)

# Larger slices deduplicate more pre-tokens and apply each merge to more positions, but use more memory.
SLICE_BYTES = 4 << 20

_WORD_TRANSLATION = build_word_translation(WHITE_SPACE, fold_case=False)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_decoded: bool = False,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, and add ``decoded_text`` if ``with_decoded`` is set.

    Special tokens are not inserted, but any that appear literally in a text are mapped to their ids. No
    truncation or padding is applied. A null or empty text produces no tokens.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        vocabulary = get_vocabulary()
        token_ids = _encode(texts, vocabulary)
        return (
            [token_ids, _decode(token_ids, vocabulary)] if with_decoded else [token_ids]
        )

    result_schema = "token_ids array<int>" + (
        ", decoded_text string" if with_decoded else ""
    )
    return build_text_carrier(docs, text_col, keep, result_schema).map(
        encode_batch, SLICE_BYTES
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into a ``decoded_text`` column.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are skipped,
    a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(df.sparkSession, vocabulary)
    carrier = Carrier.of(
        df, F.coalesce(named(ids_col), F.array()), keep, "decoded_text string"
    )
    return carrier.map(
        lambda token_ids: [
            _decode(_filter_known_ids(token_ids, get_vocabulary()), get_vocabulary())
        ]
    )


def _broadcast_vocabulary(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Vocabulary]:
    """Broadcast a vocabulary (about the size of its file) along with its class, and return a loader."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(vocabulary))
    return lambda: cloudpickle.loads(pickled.value)


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather the lists at ``indices`` and concatenate them within each segment defined by ``offsets``."""
    gathered = lists.take(indices)
    return list_column(gathered.values, gathered.offsets.to_numpy()[offsets])


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pretokenizer = PreTokenizer(vocabulary)
    if not vocabulary.drops_white_space:
        return _merge(*_pretokenize(texts.cast(pa.string()), pretokenizer), vocabulary)
    # Pre-tokens never span whitespace, so each distinct word only needs to be pre-tokenized once.
    words = Texts.of(texts).words(_WORD_TRANSLATION)
    encoded = words.column().dictionary_encode()
    word_offsets = words.offsets
    del words
    order, pretokens, added_ids, counts = _pretokenize_words(
        encoded.dictionary.cast(pa.string()), pretokenizer, vocabulary
    )
    tokens = _merge(pretokens, added_ids, counts, vocabulary)
    return _gather_and_concat(
        tokens.take(np.argsort(order)), encoded.indices, word_offsets
    )


def _pretokenize(
    texts: pa.Array, pretokenizer: PreTokenizer
) -> tuple[pa.Array, list[int], np.ndarray]:
    """Return the flattened pre-tokens (null for added tokens), added token ids and pre-token count per text."""
    chunks = [pa.array([], pa.binary())]
    added_ids = []
    for text in texts.to_pylist():
        pretokens = pretokenizer.cut(text)
        added_ids += [pretoken for pretoken in pretokens if isinstance(pretoken, int)]
        chunks.append(
            pa.array(
                [
                    None if isinstance(pretoken, int) else pretoken
                    for pretoken in pretokens
                ],
                pa.binary(),
            )
        )
    return (
        pa.concat_arrays(chunks),
        added_ids,
        np.array([len(chunk) for chunk in chunks[1:]], np.int64),
    )


def _pretokenize_words(
    words: pa.Array, pretokenizer: PreTokenizer, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.Array, list[int], np.ndarray]:
    """Return the word processing order, followed by the same outputs as ``_pretokenize``.

    Latin-1 words without added tokens take a fast path and are processed first, in a single batch.
    """
    needs_fallback = pc.match_substring_regex(words, r"[^\x00-\xFF]").to_numpy(
        zero_copy_only=False
    )
    for token in vocabulary.added_tokens:
        needs_fallback |= pc.match_substring(words, token).to_numpy(
            zero_copy_only=False
        )
    lines, _ = column_bytes(
        pc.binary_join_element_wise(words.filter(~needs_fallback), "", "\n")
    )
    latin_pretokens = pa.array(
        pretokenizer.cut_latin_words(lines.tobytes().decode()), pa.binary()
    )
    is_newline = pc.equal(latin_pretokens, b"\n").to_numpy(zero_copy_only=False)
    pretokens, added_ids, counts = _pretokenize(
        words.filter(needs_fallback), pretokenizer
    )
    return (
        np.argsort(needs_fallback, kind="stable"),
        pa.concat_arrays([latin_pretokens.filter(~is_newline), pretokens]),
        added_ids,
        np.concatenate([np.diff(np.flatnonzero(is_newline), prepend=-1) - 1, counts]),
    )


def _merge(
    pretokens: pa.Array,
    added_ids: list[int],
    counts: np.ndarray,
    vocabulary: Vocabulary,
) -> pa.Array:
    """Apply BPE merges and return the token ids for each group of ``counts`` consecutive pre-tokens."""
    encoded = pretokens.dictionary_encode()
    data, offsets = column_bytes(encoded.dictionary)
    symbols = vocabulary.inner_symbols[data]
    symbols[offsets[1:] - 1] = vocabulary.final_symbols[data[offsets[1:] - 1]]
    merged = list_column(*apply_merges(vocabulary.merges, symbols, offsets))
    added = list_column(np.array(added_ids, np.int32), np.arange(len(added_ids) + 1))
    indices = encoded.indices.fill_null(-1).to_numpy().copy()
    indices[indices < 0] = len(merged) + np.arange(len(added))
    return _gather_and_concat(
        pa.concat_arrays([merged, added]), indices, lengths_to_offsets(counts)
    )


def _filter_known_ids(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = token_ids.flatten().cast(pa.int64())
    known_ids = pc.indices_nonzero(vocabulary.spellings.is_valid())
    is_known = pc.is_in(ids, known_ids.cast(pa.int64())).to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
    return list_column(
        ids.filter(is_known), lengths_to_offsets(segment_sums(is_known, offsets))
    )


def _decode(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    token_bytes = pa.ListArray.from_arrays(
        token_ids.offsets, vocabulary.spellings.take(token_ids.values)
    )
    joined = pc.binary_join(token_bytes, vocabulary.separator)
    if vocabulary.separator:
        return joined
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
