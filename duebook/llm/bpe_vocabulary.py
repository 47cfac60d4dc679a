"""Vocabulary parsing and pre-tokenization for byte-level BPE tokenizers in the ``tokenizers`` JSON format."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from duebook.llm.bpe_merges import MergeTable

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if not chr(code).isprintable() or chr(code) == " "
]
_UNICODE_TO_BYTE = {0x100 + i: code for i, code in enumerate(_NON_PRINTABLE_BYTES)}
_BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(code)
        if code in _NON_PRINTABLE_BYTES
        else code
    )
    for code in range(256)
]

# Preprocessing used by vocabularies with an end-of-word suffix: lowercase the text and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class Vocabulary(NamedTuple):
    """Lookup tables and tokenizer settings that a task needs to encode and decode text."""

    merges: MergeTable
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    added_tokens: dict[str, int]
    preparation: str
    drops_white_space: bool
    spellings: pa.Array
    separator: bytes

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse a tokenizer's JSON, ignoring its truncation, padding and post-processing settings."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_token_configs = config["added_tokens"]
        decoder = config["decoder"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_token_configs
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(
                token["normalized"] and config["normalizer"]
                for token in added_token_configs
            )
            or any(
                char + suffix not in vocab
                for char in _BYTE_TO_UNICODE
                for suffix in ("", word_suffix)
            )
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        added_tokens = {token["content"]: token["id"] for token in added_token_configs}
        token_bytes: list[bytes | None] = [None] * (
            max([*vocab.values(), *added_tokens.values()]) + 1
        )
        for token, token_id in (vocab | added_tokens).items():
            token_bytes[token_id] = (
                _token_to_bytes(token)
                if decoder and token not in added_tokens
                else token.encode()
            )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int64,
        )
        steps = {name: config[name] or {} for name in ("normalizer", "pre_tokenizer")}
        return cls(
            merges=MergeTable.of(merges.reshape(-1, 3), len(token_bytes)),
            inner_symbols=np.array(
                [vocab[char] for char in _BYTE_TO_UNICODE], np.int32
            ),
            final_symbols=np.array(
                [vocab[char + word_suffix] for char in _BYTE_TO_UNICODE], np.int32
            ),
            added_tokens=added_tokens,
            preparation=json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
            drops_white_space=steps["normalizer"].get("normalizers")
            == _WORD_NORMALIZERS
            and steps["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(regex.search(r"\s", token) for token in added_tokens),
            spellings=pa.array(token_bytes, pa.binary()),
            separator=b"" if decoder else b" ",
        )


class PreTokenizer:
    """Splits text into pre-tokens, the units within which merges apply: UTF-8 bytes or an added token id.

    Character classes and case folding depend on the Unicode tables of the ``tokenizers`` library, so its
    normaliser and pre-tokenizer are used, except on Latin-1 words, where all tables agree.
    """

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.preparation)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added_tokens = vocabulary.added_tokens
        longest_first = sorted(self._added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pieces_or_breaks = regex.compile(f"{_WORD_PATTERN}|\n")

    def cut(self, text: str) -> list[bytes | int]:
        """Split arbitrary text into pre-tokens."""
        pretokens: list[bytes | int] = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                pretokens.append(self._added_tokens[part])
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                pretokens.extend(
                    _token_to_bytes(pretoken)
                    for pretoken, _ in self._splitter.pre_tokenize_str(part)
                )
        return pretokens

    def cut_latin_words(self, lines: str) -> list[str]:
        """Pre-tokenize newline-delimited Latin-1 words that contain no added tokens, keeping the newlines."""
        return self._pieces_or_breaks.findall(lines.lower())
