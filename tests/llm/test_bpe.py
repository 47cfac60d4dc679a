"""Tests for byte-pair encoding and decoding against the ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from duebook.llm.bpe import decode, encode
from duebook.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpora import collect_sorted_by_id, documents, random_words


def load_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    code_points = [
        cp
        for cp in [*range(0x3100), *range(0x3100, 0x20000, 37)]
        if not 0xD800 <= cp < 0xE000
    ]
    return [
        None,
        "",
        " \n\t\u00a0\u2003",
        "It's WE'LL they'D ''s don't 1234 ½ e\u0301 \u0301 ΟΔΥΣΣΕΥΣ İstanbul ǅ 日本語 👩‍🔬",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>\u0338",
        " ".join(letter * count for letter in "a!o." for count in range(1, 20)),
        "ab" * 20_000,
        " ".join(f"{chr(cp)} a{chr(cp)}B ?{chr(cp)}1" for cp in range(256)),
        *(
            "".join(map(chr, rng.choices(code_points + [32] * 2000, k=400)))
            for _ in range(40)
        ),
        *(" ".join(random_words(rng, 300, "etaoinshrTé,.")) for _ in range(40)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, monkeypatch, name):
    monkeypatch.setattr("duebook.llm.bpe.SLICE_BYTES", 8000)
    definition = load_tokenizer_definition(name)
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_str(definition)
    vocabulary = Vocabulary.parse(definition)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = encode(documents(spark, texts), vocabulary, with_decoded=True)
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    assert collect_sorted_by_id(encoded_df, "token_ids", "decoded_text") == expected


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary.parse(load_tokenizer_definition("byte_bpe_50k.json"))
    texts = generate_edge_case_texts()
    decoded_df = decode(
        encode(documents(spark, texts), vocabulary, keep=["doc_id"]), vocabulary
    )
    assert collect_sorted_by_id(decoded_df, "decoded_text") == [
        (text or "",) for text in texts
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    vocabulary = Vocabulary.parse(load_tokenizer_definition("word_bpe_49k.json"))
    rows = [(0, None), (1, []), (2, [0, None, -1, 10**6, 2])]
    decoded_df = decode(
        spark.createDataFrame(rows, "id long, token_ids array<int>"), vocabulary
    )
    assert collect_sorted_by_id(decoded_df, "decoded_text") == [("",), ("",), ("! #",)]


def test_parse_rejects_unsupported_tokenizer_config():
    config = json.loads(load_tokenizer_definition("word_bpe_49k.json"))
    for override in ({"dropout": 0.1}, {"merges": config["model"]["merges"][::-1]}):
        with pytest.raises(ValueError):
            Vocabulary.parse(json.dumps(config | {"model": config["model"] | override}))
