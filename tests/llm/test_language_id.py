"""Tests for language identification against a naive n-gram reference and on held-out documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duebook.llm.language_id import LanguageProfiles, identify_language
from duebook.llm.queries import document_languages, read_table
from tests.llm.corpora import collect_sorted_by_id, documents, create_df, random_words

ALPHABETS = {
    "aa": "abcdeA",
    "bb": "cdefgÉ",
    "zh": "".join(map(chr, range(0x4E00, 0x5800))),
}


def ranked_ngrams(texts: list[str], size: int) -> list[str]:
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in " ".join(texts)
    ).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def test_predicts_language_with_minimum_out_of_place_distance(spark):
    rng, profile_size = random.Random(0), 120
    labelled_rows = [
        (0, " ".join(random_words(rng, 200, ALPHABETS[lang])), lang)
        for lang in [*ALPHABETS] * 4
    ]
    ignored_rows = [(1, "zzz " * 5000, None), (2, None, "aa"), (3, "123", "digits")]
    profiles = LanguageProfiles.learn(
        create_df(spark, "documents", labelled_rows + ignored_rows), profile_size
    )
    reference_profiles = {
        lang: ranked_ngrams(
            [text for _, text, label in labelled_rows if label == lang], profile_size
        )
        for lang in ALPHABETS
    }

    def predict_language(text: str) -> tuple[str, float]:
        doc_ngrams = ranked_ngrams([text], 50)
        distance, lang = min(
            (
                sum(
                    (
                        abs(profile.index(ngram) - rank)
                        if ngram in profile
                        else profile_size
                    )
                    for rank, ngram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in reference_profiles.items()
        )
        return lang, pytest.approx(1 - distance / (profile_size * len(doc_ngrams)))

    texts = [
        "ψ",
        *(
            " ".join(random_words(rng, length, letters))
            for length in (1, 3, 900)
            for letters in ALPHABETS.values()
        ),
    ]
    predictions_df = identify_language(
        documents(spark, [None, "", "12 + 3 _ ²", *texts]), profiles, 50
    )
    assert collect_sorted_by_id(predictions_df, "lang_pred", "score") == [
        ("und", 0.0)
    ] * 3 + [predict_language(text) for text in texts]


def test_learn_rejects_too_many_languages(spark):
    docs_df = create_df(
        spark, "documents", [(doc_id, "word", str(doc_id)) for doc_id in range(5)]
    )
    with pytest.raises(ValueError, match="more than 4 languages"):
        LanguageProfiles.learn(docs_df, max_languages=4)


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    held_out_df = document_languages(spark, corpus_dir).filter("held_out")
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, count = (
        held_out_df.join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .agg(F.avg(is_correct), F.count("*"))
        .first()
    )
    assert count > 200 and accuracy >= 0.97
