"""Five-stage pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage consumes the full output of the previous one. All stages except the last preserve the
document schema, and every stage supports empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe import encode
from duebook.llm.decontamination import find_contamination
from duebook.llm.exact_dedup import drop_exact_duplicates
from duebook.llm.jaccard_join import drop_near_duplicates
from duebook.llm.language_id import UNDETERMINED, LanguageProfiles, identify_language
from duebook.llm.queries import load_vocabulary, read_table
from duebook.sources.scratch import materialize_result

# Texts scoring below this threshold have almost no n-gram overlap with any corpus language.
MIN_LANGUAGE_SCORE = 0.2


def _filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output, temporarily renaming input columns to avoid name collisions."""
    aliases = [
        name if name == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A document is classified by its text, not its own label. If no documents are labelled, all those
    containing a letter are kept.
    """
    profiles = LanguageProfiles.learn(docs)
    if not profiles.ngrams:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _filter(docs, lambda df: identify_language(df, profiles), is_known)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep a single row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, 5, 0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter(
        docs, lambda df: find_contamination(df, benchmark, 10), F.col("n_hit") == 0
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token ids, token count and the SHA-256 hash of its decoded text."""
    return encode(docs, load_vocabulary(), with_decoded=True, keep=["doc_id"]).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each stage's output as Parquet.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
