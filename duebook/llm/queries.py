"""Jobs that run each operator on a directory of corpus tables, using production settings.

The directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic), each as ``<name>.parquet``. These are audit jobs:
where an operator returns texts or tokens, they report counts and SHA-256 digests instead.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe import encode
from duebook.llm.bpe_vocabulary import Vocabulary
from duebook.llm.decontamination import find_contamination
from duebook.llm.exact_dedup import mark_duplicates
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.jaccard_join import JaccardJoin
from duebook.llm.language_id import LanguageProfiles, identify_language
from duebook.llm.substring_dedup import remove_repeated_words
from duebook.llm.suffix_dedup import remove_repeated_bytes
from duebook.llm.toxicity import score_severity, train_severity_model
from duebook.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from duebook.operators.joins import lookup_join
from duebook.sources.files import join_path

TOKENIZER_FILE = "word_bpe_49k.json"

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary from a local ``path``, by default the standard file in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.parse(file.read_text(encoding="utf-8"))


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("long")


def repeated_words(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and report word counts and a digest per document."""
    docs = read_table(spark, corpus_dir, "documents")
    deduped_df = remove_repeated_words(docs, 35, keep_spacing=False, keep=["doc_id"])
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    encoded_df = encode(
        docs, load_vocabulary(tokenizer_path), with_decoded=True, keep=["doc_id"]
    )
    return encoded_df.select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus.

    The remaining quarter, selected by a checksum of the id, is marked ``held_out``. Null ids are not held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    profiles = LanguageProfiles.learn(docs.filter("NOT held_out"))
    return identify_language(docs, profiles, keep=["doc_id", "held_out"])


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching items."""
    docs, benchmark_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df, 10, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from the labels.

    Labels are keyed by document, so the last number in a page's URL path is used as the ``doc_id`` join key.
    A URL is labelled unwanted if its document is toxic or low quality.
    """
    pages = read_table(spark, corpus_dir, "pages")
    labels_by_doc = read_table(spark, corpus_dir, "labels").groupBy("doc_id")
    flags_df = labels_by_doc.agg(
        F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    )
    doc_id = F.regexp_extract(
        "url", r"://[^?#]*/(\d+)[^\d/?#]*/?(?:[?#]|$)", 1
    ).try_cast("long")
    labelled_df = lookup_join(
        pages.select("url", doc_id.alias("doc_id")), flags_df, ["doc_id"]
    )
    return classify_urls(
        pages, mine_rules(labelled_df, refine=False), SITE_RULES, keep=["page_id"]
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mark which copy of each text exact deduplication keeps, indexing the newer half of the corpus first."""
    return mark_duplicates(read_table(spark, corpus_dir, "documents"), deliveries=2)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def toxicity_severity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity on three grades derived from the labels.

    0 is non-toxic, 1 is toxic but otherwise of acceptable quality, and 2 is toxic and low quality.
    """
    docs = read_table(spark, corpus_dir, "documents")
    grade = F.col("toxic") * F.when(F.col("quality") == 0, 2).otherwise(1)
    grades_df = read_table(spark, corpus_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return score_severity(docs, train_severity_model(docs, grades_df), keep=["doc_id"])


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and report counts and a digest per document."""
    return remove_repeated_bytes(
        read_table(spark, corpus_dir, "documents"), 400, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return connected components of near-duplicates (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return JaccardJoin(read_table(spark, corpus_dir, "documents"), 4, 0.85).components()
