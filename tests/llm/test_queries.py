"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

import random
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm import queries, specs
from duebook.session import run_concurrently
from duebook.sources.scratch import materialize
from tests.llm.corpora import brute_force_repeats, random_words, write_corpus
from tests.support.compare import assert_same_rows, rows

SQL_SPECS_BY_JOB = {
    queries.repeated_words: specs.REPEATED_WORDS_SQL,
    queries.benchmark_overlap: specs.BENCHMARK_OVERLAP_SQL,
    queries.exact_copies: specs.EXACT_DUPLICATES_SQL,
    queries.near_copies: specs.NEAR_DUPLICATES_SQL,
}
PAGE_JOBS = [queries.url_verdicts, queries.page_texts]
JOBS = [
    *SQL_SPECS_BY_JOB,
    *PAGE_JOBS,
    queries.token_round_trip,
    queries.document_languages,
    queries.toxicity_severity,
    queries.repeated_bytes,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "value _0 _1 _position id row_key digest words Score lang_pred held_out n_hit item_ids token_ids "
    "n_words host rule basket key grade toxic text column_0 a.b"
).split()


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(0)
    base_text, other_text, duplicated_text, benchmark_text = (
        " ".join(random_words(rng, length)) for length in (90, 90, 90, 20)
    )
    documents = [
        (1, base_text, "aa"),
        (1, base_text, "aa"),
        (1, other_text, None),
        (None, " ".join(random_words(rng, 60, "uvwxyz")), "bb"),
        (None, None, None),
        (2, "", "aa"),
        (3, "12 + 34", "bb"),
        (4, "ψ" * 30, None),
        (5, duplicated_text, "aa"),
        (6, duplicated_text.replace("a", "A"), "aa"),
        (7, f"{duplicated_text} fade", "aa"),
        (8, f"{' '.join(random_words(rng, 40))} {benchmark_text}", "aa"),
        (9, " ".join(random_words(rng, 30_000)) + " " + "h" * 5000, "aa"),
    ]
    page = (1, "http://a.example.org/en/8", "<p>One</p>")
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        CONFLICTING_COLUMNS,
        documents=documents,
        benchmark=[
            (1, benchmark_text),
            (1, benchmark_text),
            (None, "a b c d"),
            (2, None),
            (3, ""),
        ],
        labels=[
            (1, 1, 0),
            (1, 0, 1),
            (8, None, 1),
            (5, 1, None),
            (None, 1, 1),
            (9, 1, 0),
            (2, 1, 0),
        ],
        pages=[
            page,
            page,
            (None, None, None),
            (2, "", ""),
            (3, f"http://a.example.org/{'9x' * 9000}", "<p>a" * 9000),
        ],
    )


@pytest.fixture(scope="module")
def odd_results(spark, odd_corpus):
    return dict(
        zip(
            JOBS,
            run_concurrently(
                spark, lambda job: materialize(job(spark, odd_corpus)), JOBS
            ),
        )
    )


def assert_matches_sql(result_df, corpus_dir, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("job", SQL_SPECS_BY_JOB)
def test_jobs_match_reference_sql(spark, data_dir, odd_corpus, odd_results, job):
    sample_dir = str(data_dir / "sf0.01")
    assert_matches_sql(job(spark, sample_dir), sample_dir, SQL_SPECS_BY_JOB[job])
    assert_matches_sql(odd_results[job], odd_corpus, SQL_SPECS_BY_JOB[job])


@pytest.mark.parametrize("job", JOBS)
def test_jobs_return_one_result_per_edge_case_row(odd_corpus, odd_results, job):
    table_name, id_col = (
        ("pages", "page_id") if job in PAGE_JOBS else ("documents", "doc_id")
    )
    ids = pq.read_table(f"{odd_corpus}/{table_name}.parquet")[id_col].to_pylist()
    assert_same_rows(odd_results[job].select(id_col), [(row_id,) for row_id in ids])


def test_repeated_bytes_counts_and_checksum_match_brute_force(odd_corpus, odd_results):
    docs = pq.read_table(f"{odd_corpus}/documents.parquet").to_pydict()
    texts = [(text or "").encode() for text in docs["text"]]
    assert_same_rows(
        odd_results[queries.repeated_bytes],
        [
            (
                doc_id,
                len(text),
                len(text) - len(retained),
                len(spans),
                sha256(bytes(retained)).hexdigest(),
            )
            for doc_id, text, (spans, retained) in zip(
                docs["doc_id"], texts, brute_force_repeats(texts, 400)
            )
        ],
    )


@pytest.mark.parametrize("row", [None, (None, None)])
def test_jobs_preserve_schema_for_empty_or_all_null_input(
    spark, tmp_path, odd_results, row
):
    tables = dict.fromkeys(
        ["documents", "pages", "benchmark", "labels"], [row] if row else []
    )
    corpus_dir = write_corpus(tmp_path, **tables)
    jobs = [*JOBS, corpus_pipeline.run]
    *results, tokens_df = run_concurrently(
        spark, lambda job: materialize(job(spark, corpus_dir)), jobs
    )
    for job, result_df in zip(JOBS, results):
        assert (result_df.count(), result_df.dtypes) == (
            len(tables["pages"]),
            odd_results[job].dtypes,
        )
    assert tokens_df.count() == 0


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, odd_corpus):
    docs_df = queries.read_table(spark, odd_corpus, "documents")
    expected_ids_by_stage = {
        "language_id": [None, 1, 1, 1, 5, 6, 7, 8, 9],
        "exact_dedup": [None, 1, 1, 6, 7, 8, 9],
        "jaccard_join": [None, 1, 1, 6, 8, 9],
        "decontamination": [None, 1, 1, 6, 9],
        "bpe": [None, 1, 1, 6, 9],
    }
    input_rows = set(rows(docs_df))
    for name, stage in corpus_pipeline.STAGES:
        assert set(rows(docs_df)) <= input_rows
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert_same_rows(
            docs_df.select("doc_id"),
            [(doc_id,) for doc_id in expected_ids_by_stage[name]],
        )
    assert all(
        count == len(ids) > 0 for ids, count in rows(docs_df, "token_ids", "n_tokens")
    )


def test_pipeline_leaves_only_final_output_in_scratch_dir(
    own_spark, tmp_path, odd_corpus
):
    own_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64")
    tokens_df = corpus_pipeline.run(own_spark, odd_corpus)
    assert len(list(tmp_path.rglob("step-*"))) == 1
    assert_same_rows(tokens_df.select("doc_id"), [(None,), (1,), (1,), (6,), (9,)])
