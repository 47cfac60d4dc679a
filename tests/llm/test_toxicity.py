"""Tests for ordinal regression on simulated data and severity scoring on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm.ordinal import SparseRows, fit_ordinal
from duebook.llm.queries import read_table
from duebook.llm.toxicity import score_severity, train_severity_model
from tests.llm.corpora import collect_sorted_by_id, documents, random_words


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.7, 3.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((20_000, len(weights))) < 0.25
    labels = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.nonzero(features)[1],
        np.ones(features.sum(), np.float32),
        features.sum(axis=1),
    )
    model = fit_ordinal(rows, labels, l1=0.0, l2=0.01)
    assert model.weights == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)


def test_severity_increases_with_keyword_grade(spark):
    # Placeholder toxic keywords: "grumpy" indicates grade 1 and "Snärl" grade 3.
    rng = random.Random(0)
    keywords = {0: "", 1: "grumpy", 3: "Snärl"}
    labels = [(doc_id, rng.choice([0, 0, 0, 1, 3])) for doc_id in range(300)]
    docs_df = documents(
        spark,
        [" ".join([keywords[grade], *random_words(rng, 30)]) for _, grade in labels],
    )
    labels_df = spark.createDataFrame(
        [*labels, (None, 3), (0, None), *labels[:9]], "doc_id long, grade int"
    )
    model = train_severity_model(docs_df, labels_df, max_examples=250)

    filler = " ".join(random_words(rng, 30, "klmn"))
    texts = [
        None,
        "",
        filler,
        f"{filler} GRUMPY!",
        f"“SNÄRL” {filler}",
        f"{filler} snärl\n" * 2000,
    ]
    scores = collect_sorted_by_id(
        score_severity(documents(spark, texts), model), "grade", "toxic", "severity"
    )
    assert scores == [
        (grade, grade > 0, pytest.approx(grade, abs=0.35))
        for grade in (0, 0, 0, 1, 3, 3)
    ]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("label"))
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_severity_model(
        docs_df, labels_df.filter(~is_held_out), grade_col="label"
    )
    scored_df = score_severity(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), model, keep=["label"]
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
