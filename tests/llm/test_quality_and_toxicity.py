"""Held-out accuracy of the two text classifiers, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm.quality import document_quality, quality_score, train_quality
from tidewater.llm.toxicity import document_toxicity, drop_toxic, fit_ordinal, score_toxicity, train_toxicity

ODD = [(None, None, None), (1, "", "x"), (1, "", "x"), (2, "word " * 50_000, None), (3, "\t\n", "y")]
SCHEMA = "doc_id bigint, text string, score string"


def test_quality_of_held_out_documents(spark, sf_mid):
    rows = document_quality(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_toxicity_of_labelled_documents(spark, sf_mid):
    rows = document_toxicity(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/labels.parquet").withColumnRenamed("toxic", "label"), "doc_id"
    ).collect()
    caught = [r.toxic for r in rows if r.label == 1]
    assert np.mean(caught) >= 0.8 and np.mean([r.toxic for r in rows if r.label == 0]) <= 0.02


def test_toxicity_of_unseen_texts(spark):
    """Made-up texts: "grobe" and its endings mark the toxic ones."""
    rng = random.Random(8)
    plain = [f"word{k}" for k in range(300)]

    def text(k: int) -> str:
        own = rng.choices(plain, k=rng.randint(10, 80))
        return " ".join(own + [f"grobe{rng.choice('abcdefgh')}" for _ in range(k % 2 * rng.randint(1, 5))])

    docs = spark.createDataFrame([(k, text(k), "s") for k in range(400)], SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    wrong = [r for r in score_toxicity(docs, model).collect() if r.toxic != (r.doc_id % 2 == 1)]
    assert not wrong
    assert {r.doc_id for r in drop_toxic(docs, model).collect()} == set(range(0, 400, 2))


def test_thresholds_are_ordered_and_weights_shared():
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, (600, 3))
    grades = np.digitize(4 * x[:, 0] + rng.normal(0, 0.1, 600), [1, 2, 3])
    weights, thresholds = fit_ordinal(x, grades, steps=2000)
    assert np.all(np.diff(thresholds) > 0) and weights[0] > 5 * abs(weights[1:]).max()
    predicted = (x @ weights)[:, None] > thresholds
    assert np.mean(predicted.sum(axis=1) == grades) > 0.9


@pytest.mark.parametrize("labels", [[], [(1, 0, None), (2, None, 1)]])
def test_odd_rows_and_labels(spark, labels):
    docs = spark.createDataFrame(ODD, SCHEMA)
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")
    toxicity = train_toxicity(docs, table)
    assert drop_toxic(docs, toxicity).count() == len(ODD) and drop_toxic(docs.limit(0), toxicity).columns == docs.columns
    scores = docs.select(quality_score(train_quality(docs, table), docs.text).alias("s")).collect()
    assert len(scores) == len(ODD) and all(0 <= r.s <= 1 for r in scores)
