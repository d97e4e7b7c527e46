"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Features are the words of a text and their beginnings of 4 to 8 bytes, which
catches inflected forms.  Only those that labelled toxic documents use clearly
more often than clean ones get a weight.  A feature's value is its number of
occurrences divided by the square root of the text's number of words.

The model (McCullagh, "Regression models for ordinal data", 1980) has one weight
per feature and ordered thresholds ``t_1 < t_2 < ...``:
``P(severity >= k) = sigmoid(w . x - t_k)``.  The sum of these probabilities is
the expected severity.

Labels that only say toxic or not give grade 0 to clean documents.  Toxic ones
get grades 1 to 3 by thirds of how densely they use the telling features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import labelled_sample
from tidewater.llm.words import WordSpans, word_spans
from tidewater.session import read_table

GRADES = 3
#: A text is toxic from this chance of a severity of 1 or more.
TOXIC_CHANCE = 0.4
_BEGINNINGS = range(4, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Telling features (sorted hashes), their weights, and the thresholds of the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(severity >= k) for k = 1, 2, ... in columns."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _occurrences(spans: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes and the texts they occur in, one kind of feature at a time."""
    owner = np.repeat(np.arange(len(spans.starts) - 1), np.diff(spans.starts))
    yield spans.hashes(spans.begins, spans.ends), owner
    for n in _BEGINNINGS:
        long = spans.ends - spans.begins > n
        yield spans.hashes(spans.begins[long], spans.begins[long] + n), owner[long]


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column(1)
        for spans in word_spans(batch.column(0)):
            found = [np.rec.fromarrays(x, names="f,t") for x in _occurrences(spans)]
            for t in range(len(spans.starts) - 1):
                own = np.unique(np.concatenate([x.f[np.searchsorted(x.t, t) : np.searchsorted(x.t, t + 1)] for x in found]))
                label = pa.array(np.full(len(own), labels[spans.first + t].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), label], names=["feature", "label"])


def _matrix(column: pa.Array, features: np.ndarray) -> np.ndarray:
    """Values of the given features for each text."""
    out = np.zeros((len(column), len(features)), dtype=np.float32)
    for spans in word_spans(column):
        for hashes, owner in _occurrences(spans):
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            hit = features[at] == hashes
            np.add.at(out, (spans.first + owner[hit], at[hit]), 1)
        n = len(spans.starts) - 1
        out[spans.first : spans.first + n] /= np.sqrt(np.maximum(np.diff(spans.starts), 1))[:, None]
    return out


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 800, rate: float = 0.05, decay: float = 1e-5):
    """Weights and thresholds of the cumulative-link model, by gradient descent with Adam's step sizes.

    Both sides, grade 0 and the others, count for half of the loss.  The first
    threshold is free, and the later ones follow at gaps kept positive by ``exp``.
    """
    width, top = x.shape[1], int(grades.max(initial=1))
    reached = (grades[:, None] >= np.arange(1, top + 1)).astype(np.float64)
    high = grades > 0
    balance = np.where(high, 0.5 / max(high.sum(), 1), 0.5 / max((~high).sum(), 1))[:, None]
    values = np.concatenate([np.zeros(width), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def thresholds() -> np.ndarray:
        return values[width] + np.concatenate([[0.0], np.cumsum(np.exp(values[width + 1 :]))])

    for step in range(1, steps + 1):
        miss = (_sigmoid((x @ values[:width])[:, None] - thresholds()) - reached) * balance
        later = -np.cumsum(miss.sum(axis=0)[::-1])[::-1]
        slope = np.concatenate([x.T @ miss.sum(axis=1) + decay * values[:width], later[:1], np.exp(values[width + 1 :]) * later[1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return values[:width], thresholds()


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, most_features: int = 600) -> ToxicityModel:
    """Fit the model to at most ``2 * per_class`` documents that ``labels(doc_id, toxic)`` marks.

    Without documents of both labels the model finds nothing toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class).select("text", "label").cache()
    sizes = dict(sample.groupBy("label").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(GRADES, 100.0))
    share = [F.sum(F.when(F.col("label") == k, 1).otherwise(0)) / F.lit(sizes[k]) for k in (0, 1)]
    found = sample.mapInArrow(_distinct_features, "feature bigint, label int").groupBy("feature").agg(
        share[0].alias("clean"), share[1].alias("toxic"), F.sum("label").alias("n")
    ).where((F.col("n") >= 3) & (F.col("toxic") > 8 * F.col("clean")))
    telling = found.orderBy(F.col("n").desc(), "feature").limit(most_features).select("feature").toArrow()
    features = np.sort(telling["feature"].to_numpy().view(np.uint64))
    if not len(features):
        features = np.zeros(1, np.uint64)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0), features)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r.tobytes() for r in rows])], names=["label", "x"])

    rows = sample.mapInArrow(vectors, "label int, x binary").toArrow()
    sample.unpersist()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float32).reshape(-1, len(features)).astype(np.float64)
    toxic = rows["label"].to_numpy() == 1
    density = x.sum(axis=1)
    cuts = np.quantile(density[toxic], np.arange(1, GRADES) / GRADES)
    weights, thresholds = fit_ordinal(x, np.where(toxic, 1 + np.searchsorted(cuts, density, side="right"), 0))
    return ToxicityModel(features, weights, thresholds)


def severity(model: ToxicityModel, text: Column) -> Column:
    """Struct ``(expected, toxic)`` for a text column; null and empty texts count as clean."""

    @F.arrow_udf("struct<expected:double, toxic:boolean>")
    def score(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts))
        for spans in word_spans(texts):
            n = len(spans.starts) - 1
            for hashes, owner in _occurrences(spans):
                at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                hit = model.features[at] == hashes
                totals[spans.first : spans.first + n] += np.bincount(owner[hit], model.weights[at[hit]], minlength=n)
            totals[spans.first : spans.first + n] /= np.sqrt(np.maximum(np.diff(spans.starts), 1))
        chances = model.at_least(totals)
        return pa.StructArray.from_arrays(
            [pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] >= TOXIC_CHANCE)], names=["expected", "toxic"]
        )

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 3) and whether the text is ``toxic``, for each row of ``docs``."""
    scored = docs.select("doc_id", severity(model, F.col("text")).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("severity"), F.col("s.toxic").alias("toxic"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text the model finds toxic; all columns as they were."""
    return docs.where(~severity(model, F.col("text"))["toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every text in ``documents``, learnt from the table ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))
