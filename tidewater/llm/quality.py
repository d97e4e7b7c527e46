"""Document quality from supervised subword embeddings.

Follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text
classification" (EACL 2017).  Words, pairs of neighbouring words and runs of 3 to
5 bytes inside words are hashed into buckets, and each bucket has a learnt
vector.  A document is the sum of its mean word, pair and run vectors, and a
softmax layer turns it into the chance of each label.  A pair is hashed by the
difference of its words, so that every doubled word falls into one bucket.

With two labels the chance depends on one number per bucket, the difference of
its two outputs, so scoring a text takes only sums over that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import labelled_sample
from tidewater.llm.words import WordSpans, mix, word_spans
from tidewater.session import read_table

BUCKET_BITS = 15
_RUNS = (3, 4, 5)


@dataclass(frozen=True)
class QualityModel:
    """Bucket vectors and the weights and offsets of the softmax layer."""

    vectors: np.ndarray
    outputs: np.ndarray
    offsets: np.ndarray

    def table(self) -> tuple[np.ndarray, float]:
        """Log odds of label 1 that each bucket adds, and those of an empty text."""
        return self.vectors @ (self.outputs[:, 1] - self.outputs[:, 0]), float(self.offsets[1] - self.offsets[0])


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _features(spans: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and the texts they belong to: of words, of pairs of words, and of runs of bytes."""
    n = len(spans.starts) - 1
    owner = np.repeat(np.arange(n), np.diff(spans.starts))
    words = spans.hashes(spans.begins, spans.ends)
    yield _bucket(words, 1), owner
    together = owner[1:] == owner[:-1]
    yield _bucket((words[1:] - words[:-1])[together], 2), owner[1:][together]
    sizes = spans.ends - spans.begins
    ends = np.repeat(spans.ends, sizes)
    places = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes - spans.begins, sizes)
    owners = np.repeat(owner, sizes)
    buckets, texts = [], []
    for run in _RUNS:
        inside = places + run <= ends
        buckets.append(_bucket(spans.hashes(places[inside], places[inside] + run), 3))
        texts.append(owners[inside])
    yield np.concatenate(buckets), np.concatenate(texts)


def _weighted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label, distinct buckets and their total weights for each ``(text, label)``."""
    for batch in batches:
        for spans in word_spans(batch.column(0)):
            n = len(spans.starts) - 1
            for at in range(0, n, 64):
                rows = min(64, n - at)
                total = np.zeros(rows << BUCKET_BITS)
                for buckets, texts in _features(spans):
                    counts = np.bincount(texts, minlength=n)
                    own = (texts >= at) & (texts < at + rows)
                    total += np.bincount(
                        ((texts[own] - at) << BUCKET_BITS) + buckets[own], 1.0 / counts[texts[own]], minlength=len(total)
                    )
                found = [np.flatnonzero(x) for x in total.reshape(rows, -1)]
                weights = [x[k].astype(np.float32).tobytes() for x, k in zip(total.reshape(rows, -1), found)]
                labels = batch.column(1).slice(spans.first + at, rows)
                columns = [labels, pa.array([k.astype(np.int32).tobytes() for k in found]), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "buckets", "weights"])


def fit_embeddings(rows: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Train on ``(label, buckets, weights)`` by stochastic gradient descent, one document at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size))
    outputs, offsets = np.zeros((size, 2)), np.zeros(2)
    steps = epochs * len(rows)
    for epoch in range(epochs):
        for k, at in enumerate(rng.permutation(len(rows))):
            label, buckets, weights = rows[at]
            step = rate * (1 - (epoch * len(rows) + k) / steps)
            text = weights @ vectors[buckets]
            chances = np.exp(text @ outputs + offsets)
            miss = chances / chances.sum()
            miss[label] -= 1
            back = outputs @ miss
            outputs -= step * np.outer(text, miss)
            offsets -= 0.1 * step * miss
            vectors[buckets] -= 20 * step * weights[:, None] * back
    return QualityModel(vectors, outputs, offsets)


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit the model to at most ``2 * per_class`` documents that ``labels(doc_id, quality)`` marks."""
    sample = labelled_sample(docs, labels, "quality", per_class).select("text", "label")
    rows = sample.mapInArrow(_weighted_buckets, "label int, buckets binary, weights binary").toArrow().to_pylist()
    return fit_embeddings(
        [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in rows]
    )


def quality_score(model: QualityModel, text: Column) -> Column:
    """Chance of label 1 for a text column; a null text counts as empty."""
    table, offset = model.table()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = np.full(len(texts), offset)
        for spans in word_spans(texts):
            n = len(spans.starts) - 1
            for buckets, owner in _features(spans):
                sums = np.bincount(owner, table[buckets], minlength=n)
                odds[spans.first : spans.first + n] += sums / np.maximum(np.bincount(owner, minlength=n), 1)
        return pa.array(0.5 * (1 + np.tanh(odds / 2)))

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, learnt from the labels that aren't held out.

    One row per document: ``doc_id``, ``held_out``, the ``score`` (chance of
    label 1, for empty and null texts as well) and ``predicted``, 1 from a score of 0.7.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(train_quality(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
