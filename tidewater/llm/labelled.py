"""Bounded training samples of labelled documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, label)``: at most ``per_class`` documents for each of the labels 0 and 1.

    The documents with the smallest hashes of their ids are taken, so the sample
    is the same in every run and its ids are few enough to broadcast.  Rows
    without id, text or label don't take part.
    """
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    classes = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = reduce(DataFrame.union, classes).dropDuplicates(["doc_id"])
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
