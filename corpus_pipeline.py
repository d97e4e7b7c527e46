"""Prepare a training corpus: from raw documents to mixed and encoded texts.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns piece ids.  ``run`` stores
every stage as Parquet, so a lost executor or a failed stage costs one stage.

Null and empty texts are neither toxic nor near-duplicates of anything, hold no
personal data and have no pieces.  Of rows that repeat a ``doc_id`` one stays.  Texts
are taken whole, however long.  Extra columns pass through all stages but the last,
whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.mixture import mix_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.pieces import encode_documents, model_path
from tidewater.llm.pseudonyms import replace_personal_data, session_key
from tidewater.llm.toxicity import drop_toxic, train_toxicity
from tidewater.session import materialize, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the table ``labels``, doesn't reject."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose personal data are replaced by pseudonyms."""
    return replace_personal_data(docs, session_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed to the target weights, in one epoch so that none comes twice."""
    return mix_documents(docs, max_epochs=1)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, model_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("personal data", with_pseudonyms),
    ("mixture", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
