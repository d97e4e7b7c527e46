"""Top-k selection.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own best k rows and a single task merges them, so the input is never
shuffled or globally sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` (make the order total to get a stable answer)."""
    return df.orderBy(*order).limit(k)


def top_k_by_score(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest score, ties going to the smaller key."""
    return top_k(df, k, [F.col(score).desc(), F.col(key).asc()])


def top_k_distinct_keys(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest score, each once with its highest-scoring row.

    Rows rank by score descending, then key ascending, and the first row of a key
    fixes its rank.  So if the best ``4 * k`` rows hold ``k`` keys, or are all there
    are, the answer lies in them, and the input isn't shuffled.  If repeated keys
    fill them, one row per key is found by an aggregation first.
    """
    n = 4 * k
    best = top_k_by_score(df, key, score, n).collect()
    if len({row[key] for row in best}) >= k or len(best) < n:
        df = df.sparkSession.createDataFrame(best, df.schema)
    return _best_row_per_key(df, key, score, k)


def _best_row_per_key(df: DataFrame, key: str, score: str, k: int) -> DataFrame:
    cols = df.columns
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(score)).alias("row")).select("row.*")
    return top_k_by_score(best, key, score, k)


def top_k_distinct_scores(df: DataFrame, score: str, pick: str, k: int) -> DataFrame:
    """One row for each of the ``k`` highest distinct scores: the row with the greatest ``pick``.

    The aggregation by score combines map-side first, so a score shared by a
    large share of rows costs one partial row per task before the shuffle.
    """
    cols = df.columns
    per_score = (
        df.groupBy(score)
        .agg(F.max_by(F.struct(*cols), F.col(pick)).alias("row"))
        .select("row.*")
    )
    return per_score.orderBy(F.col(score).desc()).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``position``.

    Spark keeps only the best ``k`` rows of a group in each task before it shuffles
    (a partial ``WindowGroupLimit``), so a group with most of the rows fills no task.
    """
    ranked = df.withColumn(position, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(position) <= k)
