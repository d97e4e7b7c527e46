"""Exact top-k search by inner product, with a three-phase uniform threshold.

After Cao and Wang, "Efficient top-k query calculation in distributed networks"
(PODC 2004).  Each vector's components are split into ``LISTS`` equal ranges, and a
vector has one partial score per range.

1. Every block of vectors gathers, for each query and range, the ``k`` vectors with
   the best partial scores.  The k-th best full score among all these can't be
   above the true k-th best score: it is a safe cutoff for the query.
2. A vector whose full score reaches the cutoff has a partial score of at least
   ``cutoff / LISTS`` in some range.  With the cutoffs sent along with the queries,
   every block collects the entries that do.
3. Only for those are the remaining partial scores added up, exactly.

Queries and vectors meet in a grid of blocks, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize, read_table

LISTS = 2
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
_RESULT = "query_id bigint, vec_id bigint, score bigint"


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, v)`` with ``v`` the whole numbers ``floor(scale * component)``.

    Rows without id, without components, or with a null or non-finite component
    don't take part.  A number that doesn't fit in a long is an error.
    """

    def whole(x: Column) -> Column:
        number = x.cast("double") * scale
        return F.when(F.abs(number) < 2.0**63, F.floor(number)).otherwise(F.raise_error(F.lit("a scaled component doesn't fit in a long")))

    parts = F.transform(F.col("embedding"), whole)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(fine, F.lit(False))
    return vectors.where(usable).select(F.col("vec_id").cast("bigint"), parts.cast("array<bigint>").alias("v"))


def _grid(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row for each block of queries and block of vectors of the same length, with both lists.

    Both blocks are sent to the cell where they meet, so no task gets all vectors.
    """

    def counted(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(F.size("v").alias("width")).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(f"{name}_blocks"))

    # One row for each length that vectors have.
    sizes = counted(queries, QUERY_BLOCK, "query").join(counted(vectors, VECTOR_BLOCK, "vector"), "width")

    def blocks(rows: DataFrame, name: str, other: str) -> DataFrame:
        at = F.pmod(F.xxhash64("vec_id"), F.col(f"{name}_blocks")).cast("int").alias(name)
        own = F.struct(*[F.col(c) for c in rows.columns]).alias("own")
        placed = rows.withColumn("width", F.size("v")).join(sizes, "width").select("width", f"{other}_blocks", at, own)
        lists = placed.groupBy("width", name, f"{other}_blocks").agg(F.collect_list("own").alias(f"{name}s"))
        return lists.select("width", name, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other), f"{name}s")

    return blocks(queries, "query", "vector").join(blocks(vectors, "vector", "query"), ["width", "query", "vector"])


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    parts = rows.field("v")
    flat = parts.flatten().to_numpy(zero_copy_only=False)
    return rows.field("vec_id").to_numpy(zero_copy_only=False), flat.reshape(len(rows), -1)


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Exact inner products for each range of components."""
    ranges = np.array_split(np.arange(queries.shape[1]), LISTS)
    bound = queries.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    # Sums of whole numbers below 2**53 are exact; those that a long may not hold are added up as Python's own.
    kind = np.float64 if bound < 2**53 else np.int64 if LISTS * bound < 2**62 else object
    a, b = queries.astype(kind), vectors.astype(kind)
    return [a[:, r] @ b[:, r].T for r in ranges]


def _search(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``find`` on each cell of the grid, some queries at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in range(batch.num_rows):
                queries, vectors = (batch.column(k)[cell].values for k in (0, 1))
                ids, v = _matrix(vectors)
                order = np.argsort(ids, kind="stable")
                ids, v = ids[order], v[order]
                for at in range(0, len(queries), 128):
                    rows = queries.slice(at, 128)
                    query_ids, q = _matrix(rows)
                    parts = partial_scores(q, v)
                    for k, query_id in enumerate(query_ids):
                        places, scores = find([p[k] for p in parts], ids != query_id, rows, k)
                        if scores.dtype == object and any(abs(s) >= 2**63 for s in scores):
                            raise OverflowError(f"a score of query {query_id} doesn't fit in a long")
                        columns = [np.full(len(places), query_id), ids[places], scores.astype(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def _best(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, ties to the first."""
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        above, equal = places[scores[places] > least], places[scores[places] == least]
        places = np.concatenate([above, equal[: k - len(above)]])
    return places


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors but itself, ties to the smaller id.

    Both tables come from :func:`scaled_vectors`.  Only vectors of the query's
    length are compared.  An id that occurs in several rows counts once for each
    different vector among the candidates.
    """
    vectors, queries = vectors.distinct(), queries.distinct()

    def gather(parts, others, rows, at):
        candidates = np.flatnonzero(others)
        places = np.unique(np.concatenate([_best(p, candidates, k) for p in parts]))
        total = sum(parts)
        return (best := _best(total, places, k)), total[best]

    def collect(parts, others, rows, at):
        cutoff = rows.field("cutoff")[at].as_py()
        enough = np.logical_or.reduce([LISTS * p >= cutoff for p in parts]) & others
        places = np.flatnonzero(enough)
        total = sum(p[places] for p in parts)
        reached = total >= cutoff
        best = _best(total[reached], np.arange(int(reached.sum())), k)
        return places[reached][best], total[reached][best]

    def in_cells(own: DataFrame, find: Callable) -> DataFrame:
        return _grid(own, vectors).select("querys", "vectors").mapInArrow(_search(find), _RESULT)

    def best_first(found: DataFrame) -> DataFrame:
        order = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id")))
        return found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))

    gathered = best_first(in_cells(queries, gather))
    # With fewer than k others there is no k-th score, and everything is enough.
    cutoffs = gathered.select(F.col("query_id").alias("vec_id"), F.when(F.size("best") == k, -F.element_at("best", -1)["s"]).alias("cutoff"))
    sent = queries.join(cutoffs, "vec_id", "left").select("vec_id", "v", F.coalesce("cutoff", F.lit(-(2**63 - 1))).alias("cutoff"))
    found = best_first(in_cells(materialize(sent, "search-cutoffs"), collect))
    return found.select("query_id", F.posexplode("best").alias("rank", "m")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "m.vec_id", (-F.col("m.s")).alias("score")
    )


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings`` among all others."""
    vectors = materialize(scaled_vectors(read_table(spark, tables_dir, "embeddings")), "search-vectors")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"))
