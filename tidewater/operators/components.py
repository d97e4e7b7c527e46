"""Connected components of an undirected graph, labelled by the smallest vertex id.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) turns every component into a star around its smallest
vertex in O(log^2 n) rounds, so a chain of thousands of hops does not need
thousands of rounds as plain minimum-label propagation would.

Vertices are ordered by ``(xxhash64(id), id)`` rather than by id: the bound
holds for a random order, and a chain numbered in sequence would otherwise be
the worst case.  Edges are kept as ``x -> y`` with ``x > y`` in that order.
After each round the edges are written to the shared working folder to cut
lineage.  The loop stops when the edges form a star forest (every vertex
points at most once, and only at a vertex that points nowhere), which is
exactly the fixed point.  Reaching ``max_rounds``
raises instead of returning partial labels.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidewater.operators.skew import DEFAULT_SKEW, SkewSettings, hot_from_counts, salted_join
from tidewater.session import materialize, materialize_at, run_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the rounds run out before every component is a star."""


def _order_key(id_col: Column) -> Column:
    return F.struct(F.xxhash64(id_col).alias("h"), id_col.alias("id"))


def _star_stats(edges: DataFrame) -> DataFrame:
    """Per vertex: its smallest out-neighbour ``m``, out-degree and in-degree."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("x").alias("v"), F.col("y").alias("t"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("y").alias("v"), F.lit(None).cast(edges.schema["y"].dataType).alias("t"),
                         F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("v").agg(
        F.min("t").alias("m"), F.sum("o").alias("outs"), F.sum("i").alias("ins")
    )


def connected_components(
    vertex_ids: DataFrame,
    edges: DataFrame,
    max_rounds: int = 100,
    settings: SkewSettings = DEFAULT_SKEW,
    write_every: int = 1,
) -> DataFrame:
    """``(id, component)`` for every id of ``vertex_ids``, ignoring edge direction.

    ``vertex_ids`` has a column ``id``, holds each id once and must contain every
    edge endpoint; ``edges`` has ``src`` and ``dst``.  Self-loops and repeated
    edges are harmless.  The edge set is written to the shared working folder
    every ``write_every`` rounds (cutting the lineage) and cached in between.
    Rounds alternate between two folders, each overwriting the edges of two
    writes before, which nothing reads any more; storage stays at two copies.
    """
    level = StorageLevel.MEMORY_AND_DISK
    work = run_dir(edges.sparkSession, "components")
    a, b = _order_key(F.col("src")), _order_key(F.col("dst"))
    current = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y"))
        .distinct(),
        "components",
    )
    release: list[DataFrame] = []
    for round_no in range(1, max_rounds + 1):
        stats = _star_stats(current).persist(level)
        settled, hot_in, hot_out = _inspect(stats, settings)
        # The previous round's caches were read by the job above for the last time.
        for cached in release:
            cached.unpersist()
        release = [stats]
        if settled:
            # A cached stage is written once more so the result does not
            # depend on the cache; a stage read back from files is final.
            stars = materialize(current, "components") if current.is_cached else current
            stats.unpersist()
            if current.is_cached:
                current.unpersist()
            return _labels(vertex_ids, stars, settings)
        following = _small_star(_large_star(current, stats, hot_in, settings), hot_out, settings)
        if round_no % write_every == 0:
            following = materialize_at(following, f"{work}/round-{(round_no // write_every) % 2}")
        else:
            following = following.persist(level)
        if current.is_cached:
            release.append(current)
        current = following
    for cached in release:
        cached.unpersist()
    raise ComponentsDidNotConverge(f"components not settled after {max_rounds} rounds")


def _inspect(stats: DataFrame, settings: SkewSettings) -> tuple[bool, DataFrame, DataFrame]:
    """Whether the edges form a star forest, and the hot targets and sources, in one pass.

    The fetch keeps at most ``2 * max_hot_keys + 1`` flagged vertices, hot ones
    first; only when that many hot vertices exist is the star test repeated on
    its own.
    """
    t = settings.hot_rows
    limit = 2 * settings.max_hot_keys + 1
    not_star = (F.col("outs") > 1) | ((F.col("outs") >= 1) & (F.col("ins") >= 1))
    hot = (F.col("ins") >= t) | (F.col("outs") >= t)
    rows = (
        stats.select("v", "ins", "outs", not_star.alias("bad"), hot.alias("hot"))
        .where(F.col("bad") | F.col("hot"))
        .orderBy(F.col("hot").desc(), F.greatest("ins", "outs").desc())
        .limit(limit)
        .collect()
    )
    if any(r["bad"] for r in rows):
        settled = False
    elif len(rows) < limit:
        settled = True
    else:
        settled = stats.where(not_star).isEmpty()
    spark = stats.sparkSession

    def listed(column: str, key: str) -> DataFrame:
        picked = sorted((r for r in rows if r[column] >= t), key=lambda r: -r[column])[: settings.max_hot_keys]
        salts = [min(-(-r[column] // settings.rows_per_salt), settings.max_salts) for r in picked]
        schema = StructType([StructField(key, stats.schema["v"].dataType), StructField("__salts", IntegerType())])
        return spark.createDataFrame([(r["v"], n) for r, n in zip(picked, salts)], schema)

    return settled, listed("ins", "y"), listed("outs", "x")


def _large_star(edges: DataFrame, stats: DataFrame, hot: DataFrame, settings: SkewSettings) -> DataFrame:
    """Point every edge ``x -> y`` at y's smallest neighbour (or y itself)."""
    targets = stats.select(F.col("v").alias("y"), F.col("m"))
    joined = salted_join(edges, targets, "y", "left", settings, hot=hot)
    return joined.select("x", F.coalesce(F.col("m"), F.col("y")).alias("y"))


def _small_star(edges: DataFrame, hot: DataFrame, settings: SkewSettings) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them.

    Large-star keeps each vertex's number of out-edges, so the out-degrees of
    the round's stats bound the rows per key here and give the hot keys
    without another count.
    """
    mins = edges.groupBy("x").agg(F.min("y").alias("m"))
    joined = salted_join(edges, mins, "x", "inner", settings, hot=hot)
    return joined.select(
        F.when(F.col("y") == F.col("m"), F.col("x")).otherwise(F.col("y")).alias("x"),
        F.col("m").alias("y"),
    ).distinct()


def _labels(vertex_ids: DataFrame, stars: DataFrame, settings: SkewSettings) -> DataFrame:
    """Smallest id of each star, given to all its vertices; isolated vertices keep their id."""
    parents = stars.select(F.col("x.id").alias("id"), F.col("y.id").alias("root"))
    # Both sides hold each id at most once, so this join cannot be skewed.
    rooted = vertex_ids.select("id").join(parents, "id", "left").select(
        "id", F.coalesce(F.col("root"), F.col("id")).alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n"))
    hot = hot_from_counts(smallest, "root", "n", settings)
    return salted_join(rooted, smallest.select("root", "component"), "root", "inner", settings, hot=hot) \
        .select("id", "component")
