"""Influence in a directed graph: a follower counts for more the more influential it is.

The influence of ``v`` is ``base`` plus ``damping`` times the sum, over all edges ``u -> v``, of the
influence of ``u`` divided by the number of edges that leave ``u`` (PageRank without scaling; Page,
Brin, Motwani and Winograd, 1999).

Each round passes changes along the edges once.  All start at ``base / (1 - damping)``, the mean
where no influence is lost, so that only differences between vertices are left to settle.  Changes too
small to matter wait until they add up.  So most vertices soon rest, and late rounds only pass on what
still moves, such as along a chain.

What a change does later on is bounded.  Walks of ``j`` edges bring a vertex at most ``damping ** j``
times the total.  So once no vertex has to pass on more than a share ``d`` of its value, all are
within a share ``d * (1 + log(n) / log(1 / damping) + damping / (1 - damping) ** 2)`` of the solution,
for ``n`` vertices.  The loop ends when that is below ``error``.  If ``max_rounds`` come first, it raises.

Edges are stored once as lists of targets, with at most ``cell`` targets or so in a list.  A vertex
that follows very many others has several lists, which different tasks work through.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize, materialize_at, run_dir

ROUNDS_PER_WRITE = 4
_MESSAGE = "struct<id:bigint,sum:double,outs:bigint,cells:int,old:double,kept:double>"


class InfluenceDidNotSettle(RuntimeError):
    """Raised when the rounds run out before the values are exact enough."""


def _targets(edges: DataFrame, cell: int) -> tuple[DataFrame, DataFrame]:
    """``(id, outs, cells)`` of each source, and its targets in lists by ``(source, part)``."""
    links = materialize(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "influence-links")
    sources = links.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("outs"), F.ceil(F.count(F.lit(1)) / cell).cast("int").alias("cells")
    )
    large = sources.where(F.col("cells") > 1).select(F.col("id").alias("src"), "cells")
    own = F.pmod(F.xxhash64("dst"), F.coalesce("cells", F.lit(1))).cast("int")
    lists = links.join(large, "src", "left").groupBy(F.col("src").alias("source"), own.alias("part")).agg(
        F.collect_list(F.struct("dst", "n")).alias("targets")
    )
    return sources, lists


def _pass_on(state: DataFrame, lists: DataFrame, least: float, damping: float) -> DataFrame:
    """One round: every vertex keeps its own row and sends its share of what is ``due`` to each of its targets.

    Of the changes that arrive, those above a share ``least`` of the value are due next; others are ``kept``.
    """
    moves = F.col("due") != 0
    cells = F.when(moves, F.sequence(F.lit(0), F.greatest(F.col("cells"), F.lit(1)) - 1)).otherwise(F.array(F.lit(0)))
    found = (F.col("id") == F.col("source")) & (F.col("cell") == F.col("part")) & moves
    sent = state.select("*", F.explode(cells).alias("cell")).join(lists, found, "left")
    own = F.when(F.col("cell") == 0, F.struct("id", F.lit(0.0).alias("sum"), "outs", "cells", F.col("value").alias("old"), "kept"))
    share = F.lit(damping) * F.col("due") / F.col("outs")
    unknown = [F.lit(None).cast(kind) for kind in ("bigint", "int", "double", "double")]
    messages = F.transform("targets", lambda t: F.struct(t["dst"], share * t["n"], *unknown).cast(_MESSAGE))
    rows = sent.select(F.explode(F.concat(F.array(own.cast(_MESSAGE)), F.coalesce(messages, F.array().cast(f"array<{_MESSAGE}>")))).alias("m"))
    rows = rows.where("m is not null").select("m.*")
    changed = rows.groupBy("id").agg(
        F.max("outs").alias("outs"), F.max("cells").alias("cells"),
        (F.max("old") + F.sum("sum")).alias("value"), (F.max("kept") + F.sum("sum")).alias("change"),
    )
    due = F.abs("change") > least * F.col("value")
    return changed.select(
        "id", "outs", "cells", "value", F.when(due, F.col("change")).otherwise(0.0).alias("due"), F.when(due, 0.0).otherwise(F.col("change")).alias("kept")
    )


def influence(
    vertex_ids: DataFrame,
    edges: DataFrame,
    base: float = 0.15,
    damping: float = 0.85,
    error: float = 1e-3,
    max_rounds: int = 200,
    cell: int = 100_000,
) -> DataFrame:
    """``(id, influence)`` of every id in ``vertex_ids``, within a share ``error`` of the exact value.

    ``vertex_ids`` holds each id once and must contain every endpoint of ``edges(src, dst)``.
    Self-loops and repeated edges count as often as they occur.
    """
    spark = edges.sparkSession
    sources, lists = _targets(edges.select("src", "dst"), cell)
    # Kept as they are dealt out, so that a round shuffles values and not edges.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = materialize(lists, "influence-lists").repartition(parts, "source", "part").persist(StorageLevel.MEMORY_AND_DISK)
    mean = base / (1 - damping)
    start = vertex_ids.select("id").join(sources, "id", "left").select(
        "*", F.lit(base).alias("value"), F.lit(mean).alias("due"), F.lit(base - mean).alias("kept")
    )
    state = materialize(start, "influence-start")
    n = state.count()
    further = 1 + math.log(max(n, 1)) / -math.log(damping) + damping / (1 - damping) ** 2
    work = run_dir(spark, "influence")
    try:
        for done in range(0, max_rounds, ROUNDS_PER_WRITE):
            for _ in range(ROUNDS_PER_WRITE):
                state = _pass_on(state, lists, error / further / 2, damping)
            state = materialize_at(state, f"{work}/rounds-{done // ROUNDS_PER_WRITE % 2}")
            change = state.agg(F.max(F.abs(F.col("due") + F.col("kept")) / F.col("value")).alias("c")).first().c
            if (change or 0.0) * further <= error:
                return state.select("id", F.col("value").alias("influence"))
    finally:
        lists.unpersist()
    raise InfluenceDidNotSettle(f"values still change by a share of {change} after {max_rounds} rounds")
