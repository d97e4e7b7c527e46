"""Counting paths of two steps in a directed graph, with the work of busy vertices split.

A vertex with ``a`` followers that follows ``b`` others lies on ``a * b`` paths.  Where that is more
than ``cell * cell``, its followers and its targets are dealt into blocks, and each pair of blocks
is joined under a key of its own.  Every path is formed exactly once, however busy the vertex is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _block(column: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), blocks).cast("int")


def _every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def two_step_paths(links: DataFrame, cell: int = 2000) -> DataFrame:
    """``(src, dst)`` once for each vertex between them; ``links(src, dst)`` holds each link once."""
    followers = links.groupBy(F.col("dst").alias("mid")).agg(F.count(F.lit(1)).alias("a"))
    followed = links.groupBy(F.col("src").alias("mid")).agg(F.count(F.lit(1)).alias("b"))
    busy = followers.join(followed, "mid").where(F.col("a") * F.col("b") > cell * cell).select(
        "mid", F.ceil(F.col("a") / cell).cast("int").alias("a_blocks"), F.ceil(F.col("b") / cell).cast("int").alias("b_blocks")
    )
    a_blocks, b_blocks = F.coalesce("a_blocks", F.lit(1)), F.coalesce("b_blocks", F.lit(1))
    first = links.select("src", F.col("dst").alias("mid")).join(busy, "mid", "left").select(
        "mid", "src", _block("src", a_blocks).alias("a"), _every(b_blocks).alias("b")
    )
    second = links.select(F.col("src").alias("mid"), "dst").join(busy, "mid", "left").select(
        "mid", "dst", _block("dst", b_blocks).alias("b"), _every(a_blocks).alias("a")
    )
    return first.join(second, ["mid", "a", "b"]).select("src", "dst")
