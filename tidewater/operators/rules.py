"""Rules between elements of sets: who holds these, mostly holds that one too.

Equal sets are counted once with their number.  Pairs are formed of frequent elements only, and
triples of frequent pairs only, since no group is more frequent than its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def _after(elements: Column, place: Column) -> Column:
    """The elements behind the one at ``place`` (from 0)."""
    return F.slice(elements, place + 2, F.size(elements))


def _pairs(elements: Column) -> Column:
    """``(a, b, rest)`` for each two elements in order, with those behind ``b``."""

    def with_first(a: Column, i: Column) -> Column:
        behind = _after(elements, i)
        return F.transform(behind, lambda b, j: F.struct(a.alias("a"), b.alias("b"), _after(behind, j).alias("rest")))

    return F.flatten(F.transform(elements, with_first))


def implied_elements(sets: DataFrame, least_share: int = 100) -> DataFrame:
    """``left_1, left_2, right, n_left, n_both, confidence, lift`` of rules that hold for most sets with their left side.

    ``sets(tags)`` has one sorted array without repeats per row; empty ones don't count.  The left side is one element
    (given twice) or two.  Only rules that one in ``least_share`` sets or more follow are returned.
    """
    counted = sets.where(F.size("tags") > 0).groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.select(F.monotonically_increasing_id().alias("set"), "tags", "n"), "counted-sets")
    total = counted.agg(F.sum("n")).first()[0] or 0

    def frequent(rows: DataFrame, *by: str) -> DataFrame:
        found = rows.groupBy(*by).agg(F.sum("n").alias("n")).where(F.col("n") * least_share >= total)
        return materialize(found, "frequent")

    elements = counted.select("set", "n", F.explode("tags").alias("a"))
    singles = frequent(elements, "a")
    # What remains of many sets is equal, and is counted together again.
    kept = elements.join(singles.select("a"), "a").groupBy("set", "n").agg(F.array_sort(F.collect_list("a")).alias("tags"))
    kept = materialize(kept.groupBy("tags").agg(F.sum("n").alias("n")), "frequent-parts")
    in_pairs = kept.select("n", F.inline(_pairs(F.col("tags"))))
    pairs = frequent(in_pairs, "a", "b")
    triples = frequent(in_pairs.join(pairs.select("a", "b"), ["a", "b"]).select("a", "b", F.explode("rest").alias("c"), "n"), "a", "b", "c")

    def rules(rows: DataFrame, *sides: tuple[str, str, str]) -> DataFrame:
        each = F.array(*[F.struct(F.col(x).alias("left_1"), F.col(y).alias("left_2"), F.col(z).alias("right")) for x, y, z in sides])
        return rows.select(F.inline(each), F.col("n").alias("n_both"))

    both = rules(pairs, ("a", "a", "b"), ("b", "b", "a")).unionByName(rules(triples, ("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a")))
    left = singles.select(F.col("a").alias("left_1"), F.col("a").alias("left_2"), F.col("n").alias("n_left")).unionByName(
        pairs.select(F.col("a").alias("left_1"), F.col("b").alias("left_2"), F.col("n").alias("n_left"))
    )
    right = singles.select(F.col("a").alias("right"), F.col("n").alias("n_right"))
    holding = both.join(left, ["left_1", "left_2"]).where(F.col("n_both") * 2 > F.col("n_left")).join(right, "right")
    confidence = F.col("n_both") / F.col("n_left")
    return holding.select(
        "left_1", "left_2", "right", "n_left", "n_both", confidence.alias("confidence"), (confidence / (F.col("n_right") / F.lit(total))).alias("lift")
    )
