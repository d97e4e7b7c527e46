"""Following chains of rows that each name the next one, to their ends.

Each round doubles the distance that every row has come (pointer jumping), so a chain of a million
steps takes twenty rounds.  Rows that have reached an end take no further part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.skew import DEFAULT_SKEW, SkewSettings, salted_join
from tidewater.session import materialize


class ChainsDidNotEnd(RuntimeError):
    """Some chains were still being followed after the last round, as in a circle."""


def chain_ends(steps: DataFrame, max_rounds: int = 40, settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """``(id, end, depth)`` for ``steps(id, next)``: where each id's chain ends, and after how many steps.

    ``steps`` holds each id once; ``next`` is another of its ids, or null at an end, whose depth is 0.
    """
    ends = steps.where("next is null").select("id", F.col("id").alias("end"), F.lit(0).alias("depth"))
    done = [materialize(ends, "chains-ended")]
    # ``at`` lies ``depth`` steps on from ``id``.
    open_ = materialize(steps.where("next is not null").select("id", F.col("next").alias("at"), F.lit(1).alias("depth")), "chains")
    for _ in range(max_rounds):
        if open_.isEmpty():
            return _all(done)
        reached = _all(done).select(F.col("id").alias("at"), F.col("end").alias("to"), F.col("depth").alias("more"), F.lit(True).alias("ended"))
        further = open_.select(F.col("id").alias("at"), F.col("at").alias("to"), F.col("depth").alias("more"), F.lit(False).alias("ended"))
        # Many chains may lead through one id.
        moved = salted_join(open_, reached.unionByName(further), "at", "inner", settings)
        moved = materialize(moved.select("id", F.col("to").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), "ended"), "chains")
        done.append(moved.where("ended").select("id", F.col("at").alias("end"), "depth"))
        open_ = moved.where("not ended").drop("ended")
    if open_.isEmpty():
        return _all(done)
    raise ChainsDidNotEnd(f"chains were still open after {max_rounds} rounds")


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
