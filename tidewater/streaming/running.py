"""Running values per record over a stored log, split across tasks even for a hot key.

For every record: the mean (or count) of its key's values over all records up to
its order value.  Records with equal order value, such as redelivered copies, all
count and get equal results.  As the log is complete, it doesn't matter in which
batch or order the records arrived.

1. The log is range-partitioned by (key, order), so a key with a large share of
   the rows spans many tasks, each with a contiguous run of its records.
2. A window sums within each (part, key).
3. The sums of whole parts, one row each, are added up over the key's earlier parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize


def running_values(records: DataFrame, keys: Sequence[str], order: str, out: str, value: str | None = None) -> DataFrame:
    """``keys``, ``order`` and ``out`` for each record: the running mean of ``value``, or the count without one."""
    number = F.col(value).cast("double") if value else F.lit(0.0)
    rows = records.select(F.struct(*keys).alias("k"), order, number.alias("v"))
    parts = materialize(rows.repartitionByRange("k", order).withColumn("part", F.spark_partition_id()), "running-parts")
    upto = Window.partitionBy("part", "k").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = parts.select("part", "k", order, F.sum("v").over(upto).alias("total"), F.count(F.lit(1)).over(upto).alias("n"))
    earlier = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("part", "k").agg(F.sum("v").alias("part_total"), F.count(F.lit(1)).alias("part_n"))
    before = sums.select(
        "part", "k",
        F.coalesce(F.sum("part_total").over(earlier), F.lit(0.0)).alias("total_before"),
        F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("n_before"),
    ).withColumnsRenamed({"part": "own_part", "k": "own_k"})
    joined = inside.join(before, (F.col("part") == F.col("own_part")) & F.col("k").eqNullSafe(F.col("own_k")))
    n = F.col("n_before") + F.col("n")
    result = (F.col("total_before") + F.col("total")) / n if value else n
    return joined.select(*[F.col(f"k.{k}").alias(k) for k in keys], order, result.alias(out))
