"""Totals per key and event-time window, kept up to date by a stream whose rows may be late.

Spark's own windowed aggregation drops rows that arrive behind the watermark.  Here they
correct the stored result instead, so neither the order of arrival nor the split into
batches changes what the table holds in the end.

* The *state* holds the totals of open windows only.  It is stored anew with every batch.
* Once the watermark (the latest event time of earlier batches, less ``delay``) passes a window's
  end, its totals move from the state to the *closed* part and are never read again by the stream.
* A later row of such a window adds a row of its own to the closed part.  Readers sum them up.

Each batch reads what the batch before it stored and overwrites only its own files, so a batch
that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize_at

_TOTALS = "key string, window_start timestamp, n bigint, total double"
_CLOSED = f"{_TOTALS}, batch_id bigint"
_PROGRESS = "batch_id bigint, latest timestamp"


class WindowTotals:
    """A ``foreachBatch`` sink for rows ``(key, at, value)`` and the table it keeps."""

    def __init__(self, path: str, width: str = "1 hour", delay: str = "2 hours"):
        self.path = path.rstrip("/")
        self.width, self.delay = width, delay

    def _place(self, part: str, batch_id: int) -> str:
        """Two places are used in turn: the one that batch ``batch_id - 1`` wrote stays readable."""
        return f"{self.path}/{part}/{batch_id % 2}"

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table empty unless it exists."""
        for part, schema in (("open", _TOTALS), ("progress", _PROGRESS)):
            for place in (0, 1):
                spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{part}/{place}")
        spark.createDataFrame([], _CLOSED).write.mode("ignore").parquet(f"{self.path}/closed/created")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch to the open windows, and move those that the watermark has passed."""
        spark = batch.sparkSession
        before = spark.read.schema(_PROGRESS).parquet(f"{self.path}/progress/*").where(F.col("batch_id") == batch_id - 1)
        watermark = before.agg((F.max("latest") - F.expr(f"interval {self.delay}")).alias("w")).first().w
        fresh = batch.groupBy("key", F.window("at", self.width).start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("at").alias("latest")
        )
        kept = spark.read.schema(_TOTALS).parquet(self._place("open", batch_id - 1)) if batch_id else spark.createDataFrame([], _TOTALS)
        rows = kept.withColumn("latest", F.lit(None).cast("timestamp")).unionByName(fresh)
        merged = rows.groupBy("key", "window_start").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("latest").alias("latest")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        latest = merged.select("latest").unionByName(before.select("latest")).agg(F.max("latest").alias("latest"))
        passed = F.coalesce(F.col("window_start") + F.expr(f"interval {self.width}") <= F.lit(watermark).cast("timestamp"), F.lit(False))
        totals = merged.select("key", "window_start", "n", "total")
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        materialize_at(totals.where(passed).select("*", number), f"{self.path}/closed/{batch_id:012d}")
        materialize_at(totals.where(~passed), self._place("open", batch_id))
        # Written last: readers take the batch named here as the last whole one.
        materialize_at(latest.select(number, "latest"), self._place("progress", batch_id))
        merged.unpersist()

    def _last_batch(self, spark: SparkSession) -> int:
        """The last batch that is stored as a whole; 0 if there is none."""
        stored = spark.read.schema(_PROGRESS).parquet(f"{self.path}/progress/*")
        return stored.agg(F.coalesce(F.max("batch_id"), F.lit(0)).alias("b")).first().b

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """The state: totals of the windows that the watermark hasn't passed."""
        return spark.read.schema(_TOTALS).parquet(self._place("open", self._last_batch(spark)))

    def averages(self, spark: SparkSession) -> DataFrame:
        """``key, window_start, n, avg`` of every window, open or closed."""
        closed = spark.read.schema(_CLOSED).parquet(f"{self.path}/closed/*").where(F.col("batch_id") <= self._last_batch(spark))
        rows = closed.drop("batch_id").unionByName(self.open_windows(spark))
        return rows.groupBy("key", "window_start").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg"))
