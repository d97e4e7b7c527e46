"""Result tables kept as a log of per-batch files.

Each micro-batch writes its changed rows to its own folder with overwrite, so
replaying a batch after a failure rewrites the same folder and changes nothing.
Batch ids restart with a new checkpoint, so a table belongs to one checkpoint
folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
#: Batches of one period.  Each period begins with a snapshot of the whole table.
PERIOD = 64


class KeyedUpsertTable:
    """Upsert sink for ``foreachBatch`` and the view of the current row of each key.

    The current row of a key is the one with the greatest ``order`` value, by
    default the one of the latest batch.  Batches are grouped into periods, and
    the first batch of a period also stores the table as the periods before left
    it.  A reader therefore needs one period only, however many there are.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str], order: str = BATCH_COLUMN):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = order
        self._stored = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])

    def _period(self, period: int) -> str:
        return f"{self.path}/period-{period:09d}"

    def _begin(self, spark: SparkSession, period: int, rows: DataFrame, mode: str) -> None:
        """Store the snapshot ``rows``, and only then list the period as begun."""
        rows.write.mode(mode).parquet(f"{self._period(period)}/start")
        spark.range(period, period + 1).coalesce(1).write.mode(mode).parquet(f"{self.path}/begun/{period:09d}")

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table empty unless it exists; existing rows are kept."""
        self._begin(spark, 0, spark.createDataFrame([], self._stored), "ignore")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` function: store this batch's rows under its own folder."""
        period, place = divmod(batch_id, PERIOD)
        if period and not place:
            self._begin(batch.sparkSession, period, self._rows_before(batch.sparkSession, batch_id), "overwrite")
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self._period(period)}/{place:03d}"
        )

    def add_batch(self, batch: DataFrame, batch_id: int, total: str) -> None:
        """Store this batch's rows with the ``total`` of earlier batches added to theirs.

        Rows belong together if all columns but ``total`` are equal.
        """
        names = [f.name for f in self.schema.fields]
        earlier = self._rows_before(batch.sparkSession, batch_id).select(*names, F.lit(False).alias("new"))
        both = earlier.unionByName(batch.select(*names, F.lit(True).alias("new")))
        summed = both.groupBy(*[n for n in names if n != total]).agg(F.sum(total).alias(total), F.max("new").alias("new"))
        self.write_batch(summed.where("new"), batch_id)

    def merge_batch(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store the rows that ``merge`` makes of the table before this batch and the batch."""
        earlier = self._rows_before(batch.sparkSession, batch_id).drop(BATCH_COLUMN)
        self.write_batch(merge(earlier, batch), batch_id)

    def _current(self, rows: DataFrame) -> DataFrame:
        """One row per key; the aggregation combines map-side before the shuffle."""
        row = F.max_by(F.struct(*self._stored.names), F.col(self.order)).alias("row")
        return rows.groupBy(*self.keys).agg(row).select("row.*")

    def _rows_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The stored table as it stood before batch ``batch_id``, so that a replay sees the same."""
        if not batch_id:
            return spark.createDataFrame([], self._stored)
        period, place = divmod(batch_id - 1, PERIOD)
        folders = ",".join(["start", *[f"{k:03d}" for k in range(place + 1)]])
        return self._current(spark.read.schema(self._stored).parquet(f"{self._period(period)}/{{{folders}}}"))

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """The latest snapshot and the rows of all batches since."""
        period = spark.read.schema("id bigint").parquet(f"{self.path}/begun/*").agg(F.max("id")).first()[0]
        return spark.read.schema(self._stored).parquet(f"{self._period(period)}/*")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current row of each key."""
        return self._current(self.stored_rows(spark)).drop(BATCH_COLUMN)


class AppendTable:
    """Append sink for ``foreachBatch`` whose replays are harmless (one folder per batch)."""

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def create_if_absent(self, spark: SparkSession) -> None:
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.path}/batch-created")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(f"{self.path}/batch-{batch_id:012d}")

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch-*")
