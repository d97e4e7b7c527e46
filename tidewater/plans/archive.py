"""An archive of the post feed: a table split by day that holds each post once.

The feed may deliver a post several times, in one batch or in different ones.  Copies of a post have
the same creation time, so they belong to the same day, and a batch is compared only with the
days that it touches.  No ids are kept in memory or in stream state, however long the feed runs.

Files lie under ``day=…/batch_id=…``.  A batch that runs again after a failure replaces its own
files and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tidewater.streaming import runner
from tidewater.streaming.sources import POST_SCHEMA

ARCHIVE_SCHEMA = StructType([*POST_SCHEMA.fields, StructField("day", DateType())])
_STORED = StructType([*ARCHIVE_SCHEMA.fields, StructField("batch_id", LongType())])


class PostArchive:
    """A ``foreachBatch`` sink for posts and the table that it keeps."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def create_if_absent(self, spark: SparkSession) -> None:
        spark.createDataFrame([], _STORED).write.mode("ignore").partitionBy("day", "batch_id").parquet(self.path)

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_STORED).parquet(self.path)

    def posts(self, spark: SparkSession) -> DataFrame:
        """All posts; a filter on ``day`` reads only the folders of those days."""
        return self._stored(spark).select(ARCHIVE_SCHEMA.names)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the posts of a batch that earlier batches don't hold."""
        posts = batch.withColumn("day", F.to_date("created_at"))
        # One value for each calendar day on which posts of this batch were written.
        days = [row.day for row in posts.select("day").distinct().collect()]
        earlier = self._stored(batch.sparkSession).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        new = posts.dropDuplicates(["post_id"]).join(earlier.select("post_id", "day"), ["post_id", "day"], "left_anti")
        # Files of a useful size for each day, several where a day has very many posts.
        dealt = new.select(*ARCHIVE_SCHEMA.names, F.lit(batch_id).cast("bigint").alias("batch_id")).hint("rebalance", "day")
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path)


def run_post_archive(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """Store each post of a stream once, split by the UTC day of its creation.

    Takes any stream with the columns of :data:`POST_SCHEMA`, and a folder ``work`` for the
    archive and its checkpoint.  Called again, it goes on with what arrived since.  With an
    ``interval`` it keeps running until the query is stopped.  Rows without ``post_id``, such as
    lines that aren't JSON, are left out.
    """
    archive = PostArchive(f"{work}/archive")
    archive.create_if_absent(spark)
    runner.run(stream.where(F.col("post_id").isNotNull()), archive.write_batch, f"{work}/checkpoint", "append", interval)
    return archive.posts(spark)
