"""Home timelines: the newest posts by those whom a person follows, kept while posts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tidewater.operators.skew import salted_join
from tidewater.operators.topk import top_k_per_group
from tidewater.plans.network import distinct_links
from tidewater.session import run_dir
from tidewater.streaming import runner
from tidewater.streaming.sources import folder_stream
from tidewater.streaming.upsert import KeyedUpsertTable

LENGTH = 10
AUTHORED_POST_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("person_id", LongType()), StructField("created_at", TimestampType()),
])
TIMELINE_SCHEMA = StructType([
    StructField("person_id", LongType()), StructField("position", IntegerType()), StructField("post_id", LongType()),
    StructField("author_id", LongType()), StructField("created_at", TimestampType()),
])


def _newest(posts: DataFrame, owner: str, length: int) -> DataFrame:
    """The newest posts of each ``owner``, ties to the greater post id.  ``posts`` holds each of them once."""
    order = [F.col("created_at").desc(), F.col("post_id").desc()]
    return top_k_per_group(posts, [owner], order, length)


def run_home_timelines(stream: DataFrame, links: DataFrame, work: str, length: int = LENGTH) -> DataFrame:
    """Timelines ``person_id, position, post_id, author_id, created_at`` after all posts available now.

    ``links(src, dst)`` holds each pair of different persons once.  A batch changes the timelines of its
    authors' followers only; a late post takes the place that its time gives it.  At most ``length`` posts of
    an author in a batch are sent to the followers, since no timeline shows more.  ``work`` holds the timelines
    and the checkpoint, from which another run goes on.
    """
    spark = stream.sparkSession
    table = KeyedUpsertTable(f"{work}/timelines", TIMELINE_SCHEMA, ["person_id", "position"])
    table.create_if_absent(spark)

    def merge(earlier: DataFrame, batch: DataFrame) -> DataFrame:
        posts = _newest(batch.select(F.col("person_id").alias("author_id"), "post_id", "created_at").distinct(), "author_id", length)
        sent = salted_join(links.select(F.col("src").alias("person_id"), F.col("dst").alias("author_id")), posts.drop("position"), "author_id")
        # Each link and each post is there once, so what is sent holds no copies to look for.
        new = _newest(sent, "person_id", length).drop("position")
        # Timelines never get shorter, so each stored place is overwritten.
        touched = earlier.join(new.select("person_id").distinct(), "person_id", "left_semi")
        return _newest(new.unionByName(touched.drop("position")).distinct(), "person_id", length)

    runner.run(stream, lambda batch, batch_id: table.merge_batch(batch, batch_id, merge), f"{work}/checkpoint", "append")
    return table.latest(spark)


def job_home_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest posts by those whom each person follows, from the stream of posts."""
    stream = folder_stream(spark, tables_dir, AUTHORED_POST_SCHEMA, "person_posts.parquet")
    return run_home_timelines(stream, distinct_links(spark, tables_dir), run_dir(spark, "job_home_timeline"))


# The result stated in SQL (DuckDB dialect).

JOB_HOME_TIMELINE_SQL = """
WITH links AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
p AS (SELECT DISTINCT post_id, person_id, created_at FROM person_posts)
SELECT src AS person_id, CAST(row_number() OVER (PARTITION BY src ORDER BY created_at DESC, post_id DESC) AS INTEGER) AS position,
       post_id, person_id AS author_id, created_at
FROM links JOIN p ON p.person_id = dst QUALIFY position <= 10
"""
