"""How a topic spreads through the follower graph.

``person_posts(post_id, person_id, created_at, text)`` says who wrote about it and when,
``follows(src, dst)`` who could read whom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.chains import chain_ends
from tidewater.operators.skew import salted_join
from tidewater.plans.network import distinct_links
from tidewater.plans.posts import tracked
from tidewater.session import materialize, read_table


def spread(first: DataFrame, links: DataFrame) -> DataFrame:
    """Who took up a topic from whom, and where each chain began.

    ``first(person_id, first_at)`` holds each person who took it up once, ``links(src, dst)`` each pair
    of different persons once.  A person's source is the one they follow who took it up last before them,
    ties to the smaller id.  Times fall along a chain, so there are no circles.
    """
    readers = first.select(F.col("person_id").alias("src"), F.col("first_at").alias("src_at"))
    writers = first.select(F.col("person_id").alias("dst"), F.col("first_at").alias("dst_at"))
    # Both ends can be hot: someone who follows very many, and someone whom very many follow.
    exposed = salted_join(salted_join(links, readers, "src"), writers, "dst").where("dst_at < src_at")
    sources = exposed.groupBy(F.col("src").alias("person_id")).agg(
        F.count(F.lit(1)).alias("n_exposed_by"),
        F.min_by("dst", F.struct(-F.unix_micros("dst_at"), F.col("dst"))).alias("source_id"),
    )
    persons = materialize(first.join(sources, "person_id", "left"), "topic-sources")
    origins = chain_ends(persons.select(F.col("person_id").alias("id"), F.col("source_id").alias("next")))
    return persons.join(origins.withColumnRenamed("id", "person_id"), "person_id").select(
        "person_id", "first_at", F.coalesce("n_exposed_by", F.lit(0)).cast("bigint").alias("n_exposed_by"),
        "source_id", F.col("end").alias("origin_id"), "depth",
    )


def job_topic_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who picked up talk of the pandemic from whom, with the origin of each chain and the steps to it."""
    mentions = tracked(read_table(spark, tables_dir, "person_posts").select("person_id", "created_at", "text"))
    first = materialize(mentions.groupBy("person_id").agg(F.min("created_at").alias("first_at")), "first-mentions")
    return spread(first, distinct_links(spark, tables_dir))


# The result stated in SQL (DuckDB dialect).

JOB_TOPIC_SPREAD_SQL = """
WITH RECURSIVE firsts AS (
  SELECT person_id, min(created_at) AS first_at FROM person_posts
  WHERE list_has_any(regexp_extract_all(lower(text), '[a-z0-9]+(-[a-z0-9]+)*'), ['covid19', 'covid-19', 'coronavirus', 'pandemic'])
  GROUP BY person_id
), exposed AS (
  SELECT DISTINCT a.person_id, b.person_id AS by_id, b.first_at
  FROM follows f JOIN firsts a ON a.person_id = f.src JOIN firsts b ON b.person_id = f.dst
  WHERE b.first_at < a.first_at
), persons AS (
  SELECT f.person_id, f.first_at, count(e.by_id) AS n_exposed_by,
         first(e.by_id ORDER BY e.first_at DESC, e.by_id) AS source_id
  FROM firsts f LEFT JOIN exposed e USING (person_id) GROUP BY ALL
), chains AS (
  SELECT person_id, person_id AS origin_id, 0 AS depth FROM persons WHERE source_id IS NULL
  UNION ALL
  SELECT p.person_id, c.origin_id, c.depth + 1 FROM chains c JOIN persons p ON p.source_id = c.person_id
)
SELECT person_id, first_at, n_exposed_by, source_id, origin_id, depth FROM persons JOIN chains USING (person_id)
"""
