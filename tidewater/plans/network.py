"""Jobs over the follower graph as a whole: who has influence, and whom to follow next.

Edges are the rows of ``follows(src, dst)``: ``src`` follows ``dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.influence import influence
from tidewater.operators.paths import two_step_paths
from tidewater.operators.topk import top_k_per_group
from tidewater.plans.social import vertex_ids
from tidewater.session import materialize, read_table

RECOMMENDED = 10


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` once for each pair of different persons, stored for repeated use."""
    rows = read_table(spark, tables_dir, "follows").select("src", "dst").where(F.col("src") != F.col("dst"))
    return materialize(rows.distinct(), "links")


def job_person_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every person, where a follower counts for more the more influential they are."""
    edges = read_table(spark, tables_dir, "follows").select("src", "dst")
    return influence(vertex_ids(spark, tables_dir), edges)


def recommend(links: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` persons each one has most paths to, over someone they follow, and doesn't follow yet.

    ``links(src, dst)`` holds each pair of different persons once.  Links already made take part
    in the count as marks, so that they are left out without another shuffle of all paths.
    """
    paths = two_step_paths(links).where(F.col("src") != F.col("dst")).select("*", F.lit(1).alias("path"))
    counted = paths.unionByName(links.select("src", "dst", F.lit(None).cast("int").alias("path"))).groupBy("src", "dst").agg(
        F.count("path").alias("paths"), F.count_if(F.col("path").isNull()).alias("followed")
    )
    ranked = top_k_per_group(counted.where("followed = 0"), ["src"], [F.col("paths").desc(), F.col("dst").asc()], k)
    return ranked.select(F.col("src").alias("person_id"), F.col("dst").alias("recommended_id"), "paths", "position")


def follower_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each person may want to follow next: followed by most of those they follow."""
    return recommend(distinct_links(spark, tables_dir))


# The results stated in SQL (DuckDB dialect) over ``follows``.

FOLLOWER_RECOMMENDATIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src, b.dst, count(*) AS paths FROM f a JOIN f b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)
SELECT src AS person_id, dst AS recommended_id, paths,
       CAST(row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst) AS INTEGER) AS position
FROM c ANTI JOIN f USING (src, dst) QUALIFY position <= 10
"""
