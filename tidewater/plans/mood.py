"""Sentiment of posts over time, and between people who follow each other.

A post's class (0 very negative to 4 very positive) is that of :mod:`tidewater.plans.posts`.  Copies of
a post are identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.skew import salted_join
from tidewater.plans.network import distinct_links
from tidewater.plans.posts import ENGLISH, sentence_classes, tracked_english_with_place
from tidewater.session import read_table

WEEK_DAYS = 7


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def _mean(total: str, n: str) -> Column:
    return F.col(total) / F.col(n)


def daily_trend(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per country and day with a tracked English post: their number, mean class and mean over a week.

    The week is the day and the six calendar days before it, whether or not they have posts, and
    each post in it weighs the same.
    """
    places = tracked_english_with_place(posts).where(F.col("place.country").isNotNull()).select(
        "post_id", "text", F.col("place.country").alias("country"), F.to_date("created_at").alias("day")
    )
    classes = sentence_classes(places, lexicon, ["post_id", "country", "day"]).where(F.col("class").isNotNull())
    days = classes.groupBy("country", "day").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("class").alias("total"))
    # One row for each day of a country.
    week = Window.partitionBy("country").orderBy(F.unix_date("day")).rangeBetween(1 - WEEK_DAYS, 0)
    return days.select(
        "country", "day", "n_posts", _mean("total", "n_posts").alias("mean_class"),
        (F.sum("total").over(week) / F.sum("n_posts").over(week)).alias("week_mean"),
    )


def job_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment of English posts on the pandemic for each country, with a seven-day mean."""
    return daily_trend(read_table(spark, tables_dir, "posts"), _lexicon(spark, tables_dir))


def followed_sentiment(posts: DataFrame, links: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean class of what each person posts, beside that of the persons they follow.

    ``posts`` has ``post_id, person_id, lang, text``; ``links(src, dst)`` holds each pair of
    different persons once.  Posts are added up per author before they meet the links.
    """
    english = posts.where((F.col("lang") == ENGLISH) & F.col("person_id").isNotNull())
    classes = sentence_classes(english, lexicon, ["post_id", "person_id"]).where(F.col("class").isNotNull())
    authors = classes.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"), F.sum("class").alias("total")).cache()
    followed = salted_join(links, authors.withColumnRenamed("person_id", "dst"), "dst").groupBy(F.col("src").alias("person_id")).agg(
        F.count(F.lit(1)).alias("n_followed"), F.sum("n").alias("followed_posts"), F.sum("total").alias("followed_total")
    )
    return followed.join(authors, "person_id", "left").select(
        "person_id", "n_followed", "followed_posts", _mean("followed_total", "followed_posts").alias("followed_mean"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("own_posts"), _mean("total", "n").alias("own_mean"),
    )


def job_followed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of each person's posts against that of the people they follow."""
    posts = read_table(spark, tables_dir, "person_posts")
    return followed_sentiment(posts, distinct_links(spark, tables_dir), _lexicon(spark, tables_dir))


# The results stated in SQL (DuckDB dialect).

_CLASSES_SQL = r"""
, s AS (
  SELECT *, regexp_extract_all(lower(regexp_extract(text, '^[^.!?]*')), '[a-z0-9]+(?:-[a-z0-9]+)*') AS words FROM p
), c AS (
  SELECT *, least(greatest(2 + coalesce((SELECT sum(weight) FROM lexicon, unnest(words) u(w) WHERE term = w), 0), 0), 4) AS class
  FROM s WHERE len(words) > 0
)
"""

JOB_SENTIMENT_TREND_SQL = r"""
WITH p AS (
  SELECT DISTINCT post_id, text, place.country AS country, CAST(created_at AS DATE) AS day FROM posts
  WHERE lang = 'en' AND place.country IS NOT NULL AND list_has_any(
    regexp_extract_all(lower(text), '[a-z0-9]+(?:-[a-z0-9]+)*'), ['covid19', 'covid-19', 'coronavirus', 'pandemic'])
)""" + _CLASSES_SQL + """
SELECT country, day, count(*) AS n_posts, avg(class) AS mean_class,
       (SELECT avg(class) FROM c w WHERE w.country = c.country AND w.day BETWEEN c.day - 6 AND c.day) AS week_mean
FROM c GROUP BY country, day
"""

JOB_FOLLOWED_SENTIMENT_SQL = """
WITH p AS (SELECT DISTINCT post_id, person_id, text FROM person_posts WHERE lang = 'en')""" + _CLASSES_SQL + """
, f AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst)
SELECT src AS person_id, count(DISTINCT dst) AS n_followed, count(*) AS followed_posts, avg(class) AS followed_mean,
       (SELECT count(*) FROM c o WHERE o.person_id = src) AS own_posts,
       (SELECT avg(class) FROM c o WHERE o.person_id = src) AS own_mean
FROM f JOIN c ON c.person_id = f.dst GROUP BY src
"""
