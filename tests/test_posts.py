import datetime
import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import first_sentence, sentiment_label, tokens
from tidewater.plans import posts
from tidewater.streaming.sources import POST_SCHEMA, post_stream

from .oracle import assert_matches_sql

WEIGHTS = {"good": 1, "great": 2, "bad": -1, "awful": -2}


def _lexicon(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "term string, weight int")


def _post_rows(rows, start=0):
    ts = datetime.datetime(2026, 3, 1)
    out = []
    for i, (text, lang, country) in enumerate(rows, start):
        place = None if country is None else (country, None, None, None)
        out.append((i, ts, "someone", lang, text, place))
    return out


# Posts made up for the test.
GOLDEN = [
    ("Great pandemic news. Awful weather.", "en", "Sweden"),
    ("bad awful PANDEMIC", "en", "Sweden"),
    ("pandemic update", "en", "Kenya"),
    ("good pandemic news", "en", None),
    ("good pandemic", "fr", "France"),
    ("good morning", "en", "Kenya"),
    ("#COVID19 is bad", "en-gb", "Kenya"),
    ("post-pandemic covid-19-related fine", "en", "Kenya"),
]


def test_tokens_and_first_sentence(spark):
    df = spark.createDataFrame([("#COVID19 and covid-19, post-pandemic! x",), (None,), ("\nA. B",)], "t string")
    got = df.select(tokens(F.col("t")).alias("k"), first_sentence(F.col("t")).alias("s")).collect()
    assert got[0].k == ["covid19", "and", "covid-19", "post-pandemic", "x"]
    assert got[0].s == "#COVID19 and covid-19, post-pandemic"
    assert got[1].k is None and got[2].s == "\nA"


def test_golden_classes(spark):
    df = spark.createDataFrame(_post_rows(GOLDEN), POST_SCHEMA)
    scored = posts.sentence_classes(posts.tracked_english_with_place(df), _lexicon(spark))
    got = {r.sentence: r["class"] for r in scored.collect()}
    assert got == {"Great pandemic news": 4, "bad awful PANDEMIC": 0, "pandemic update": 2}
    labels = spark.range(6).select(sentiment_label(F.when(F.col("id") < 5, F.col("id").cast("int"))).alias("l"))
    assert [r.l for r in labels.collect()] == [
        "Very Negative", "Negative", "Neutral", "Positive", "Very Positive", "None"]


def test_class_null_without_tokens(spark):
    df = spark.createDataFrame([(1, "..."), (2, ""), (3, None), (4, "!good"), (5, "good"), (5, "good")], "post_id long, text string")
    got = posts.each_copy(posts.sentence_classes(df, _lexicon(spark))).collect()
    assert sorted((r.post_id, r["class"]) for r in got) == [(1, None), (2, None), (3, None), (4, None), (5, 3), (5, 3)]


def test_stream_counts_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    batches = [GOLDEN[:3], GOLDEN[3:], [("great pandemic", "en", "Kenya"), GOLDEN[2]]]
    start = 0
    for i, rows in enumerate(batches):
        spark.createDataFrame(_post_rows(rows, start), POST_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"b{i}"))
        start += len(rows)
        table = posts.run_country_sentiment_job(spark, post_stream(spark, landing + "/*"), _lexicon(spark), os.path.join(scratch, "job"))
    got = {r.country: (r.sentiment, r["count"]) for r in table.collect()}
    assert got == {"Sweden4": ("Very Positive", 1), "Sweden0": ("Very Negative", 1),
                   "Kenya2": ("Neutral", 2), "Kenya4": ("Very Positive", 1)}


def test_model_beats_majority_on_held_out(spark, sf_mid):
    raw = spark.read.parquet(os.path.join(sf_mid, "posts.parquet")).dropDuplicates(["post_id"])
    lexicon = spark.read.parquet(os.path.join(sf_mid, "lexicon.parquet"))
    labelled = posts.sentence_classes(raw, lexicon).where(F.col("class").isNotNull()).select(
        "post_id", "sentence", F.col("class").cast("double").alias("label")).cache()
    train, test = labelled.randomSplit([0.8, 0.2], seed=3)
    model = posts.train_sentiment_model(train)
    scored = model.transform(test)
    acc = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc >= majority


CASES = [
    ("posts_matching_terms", posts.POSTS_MATCHING_TERMS_SQL),
    ("tracked_english_posts", posts.TRACKED_ENGLISH_POSTS_SQL),
    ("post_sentiment_class", posts.POST_SENTIMENT_CLASS_SQL),
    ("stream_post_source", posts.STREAM_POST_SOURCE_SQL),
    ("country_sentiment_counts", posts.COUNTRY_SENTIMENT_COUNTS_SQL),
    ("stream_dedup_country_sentiment", posts.STREAM_DEDUP_COUNTRY_SENTIMENT_SQL),
    ("job_country_sentiment", posts.JOB_COUNTRY_SENTIMENT_SQL),
    ("per_record_sentiment_count", posts.PER_RECORD_SENTIMENT_COUNT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_posts_match_sql(spark, request, name, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(posts, name)(spark, tables), sql, tables)


def test_model_query_covers_every_post(spark, sf_small):
    got = posts.post_sentiment_model(spark, sf_small)
    n_posts = spark.read.parquet(os.path.join(sf_small, "posts.parquet")).count()
    assert got.count() == n_posts
    assert got.where(F.col("class").isNotNull()).select(F.min("class"), F.max("class")).first()[1] <= 4


def test_dedup_counts_post_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    first = _post_rows([("good pandemic news", "en", "Kenya"), ("bad pandemic", "en", "Kenya")])
    spark.createDataFrame(first, POST_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b0"))
    posts.run_country_counts(spark, post_stream(spark, landing + "/*"), _lexicon(spark), os.path.join(scratch, "w"), dedup=True)
    # The first post delivered again, plus a new one, after a restart.
    again = [first[0]] + _post_rows([("great pandemic", "en", "Kenya")], start=5)
    spark.createDataFrame(again, POST_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    got = posts.run_country_counts(spark, post_stream(spark, landing + "/*"), _lexicon(spark), os.path.join(scratch, "w"), dedup=True)
    assert {(r.country, r["class"]): r["count"] for r in got.collect()} == {
        ("Kenya", 3): 1, ("Kenya", 1): 1, ("Kenya", 4): 1}


def test_json_post_stream_reads_declared_schema(spark, scratch):
    from tidewater.streaming import runner
    from tidewater.streaming.sources import json_post_stream

    folder = os.path.join(scratch, "json")
    spark.createDataFrame(_post_rows(GOLDEN[:3]), POST_SCHEMA).coalesce(1).write.json(folder)
    rows = []
    stream = json_post_stream(spark, folder).select("post_id", "lang", F.col("place.country").alias("country"))
    runner.run(stream, lambda df, _: rows.extend(df.collect()), os.path.join(scratch, "ck"), "append")
    assert sorted((r.post_id, r.lang, r.country) for r in rows) == [(0, "en", "Sweden"), (1, "en", "Sweden"),
                                                                     (2, "en", "Kenya")]
