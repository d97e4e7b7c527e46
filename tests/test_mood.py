"""Sentiment trend, sentiment of followed persons and the stored model."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidewater.plans import mood, posts

from .oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("job_sentiment_trend", mood.JOB_SENTIMENT_TREND_SQL), ("job_followed_sentiment", mood.JOB_FOLLOWED_SENTIMENT_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, name, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(mood, name)(spark, tables), sql, tables)


def test_week_spans_days_without_posts(spark):
    lexicon = spark.createDataFrame([("good", 2), ("bad", -2)], "term string, weight int")
    rows = [(1, 1, "good pandemic"), (1, 1, "good pandemic"), (2, 1, "pandemic"), (3, 7, "bad pandemic"), (4, 8, "pandemic bad"), (5, 20, "pandemic")]
    feed = spark.createDataFrame(
        [(i, datetime(2026, 3, day), "en", text, ("X", "x", "x", "city")) for i, day, text in rows],
        "post_id long, created_at timestamp, lang string, text string, place struct<country:string,country_code:string,full_name:string,place_type:string>",
    )
    got = {r.day.day: (r.n_posts, r.mean_class, round(r.week_mean, 6)) for r in mood.daily_trend(feed, lexicon).collect()}
    assert got == {1: (2, 3.0, 3.0), 7: (1, 0.0, 2.0), 8: (1, 0.0, 0.0), 20: (1, 2.0, 2.0)}


def test_stored_model_is_loaded_for_scoring(spark, sf_mid, scratch):
    spark.conf.set(posts.MODEL_FOLDER, f"{scratch}/model")
    try:
        tested = posts.job_sentiment_model(spark, sf_mid).collect()
        assert len(tested) == len({r.post_id for r in tested}) and all(r.post_id % 5 == 0 for r in tested)
        assert sum(r.label == r.predicted for r in tested) > 0.85 * len(tested)
        # The stored model scores alike, and is what the scoring job uses.
        scored = {r.post_id: r["class"] for r in posts.post_sentiment_model(spark, sf_mid).collect()}
        assert all(scored[r.post_id] == r.predicted for r in tested)
    finally:
        spark.conf.unset(posts.MODEL_FOLDER)
