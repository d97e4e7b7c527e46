"""Home timelines: late posts, copies in later batches and restarts give the table that one batch gives."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tidewater.plans import timeline
from tidewater.streaming.sources import folder_stream

from .oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(timeline.job_home_timeline(spark, tables), timeline.JOB_HOME_TIMELINE_SQL, tables)


def test_any_order_and_restarts(spark, scratch):
    rng = random.Random(3)
    posts = [(k, rng.randrange(6), datetime(2026, 1, 1) + timedelta(hours=rng.randrange(20))) for k in range(60)]
    links = sorted({(rng.randrange(12), rng.randrange(7)) for _ in range(40)} | {(k, 1) for k in range(2, 12)})
    links = [(a, b) for a, b in links if a != b]
    follows = spark.createDataFrame(links, "src long, dst long")
    arrived = []
    for part in range(3):
        # Each part repeats some posts of the parts before.
        rows = posts[part::3] + rng.sample(arrived, min(5, len(arrived)))
        arrived += rows
        spark.createDataFrame(rows, timeline.AUTHORED_POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/posts")
        stream = folder_stream(spark, f"{scratch}/posts", timeline.AUTHORED_POST_SCHEMA)
        got = {tuple(r) for r in timeline.run_home_timelines(stream, follows, f"{scratch}/work", length=4).collect()}
        want = set()
        for person in {a for a, _ in links}:
            seen = sorted({(t, i, a) for i, a, t in arrived if (person, a) in links}, reverse=True)[:4]
            want |= {(person, n, i, a, t) for n, (t, i, a) in enumerate(seen, 1)}
        assert got == want


def test_posts_sent_to_followers_are_not_searched_for_copies(spark, monkeypatch, scratch):
    """There are many more of them than posts or links, and links and posts that are there once make no copies."""
    ranked = []
    top = timeline.top_k_per_group
    monkeypatch.setattr(timeline, "top_k_per_group", lambda df, *rest: ranked.append(df._jdf.queryExecution().analyzed().nodeName()) or top(df, *rest))
    rows = [(10, 1, datetime(2020, 1, 1)), (10, 1, datetime(2020, 1, 1)), (11, 1, datetime(2020, 1, 2))]
    spark.createDataFrame(rows, timeline.AUTHORED_POST_SCHEMA).write.parquet(f"{scratch}/posts")
    stream = spark.readStream.schema(timeline.AUTHORED_POST_SCHEMA).parquet(f"{scratch}/posts")
    links = spark.createDataFrame([(2, 1), (3, 1)], "src bigint, dst bigint")
    got = timeline.run_home_timelines(stream, links, f"{scratch}/work").collect()
    assert sorted((r.person_id, r.position, r.post_id) for r in got) == [(2, 1, 11), (2, 2, 10), (3, 1, 11), (3, 2, 10)]
    # The posts of a batch, those sent, and those joined with earlier timelines.
    assert [name in ("Distinct", "Deduplicate") for name in ranked[:3]] == [True, False, True]
