"""Chains of sources, against plain versions."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tidewater.operators.chains import ChainsDidNotEnd, chain_ends
from tidewater.operators.skew import SkewSettings
from tidewater.plans import spread

from .oracle import assert_matches_sql


@pytest.mark.parametrize("hot_rows", [500_000, 3])
def test_chains_of_any_length(spark, hot_rows):
    nexts = {k: k - 1 if k else None for k in range(70)} | {k: 69 for k in range(100, 140)} | {200: None, 201: 200}
    got = chain_ends(spark.createDataFrame(list(nexts.items()), "id long, next long"), settings=SkewSettings(hot_rows=hot_rows, rows_per_salt=2))
    want = {(k, 0, k) for k in range(70)} | {(k, 0, 70) for k in range(100, 140)} | {(200, 200, 0), (201, 200, 1)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(nexts) and set(rows) == want


def test_a_circle_is_an_error(spark):
    with pytest.raises(ChainsDidNotEnd):
        chain_ends(spark.createDataFrame([(1, 2), (2, 1), (3, None)], "id long, next long"), max_rounds=3).collect()


def test_source_is_the_latest_before(spark):
    at = lambda h: datetime(2026, 3, 1) + timedelta(hours=h)
    first = spark.createDataFrame([(1, at(0)), (2, at(5)), (3, at(5)), (4, at(6)), (5, at(6)), (6, at(9))], "person_id long, first_at timestamp")
    links = spark.createDataFrame([(4, 3), (4, 2), (4, 1), (4, 5), (2, 1), (3, 2), (6, 9), (9, 1), (1, 6), (6, 4)], "src long, dst long")
    got = {r.person_id: (r.n_exposed_by, r.source_id, r.origin_id, r.depth) for r in spread.spread(first, links).collect()}
    assert got == {1: (0, None, 1, 0), 2: (1, 1, 1, 1), 3: (0, None, 3, 0), 4: (3, 2, 1, 2), 5: (0, None, 5, 0), 6: (1, 4, 1, 3)}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(spread.job_topic_spread(spark, tables), spread.JOB_TOPIC_SPREAD_SQL, tables)
