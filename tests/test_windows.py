"""Windowed averages: any order and any batches, late records, freed state and repeated batches."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tidewater.plans import keyed
from tidewater.streaming.sources import KEYED_RECORD_SCHEMA, keyed_record_stream
from tidewater.streaming.windows import WindowTotals

from .oracle import assert_matches_sql

START = datetime(2026, 3, 1)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(keyed.windowed_key_averages(spark, tables), keyed.WINDOWED_KEY_AVERAGES_SQL, tables)


def _records(n: int = 60) -> list[tuple[str, datetime, float]]:
    rng = random.Random(5)
    return [(rng.choice("ab"), START + timedelta(minutes=17 * k), float(rng.randrange(9))) for k in range(n)]


def _expected(rows) -> dict:
    windows = defaultdict(list)
    for key, at, value in rows:
        windows[key, at.replace(minute=0)].append(value)
    return {k: (len(v), round(sum(v) / len(v), 9)) for k, v in windows.items()}


def _found(spark, table: WindowTotals) -> dict:
    return {(r.key, r.window_start): (r.n, round(r.avg, 9)) for r in table.averages(spark).collect()}


@pytest.mark.parametrize("batches,shuffled", [(1, False), (4, False), (4, True), (7, True)])
def test_order_and_batches_do_not_matter(spark, scratch, batches, shuffled):
    rows = _records()
    if shuffled:
        random.Random(batches).shuffle(rows)
    table = WindowTotals(f"{scratch}/t")
    table.create_if_absent(spark)
    for k in range(batches):
        table.write_batch(spark.createDataFrame(rows[k::batches] if shuffled else rows[k * len(rows) // batches : (k + 1) * len(rows) // batches], "key string, at timestamp, value double"), k)
    assert _found(spark, table) == _expected(rows)


def test_late_rows_correct_windows_that_left_the_state(spark, scratch):
    schema = "key string, at timestamp, value double"
    table = WindowTotals(f"{scratch}/t", delay="2 hours")
    table.create_if_absent(spark)
    batches = [
        [("a", START, 1.0), ("a", START + timedelta(hours=9), 4.0)],
        [("a", START + timedelta(hours=10), 5.0)],
        [("a", START + timedelta(minutes=5), 3.0)],
    ]
    for k, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, schema), k)
        if k:
            # The watermark is 7:00, so the first window is gone, and stays gone when a late row comes.
            assert {r.window_start for r in table.open_windows(spark).collect()} == {START + timedelta(hours=h) for h in (9, 10)}
    everything = sum(batches, [])
    assert _found(spark, table) == _expected(everything)
    # A batch that runs again changes nothing.
    table.write_batch(spark.createDataFrame(batches[2], schema), 2)
    assert _found(spark, table) == _expected(everything)


def test_restarts_neither_lose_nor_repeat_records(spark, scratch):
    rows = _records(30)
    random.Random(1).shuffle(rows)
    for k in range(3):
        part = [(i, "avg", 0, i, *(r[0], str(r[2]), r[1])) for i, r in enumerate(rows) if i % 3 == k]
        spark.createDataFrame(part, KEYED_RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part-{k}")
        got = keyed.run_windowed_averages(spark, keyed_record_stream(spark, f"{scratch}/in/*"), f"{scratch}/work")
    assert {(r.key, r.window_start): (r.n, round(r.avg, 9)) for r in got.collect()} == _expected(rows)


def test_empty_table(spark, scratch):
    table = WindowTotals(f"{scratch}/t")
    table.create_if_absent(spark)
    table.write_batch(spark.createDataFrame([], "key string, at timestamp, value double"), 0)
    assert table.averages(spark).collect() == []
