import datetime
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_decimal
from tidewater.plans import keyed
from tidewater.streaming.sources import KEYED_RECORD_SCHEMA, keyed_record_stream
from tidewater.streaming import upsert
from tidewater.streaming.upsert import KeyedUpsertTable

from .oracle import assert_matches_sql


@pytest.mark.parametrize(
    "text,want",
    [("7", 7.0), (" 7", 7.0), ("7 ", 7.0), ("+4", 4.0), ("-2", -2.0), ("3.5", 3.5), ("1e1", 10.0),
     ("\t12\n", 12.0), ("oops", None), ("", None), (None, None), ("NaN", None), ("Infinity", None),
     ("0x1A", None), ("12abc", None), ("٣", None), ("1e999", None), ("1 2", None)],
)
def test_finite_decimal(spark, text, want):
    got = spark.createDataFrame([(text,)], "v string").select(finite_decimal(F.col("v")).alias("x")).first().x
    assert got == want


CASES = [
    ("parse_keyed_values", keyed.PARSE_KEYED_VALUES_SQL),
    ("bad_keyed_records", keyed.BAD_KEYED_RECORDS_SQL),
    ("keyed_value_stats", keyed.KEYED_VALUE_STATS_SQL),
    ("dedup_keyed_records", keyed.DEDUP_KEYED_RECORDS_SQL),
    ("publish_keyed_records", keyed.PUBLISH_KEYED_RECORDS_SQL),
    ("stream_keyed_source", keyed.STREAM_KEYED_SOURCE_SQL),
    ("running_key_average", keyed.RUNNING_KEY_AVERAGE_SQL),
    ("stream_dedup_key_average", keyed.STREAM_DEDUP_KEY_AVERAGE_SQL),
    ("job_key_averages", keyed.JOB_KEY_AVERAGES_SQL),
    ("per_record_running_average", keyed.PER_RECORD_RUNNING_AVERAGE_SQL),
    ("keyed_upsert_latest", keyed.KEYED_UPSERT_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_keyed_matches_sql(spark, request, name, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(keyed, name)(spark, tables), sql, tables)


def _batch_file(spark, folder, name, rows):
    ts = datetime.datetime(2026, 3, 1)
    full = [(seq, "avg", 0, seq, key, value, ts) for seq, key, value in rows]
    spark.createDataFrame(full, KEYED_RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_equals_batch_across_restarts(spark, scratch):
    """Three batches, each run as a fresh query on the same checkpoint."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    batches = [
        [(0, "a", "2"), (1, "b", "10"), (2, "a", "4")],
        [(3, "a", "9"), (4, "b", "oops")],
        [(5, "b", "0")],
    ]
    expected_tables = [{"a": 3.0, "b": 10.0}, {"a": 5.0, "b": 10.0}, {"a": 5.0, "b": 5.0}]
    expected_records = {(0, "a", 2.0), (1, "b", 10.0), (2, "a", 3.0), (3, "a", 5.0), (5, "b", 5.0)}
    work_avg, work_rec, work_up = (os.path.join(scratch, n) for n in ("avg", "rec", "up"))
    for i, rows in enumerate(batches):
        _batch_file(spark, landing, f"part-{i}", rows)
        source = keyed_record_stream(spark, landing + "/*")
        table = keyed.run_key_averages_job(spark, source, work_avg)
        assert {r.word: r["count"] for r in table.collect()} == expected_tables[i]
        records = keyed.run_per_record_average(spark, source, work_rec)
        latest = keyed.run_keyed_upsert(spark, source, work_up)
    assert {(r.seq, r.key, r.running_avg) for r in records.collect()} == expected_records
    assert {(r.key, r.value, r.seq) for r in latest.collect()} == {("a", "9", 3), ("b", "0", 5)}


def test_upsert_replay_is_harmless(spark, scratch):
    table = KeyedUpsertTable(os.path.join(scratch, "t"), keyed.AVERAGE_SCHEMA, ["key"])
    table.create_if_absent(spark)
    first = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], keyed.AVERAGE_SCHEMA)
    second = spark.createDataFrame([("a", 3.0, 2)], keyed.AVERAGE_SCHEMA)
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    table.write_batch(second, 1)
    table.create_if_absent(spark)
    got = {r.key: (r.avg, r.n) for r in table.latest(spark).collect()}
    assert got == {"a": (3.0, 2), "b": (2.0, 1)}


def test_upsert_reads_one_period_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "PERIOD", 3)
    table = KeyedUpsertTable(os.path.join(scratch, "t"), keyed.AVERAGE_SCHEMA, ["key"])
    table.create_if_absent(spark)
    for k in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:  # batches 3 and 6 begin a period and are replayed
        rows = [("a", float(k), 1)] + ([("b", 9.0, 1)] if k == 1 else [])
        table.add_batch(spark.createDataFrame(rows, keyed.AVERAGE_SCHEMA).withColumn("avg", F.lit(0.0)), k, "n")
    assert {r.key: r.n for r in table.latest(spark).collect()} == {"a": 8, "b": 1}
    folders = {os.path.dirname(f) for f in table.stored_rows(spark).inputFiles()}
    assert len(folders) == 3  # the snapshot and batches 6 and 7


def test_late_records_count_in_running_averages(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _batch_file(spark, landing, "p0", [(1, "a", "4"), (5, "a", "10")])
    work = os.path.join(scratch, "w")
    keyed.run_per_record_average(spark, keyed_record_stream(spark, landing + "/*"), work)
    # A record that comes late, and a copy of an earlier one.
    _batch_file(spark, landing, "p1", [(0, "a", "2"), (5, "a", "10")])
    got = keyed.run_per_record_average(spark, keyed_record_stream(spark, landing + "/*"), work).collect()
    assert sorted((r.seq, r.running_avg) for r in got) == [(0, 2.0), (1, 3.0), (5, 6.5), (5, 6.5)]


def test_job_goes_on_at_an_interval(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _batch_file(spark, landing, "p0", [(0, "a", "2")])
    before = {q.id for q in spark.streams.active}
    with ThreadPoolExecutor(1) as pool:
        stream = keyed_record_stream(spark, landing + "/*")
        job = pool.submit(keyed.run_key_averages_job, spark, stream, os.path.join(scratch, "w"), "1 second")
        while not (running := [q for q in spark.streams.active if q.id not in before]):
            assert not job.done()
            time.sleep(0.1)
        running[0].processAllAvailable()
        _batch_file(spark, landing, "p1", [(1, "a", "4")])
        running[0].processAllAvailable()
        running[0].stop()
        assert [(r.word, r["count"]) for r in job.result().collect()] == [("a", 3.0)]


def test_dedup_stream_counts_redelivery_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _batch_file(spark, landing, "p0", [(0, "a", "2"), (1, "a", "4")])
    # The same record (topic, partition, offset) delivered again in a later file.
    _batch_file(spark, landing, "p1", [(1, "a", "4"), (2, "a", "6")])
    source = keyed_record_stream(spark, landing + "/*", max_files_per_trigger=1)
    got = keyed.run_running_average(spark, source, os.path.join(scratch, "w"), dedup=True).collect()
    assert [(r.key, r.avg, r.n) for r in got] == [("a", 4.0, 3)]
