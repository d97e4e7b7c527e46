import os
import random

from tidewater.streaming import runner
from tidewater.streaming.running import running_values
from tidewater.streaming.sources import folder_stream

SCHEMA = "key string, seq long, v double"


def _brute(rows):
    out = set()
    for key, seq, _ in rows:
        vals = [v for k, s, v in rows if k == key and s <= seq]
        out.add((key, seq, round(sum(vals) / len(vals), 9)))
    return out


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_hot_key_spans_partitions(spark):
    rng = random.Random(11)
    # Key "a" holds most records, some keys are null, and some seq values are delivered twice.
    rows = [("a" if rng.random() < 0.8 else rng.choice(["b", "c", None]), s, float(rng.randrange(10))) for s in range(600)]
    rows += rows[:40] + rows[300:340]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, SCHEMA)
    got = [(r.key, r.seq, round(r.avg, 9)) for r in running_values(log, ["key"], "seq", "avg", "v").collect()]
    assert len(got) == len(rows) and set(got) == _brute(rows)
    counts = {(r.key, r.seq): r.n for r in running_values(log, ["key"], "seq", "n").collect()}
    assert counts == {(k, s): sum(1 for x in rows if x[0] == k and x[1] <= s) for k, s, _ in rows}


def test_interval_trigger_keeps_running_until_stopped(spark, scratch):
    from pyspark.sql import functions as F

    from tidewater.streaming.upsert import KeyedUpsertTable

    landing = os.path.join(scratch, "in")
    _write(spark, landing, "p0", [("a", 0, 2.0), ("b", 1, 4.0)])
    table = KeyedUpsertTable(os.path.join(scratch, "t"), spark.createDataFrame([], "key string, total double").schema,
                             ["key"])
    table.create_if_absent(spark)
    stream = folder_stream(spark, landing + "/*", spark.createDataFrame([], SCHEMA).schema)
    totals = stream.groupBy("key").agg(F.sum("v").alias("total"))
    query = runner.start(totals, table.write_batch, os.path.join(scratch, "ck"), "update", interval="1 second")
    try:
        query.processAllAvailable()
        _write(spark, landing, "p1", [("a", 2, 5.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.key: r.total for r in table.latest(spark).collect()} == {"a": 7.0, "b": 4.0}
