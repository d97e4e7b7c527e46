"""Jobs over a log of keyed records ``kv_records(seq, topic, partition, offset, key, value, produced_at)``.

A record counts towards averages when its key is not null and its value,
trimmed of ASCII white space, is a finite decimal numeral.  Keys compare
exactly (case and spaces matter).  A record is identified by
``(topic, partition, offset)``; redelivered copies are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from tidewater.functions.numbers import finite_decimal
from tidewater.session import read_table, run_dir
from tidewater.sinks.keyed_records import publish_records, read_records
from tidewater.sinks.tables import write_and_read, write_quarantine
from tidewater.streaming import runner
from tidewater.streaming.sources import keyed_record_stream
from tidewater.streaming.running import running_values
from tidewater.streaming.upsert import AppendTable, KeyedUpsertTable
from tidewater.streaming.windows import WindowTotals

TOPIC = "avg"
RECORD_ID = ["topic", "partition", "offset"]


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``kv_records`` as a stream of its ``avg`` topic."""
    return keyed_record_stream(spark, tables_dir, (TOPIC,), "kv_records.parquet")


def with_number(records: DataFrame) -> DataFrame:
    """Add ``number``: the parsed value, null when the value is not a finite decimal."""
    return records.withColumn("number", finite_decimal(F.col("value")))


def usable(records: DataFrame) -> DataFrame:
    """Records with a key and a parsable value, with the value parsed as ``number``."""
    return with_number(records.where(F.col("key").isNotNull())).where(F.col("number").isNotNull())


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_records")


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).where(F.col("topic") == TOPIC)


# ---------------------------------------------------------------- batch jobs

def parse_keyed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable record: its key and value as the double it denotes."""
    return usable(_topic(spark, tables_dir)).select("seq", "key", F.col("number").alias("value"))


def bad_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the averaging job cannot use, stored in a quarantine table with the reason."""
    rows = with_number(_topic(spark, tables_dir))
    reason = F.when(F.col("key").isNull(), F.lit("null_key")).when(F.col("number").isNull(), F.lit("bad_value"))
    rejected = rows.select("seq", "partition", "offset", "key", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return write_quarantine(rejected, f"{run_dir(spark, 'bad_keyed_records')}/rejects")


def keyed_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: row count, valid and malformed values, and the range, sum and mean of valid values."""
    rows = with_number(_topic(spark, tables_dir).where(F.col("key").isNotNull()))
    valid = F.col("number").isNotNull()
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("number").alias("n_valid"),
        F.count_if(~valid).alias("n_bad"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.sum("number").alias("sum_value"),
        F.avg("number").alias("avg_value"),
    )


def dedup_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged record, redelivered copies removed, stored as a table."""
    distinct = _records(spark, tables_dir).dropDuplicates(RECORD_ID).select(
        "topic", "partition", "offset", "seq", "key", "value", "produced_at"
    )
    return write_and_read(distinct, f"{run_dir(spark, 'dedup_keyed_records')}/records")


def publish_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every record's key and value to a keyed sink and read the sink back."""
    target = f"{run_dir(spark, 'publish_keyed_records')}/records"
    publish_records(_records(spark, tables_dir).select("key", "value"), target)
    return read_records(spark, target)


# ---------------------------------------------------------------- streaming jobs
#
# Each ``run_`` function takes any stream with the columns of ``kv_records``, be it a folder
# or Kafka topics, and a folder ``work`` for its table and checkpoint.  It returns when all that
# is available is processed; with an ``interval`` it goes on until the query is stopped.

SOURCE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("key", StringType()), StructField("value", StringType()),
])

AVERAGE_SCHEMA = StructType([
    StructField("key", StringType()), StructField("avg", DoubleType()), StructField("n", LongType()),
])

RESULT_TABLE_SCHEMA = StructType([StructField("word", StringType()), StructField("count", FloatType())])

NUMBER_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("key", StringType()), StructField("number", DoubleType()),
])

LATEST_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()), StructField("seq", LongType()),
])


def run_source_capture(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """Subscribe to the topic and keep every record, repeats included."""
    table = AppendTable(f"{work}/records", SOURCE_SCHEMA)
    table.create_if_absent(spark)
    runner.run(stream, table.write_batch, f"{work}/checkpoint", "append", interval)
    return table.rows(spark)


def stream_keyed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the ``avg`` topic read as a stream with a declared schema."""
    return run_source_capture(spark, record_stream(spark, tables_dir), run_dir(spark, "stream_keyed_source"))


def _average_per_key(records: DataFrame) -> DataFrame:
    return records.groupBy("key").agg(
        F.avg("number").alias("avg"), F.count(F.lit(1)).alias("n")
    )


def run_running_average(
    spark: SparkSession, stream: DataFrame, work: str, dedup: bool = False, watermark: str | None = None, interval: str | None = None
) -> DataFrame:
    """All-time average per key, kept in the state store across batches and restarts.

    With ``dedup`` a record's redeliveries count once.  Without ``watermark`` the
    ids of all usable records stay in state (exact for any lateness); with one,
    state older than the watermark is dropped, and so are records arriving later.
    """
    records = usable(stream)
    if dedup:
        if watermark:
            records = records.withWatermark("produced_at", watermark).dropDuplicatesWithinWatermark(RECORD_ID)
        else:
            records = records.dropDuplicates(RECORD_ID)
    table = KeyedUpsertTable(f"{work}/table", AVERAGE_SCHEMA, ["key"])
    table.create_if_absent(spark)
    runner.run(_average_per_key(records), table.write_batch, f"{work}/checkpoint", interval=interval)
    return table.latest(spark)


def running_key_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time average and count of usable values per key over the record stream."""
    return run_running_average(spark, record_stream(spark, tables_dir), run_dir(spark, "running_key_average"))


def stream_dedup_key_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time average per key, each logged record counted once despite redelivery."""
    return run_running_average(
        spark, record_stream(spark, tables_dir), run_dir(spark, "stream_dedup_key_average"), dedup=True
    )


def run_key_averages_job(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """Maintain the result table ``(word, count)`` holding each key's average as a float.

    The table is created if absent (existing rows stay); after every batch the
    changed keys are upserted; state and offsets are checkpointed, so a restart
    resumes without missing or double counting records.
    """
    table = KeyedUpsertTable(f"{work}/averages", RESULT_TABLE_SCHEMA, ["word"])
    table.create_if_absent(spark)
    averages = _average_per_key(usable(stream)).select(
        F.col("key").alias("word"), F.col("avg").cast("float").alias("count")
    )
    runner.run(averages, table.write_batch, f"{work}/checkpoint", interval=interval)
    return table.latest(spark)


def job_key_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result table of per-key averages maintained from the ``avg`` topic."""
    return run_key_averages_job(spark, record_stream(spark, tables_dir), run_dir(spark, "job_key_averages"))


def run_per_record_average(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """For every usable record, the average of its key's values up to its seq.

    The stream is stored as a log, and the averages are computed over all of it.
    Late records therefore count, and copies with equal seq get equal averages.
    """
    log = AppendTable(f"{work}/log", NUMBER_SCHEMA)
    log.create_if_absent(spark)
    runner.run(usable(stream).select("seq", "key", "number"), log.write_batch, f"{work}/checkpoint", "append", interval)
    averages = running_values(log.rows(spark), ["key"], "seq", "running_avg", "number")
    return averages.select("seq", "key", "running_avg")


def per_record_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable record with its key's running average."""
    return run_per_record_average(spark, record_stream(spark, tables_dir), run_dir(spark, "per_record_running_average"))


def run_keyed_upsert(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """Upsert each batch by key so the record with the greatest seq per key survives.

    Each batch is first reduced to one row per key; replaying a batch rewrites
    the same rows, so it is harmless.
    """
    table = KeyedUpsertTable(f"{work}/table", LATEST_SCHEMA, ["key"], order="seq")
    table.create_if_absent(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("key").agg(
            F.max_by(F.struct("value", "seq"), F.col("seq")).alias("row")
        ).select("key", "row.value", "row.seq")
        table.write_batch(newest, batch_id)

    records = stream.where(F.col("key").isNotNull()).select("key", "value", "seq")
    runner.run(records, upsert, f"{work}/checkpoint", "append", interval)
    return table.latest(spark)


def keyed_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record (greatest seq) per key of the ``avg`` topic, kept by upserts."""
    return run_keyed_upsert(spark, record_stream(spark, tables_dir), run_dir(spark, "keyed_upsert_latest"))


def run_windowed_averages(
    spark: SparkSession, stream: DataFrame, work: str, width: str = "1 hour", delay: str = "2 hours", interval: str | None = None
) -> DataFrame:
    """Average and count per key and window of ``produced_at``.

    Totals of a window leave the state when the watermark, ``delay`` behind the latest
    record, has passed its end.  Records that arrive later still correct the result.
    """
    table = WindowTotals(f"{work}/windows", width, delay)
    table.create_if_absent(spark)
    records = usable(stream).select("key", F.col("produced_at").alias("at"), F.col("number").alias("value"))
    runner.run(records, table.write_batch, f"{work}/checkpoint", "append", interval)
    return table.averages(spark).select("key", "window_start", "n", "avg")


def windowed_key_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average value per key and UTC hour in which the records were produced."""
    return run_windowed_averages(spark, record_stream(spark, tables_dir), run_dir(spark, "windowed_key_averages"))


# The results stated in SQL (DuckDB dialect) over ``kv_records``.

_NUMBERED_SQL = r"""
WITH r AS (
  SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tv
  FROM kv_records WHERE topic = 'avg'
), n AS (
  SELECT *, CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(tv AS DOUBLE))
                 THEN TRY_CAST(tv AS DOUBLE) END AS number
  FROM r
), usable AS (
  SELECT * FROM n WHERE key IS NOT NULL AND number IS NOT NULL
)
"""

PARSE_KEYED_VALUES_SQL = _NUMBERED_SQL + "SELECT seq, key, number AS value FROM usable"

BAD_KEYED_RECORDS_SQL = _NUMBERED_SQL + """
SELECT seq, partition, "offset", key, value,
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'bad_value' END AS reason
FROM n WHERE key IS NULL OR number IS NULL
"""

KEYED_VALUE_STATS_SQL = _NUMBERED_SQL + """
SELECT key, count(*) AS n_rows, count(number) AS n_valid, count(*) - count(number) AS n_bad,
       min(number) AS min_value, max(number) AS max_value, sum(number) AS sum_value,
       avg(number) AS avg_value
FROM n WHERE key IS NOT NULL GROUP BY key
"""

DEDUP_KEYED_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", seq, key, value, produced_at FROM kv_records
"""

PUBLISH_KEYED_RECORDS_SQL = "SELECT key, value FROM kv_records"

STREAM_KEYED_SOURCE_SQL = """
SELECT seq, partition, "offset", key, value FROM kv_records WHERE topic = 'avg'
"""

RUNNING_KEY_AVERAGE_SQL = _NUMBERED_SQL + """
SELECT key, avg(number) AS avg, count(*) AS n FROM usable GROUP BY key
"""

STREAM_DEDUP_KEY_AVERAGE_SQL = _NUMBERED_SQL + """
SELECT key, avg(number) AS avg, count(*) AS n
FROM (SELECT DISTINCT topic, partition, "offset", key, number FROM usable) d GROUP BY key
"""

JOB_KEY_AVERAGES_SQL = _NUMBERED_SQL + """
SELECT key AS word, CAST(avg(number) AS FLOAT) AS count FROM usable GROUP BY key
"""

PER_RECORD_RUNNING_AVERAGE_SQL = _NUMBERED_SQL + """
SELECT seq, key, avg(number) OVER (PARTITION BY key ORDER BY seq
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM usable
"""

KEYED_UPSERT_LATEST_SQL = """
SELECT key, value, seq FROM (
  SELECT key, value, seq, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM kv_records WHERE topic = 'avg' AND key IS NOT NULL) t
WHERE rn = 1
"""

WINDOWED_KEY_AVERAGES_SQL = _NUMBERED_SQL + """
SELECT key, date_trunc('hour', produced_at) AS window_start, count(*) AS n, avg(number) AS avg
FROM usable GROUP BY ALL
"""
