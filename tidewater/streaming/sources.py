"""Stream sources with declared schemas.

Offline, a log of records is a folder of Parquet files read with the file
stream source (each new file is picked up by the next micro-batch).  On a
cluster with the Kafka connector, :func:`kafka_keyed_stream` reads the same
records from topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

KEYED_RECORD_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("produced_at", TimestampType()),
])

PLACE_SCHEMA = StructType([
    StructField("country", StringType()),
    StructField("country_code", StringType()),
    StructField("full_name", StringType()),
    StructField("place_type", StringType()),
])

POST_SCHEMA = StructType([
    StructField("post_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("user_handle", StringType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
    StructField("place", PLACE_SCHEMA),
])


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of ``folder``, or of the one table ``table`` in it.

    A table may be a single file or a folder of files.  Its path is given as a
    pattern that only it matches, as a plain path can't name a single file.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if table:
        folder = f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def keyed_record_stream(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str] | None = ("avg",),
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keyed records subscribed to ``topics`` (all topics when None), keys and values as text."""
    stream = folder_stream(spark, folder, KEYED_RECORD_SCHEMA, table, max_files_per_trigger)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


def kafka_keyed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The same records read from Kafka topics (needs the spark-sql-kafka connector).

    Kafka's own ``(topic, partition, offset)`` identify a record; its timestamp
    stands in for the producer time.  ``maxOffsetsPerTrigger`` bounds the size of
    each micro-batch, and with it the rows of one key that a batch can hold.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("seq"),
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("produced_at"),
    )


def post_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Posts with a declared schema: text, language and a nullable place struct."""
    return folder_stream(spark, folder, POST_SCHEMA, table, max_files_per_trigger)


def json_post_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Posts arriving as JSON lines, parsed with the same declared schema."""
    return spark.readStream.schema(POST_SCHEMA).json(folder)
