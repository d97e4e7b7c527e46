"""Publishing key/value text pairs as keyed records.

Records carry binary key and value, the layout of a message topic.  With the
Kafka connector on the classpath the records go to a topic; otherwise (and in
tests) they go to a folder in the same layout, from which they read back the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_records(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``df``'s ``key`` and ``value`` columns, one record per row.

    ``fmt="kafka"`` takes ``target`` as the topic and needs
    ``kafka.bootstrap.servers`` in ``options``; any file format takes a folder.
    """
    records = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = records.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").format(fmt).save(target)


def read_records(
    spark: SparkSession, target: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read published records back with key and value as text."""
    reader = spark.read.options(**(options or {}))
    if fmt == "kafka":
        raw = reader.format("kafka").option("subscribe", target).load()
    else:
        raw = reader.format(fmt).schema("key binary, value binary").load(target)
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
