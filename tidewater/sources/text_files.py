"""Plain-text sources: lines, numbered lines, tab-separated catalogues, dictionary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tidewater.sources.catalog import parse_dictionary


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); files are split across tasks at line boundaries."""
    return spark.read.text(path)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(id, value)``: every line with its zero-based position (part files by number, others in path order).

    A text scan has no row index, so rows are numbered within each input split
    (``monotonically_increasing_id`` counts rows within a partition, and a
    split's rows are contiguous in it), and each split adds the number of lines
    in the splits before it.  Only the per-split counts, one row per split, are
    ranked in a window.  That table grows with the number of splits, so it is
    not forced into a broadcast: adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and joins it by key otherwise.
    """
    rows = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    splits = rows.groupBy("file", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first")
    )
    # As text, part-100000 would come before part-99999.
    part = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    before = Window.orderBy(part, "file", "start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "start", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    numbered = rows.join(offsets, ["file", "start"])
    return numbered.select((F.col("offset") + F.col("row") - F.col("first")).alias("id"), "value")


CATALOGUE_SCHEMA = StructType([
    StructField("song_id", LongType()), StructField("title", StringType()), StructField("artist", StringType()),
])


def scan_delimited_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``id, title, artist`` lines without header or quoting; tags start empty."""
    songs = spark.read.csv(path, sep="\t", quote="", escape="", header=False, schema=CATALOGUE_SCHEMA, mode="PERMISSIVE")
    return songs.withColumn("tags", F.array().cast("array<string>"))


def scan_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``(tag_id, name)`` from a text file of ``ID, name`` lines; a later line wins for a repeated id."""
    lines = number_lines(spark, path).select(F.col("id").alias("line_no"), F.col("value").alias("line"))
    return parse_dictionary(lines)
