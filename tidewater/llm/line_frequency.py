"""Quality rules on words, and on lines that many documents of a host share.

Base rules reject a text with under 50 words, or with more than half of its words
in three-word windows that it repeats.  Then lines are normalised (lower case,
digits as 0, outer spaces dropped) and hashed, and for each host the distinct
texts with a line are counted.  Lines found in more than ``SHARE`` percent of the
host's distinct texts go, if that is more than ``most_texts`` texts: in a few texts
a line can come up by chance.  A document is rejected if that takes more than half
of its characters.  Exact copies of a text count once, so having copies rejects no
text.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import with_value
from tidewater.session import materialize, read_table

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: Percent of a host's distinct texts that may share a line.
SHARE = 5


def _blank(text: Column) -> Column:
    return F.translate(text, _SPACES[1:], " " * (len(_SPACES) - 1))


def line_hash(line: Column) -> Column:
    """Hash of a normalised line."""
    return F.xxhash64(F.lower(F.trim(F.translate(line, "123456789" + _SPACES[1:], "0" * 9 + " " * 5))))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that an array of words holds at least twice."""

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def in_order(placed: Column) -> Column:
        """Equal windows lie next to each other in ``placed``; count the words under those that do."""
        again = F.filter(
            placed,
            lambda p, k: F.coalesce(p["w"] == F.get(placed, k - 1)["w"], F.lit(False))
            | F.coalesce(p["w"] == F.get(placed, k + 1)["w"], F.lit(False)),
        )
        return with_value(F.sort_array(F.transform(again, lambda p: p["k"])), covered)

    def from_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, k: F.struct(w.alias("w"), k.alias("k"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(with_value(placed, in_order))

    def from_words(own: Column) -> Column:
        first = F.slice(own, F.lit(1), F.greatest(F.size(own) - (WINDOW - 1), F.lit(0)))
        rest = [lambda k, n=n: F.get(own, k + n) for n in range(1, WINDOW)]
        return with_value(F.transform(first, lambda w, k: F.xxhash64(w, *[r(k) for r in rest])), from_windows)

    return with_value(words, from_words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Base statistics of each row of ``docs(doc_id, text, source)``, with its host, text hash and lines.

    A null text has no words; a null source is a host of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(_blank(text), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.trim(_blank(s))) > 0)
    return docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_hash"),
        with_value(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).cast("bigint").alias("again"))).alias("w"),
        F.length(F.translate(text, _SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        with_value(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("n_dup_lines"),
        F.transform(lines, lambda s: F.struct(line_hash(s).alias("line"), F.length(s).alias("chars"))).alias("lines"),
    ).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", "text_hash", F.col("w.n").alias("n_words"),
        "word_chars", "n_symbols", "n_dup_lines", F.col("w.again").alias("n_repeat_words"), "lines",
    )


def judge_documents(docs: DataFrame, most_texts: int = 5) -> DataFrame:
    """Base statistics of every row with ``base_failed``, ``kept`` and the hashes of its ``frequent_lines``.

    Up to ``most_texts`` texts may share a line on any host, however small.
    """
    rows = materialize(text_statistics(docs), "line-frequency")
    lines = rows.select("host", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line"))
    shared = lines.distinct().groupBy("host", "line").count().where(F.col("count") > most_texts)
    hosts = rows.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    frequent = shared.join(hosts, "host").where(100 * F.col("count") > SHARE * F.col("texts")).select("host", "line")
    found = rows.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.*").join(frequent, ["host", "line"])
    lost = found.groupBy("row").agg(F.sum("chars").alias("lost"), F.collect_set("line").alias("frequent_lines"))
    chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda n, s: n + s["chars"])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        rows.join(lost, "row", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (2 * F.coalesce("lost", F.lit(0)) <= chars))
        .drop("row", "lines", "lost")
    )


def clean_documents(docs: DataFrame, most_texts: int = 5) -> DataFrame:
    """The kept rows of ``docs`` without their frequent lines; other columns as they were."""
    verdicts = judge_documents(docs, most_texts).where("kept").select(
        F.col("doc_id").alias("verdict_id"), "text_hash", "host", F.coalesce("frequent_lines", F.array().cast("array<bigint>")).alias("frequent")
    ).dropDuplicates(["verdict_id", "text_hash", "host"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("verdict_id"))
        & (F.xxhash64(F.coalesce(F.col("row.text"), F.lit(""))) == F.col("text_hash"))
        & (F.coalesce(F.col("row.source"), F.lit("")) == F.col("host"))
    )
    text = F.array_join(F.filter(F.split("row.text", "\n"), lambda s: ~F.array_contains("frequent", line_hash(s))), "\n")
    return rows.join(verdicts, same).select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base statistics and verdict for every row of ``documents``."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.drop("host", "text_hash", "frequent_lines")
