"""Jobs over a feed of posts ``posts(post_id, created_at, user_handle, lang, text, place)``
and a word-weight ``lexicon(term, weight)``.

A post is tracked when its tokens include a pandemic term.  Its sentiment
class (0 very negative to 4 very positive) is 2 plus the summed lexicon
weights of the tokens of its first sentence, clamped to 0-4; a first sentence
without tokens has no class.  Streaming jobs count classes per country with
state kept across batches and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType, BooleanType

from tidewater.functions.text import (
    PANDEMIC_TERMS, TOKEN_PATTERN, first_sentence, matched_terms, mentions_any,
    sentiment_label, tokens,
)
from tidewater.session import materialize, read_table, run_dir
from tidewater.streaming import runner
from tidewater.streaming.sources import post_stream
from tidewater.streaming.running import running_values
from tidewater.streaming.upsert import AppendTable, KeyedUpsertTable

ENGLISH = "en"
#: Setting that names the folder of the stored sentiment model.
MODEL_FOLDER = "tidewater.sentiment.model"
TEST_SHARE = 5


def table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``posts`` as a stream."""
    return post_stream(spark, tables_dir, "posts.parquet")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon").select("term", "weight")


def tracked(posts: DataFrame) -> DataFrame:
    """Posts whose tokens include a tracked term."""
    return posts.where(mentions_any(tokens(F.col("text")), PANDEMIC_TERMS))


def tracked_english_with_place(posts: DataFrame) -> DataFrame:
    """Tracked posts in English (exactly ``en``) that have a place; filters run before scoring."""
    return tracked(posts.where(F.col("place").isNotNull() & (F.col("lang") == ENGLISH)))


def sentence_classes(posts: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """``keep``, first ``sentence``, its ``class`` and the number of ``copies`` for each distinct such row of ``posts``.

    The tokens are joined with the lexicon.  Spark sends a small lexicon to all
    tasks; with a large one, adaptive execution splits the most common words.
    """
    own = [*keep, "sentence", "copies"]
    rows = posts.select(*keep, first_sentence(F.col("text")).alias("sentence")).groupBy(*own[:-1]).agg(F.count(F.lit(1)).alias("copies"))
    words = rows.select(*own, F.explode_outer(tokens(F.col("sentence"))).alias("term"))
    scored = words.join(lexicon.select("term", "weight"), "term", "left").groupBy(*own).agg(
        F.count("term").alias("n"), F.coalesce(F.sum("weight"), F.lit(0)).alias("total")
    )
    clamped = F.least(F.greatest(F.lit(2) + F.col("total"), F.lit(0)), F.lit(4)).cast("int")
    return scored.select(*own, F.when(F.col("n") > 0, clamped).alias("class"))


def each_copy(rows: DataFrame) -> DataFrame:
    """Every row as often as its column ``copies`` says, without that column."""
    return rows.withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).drop("copies")


# ---------------------------------------------------------------- batch jobs

def posts_matching_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning a tracked term as a whole token, with the sorted distinct terms found."""
    posts = _posts(spark, tables_dir).select("post_id", tokens(F.col("text")).alias("tokens"))
    return posts.where(mentions_any(F.col("tokens"), PANDEMIC_TERMS)).select(
        "post_id", matched_terms(F.col("tokens"), PANDEMIC_TERMS).alias("terms")
    )


def tracked_english_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked English posts with a place, reduced to country and text."""
    return tracked_english_with_place(_posts(spark, tables_dir)).select(
        "post_id", F.col("place.country").alias("country"), "text"
    )


def post_sentiment_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the lexicon class of its first sentence."""
    posts = _posts(spark, tables_dir).select("post_id", "text")
    return each_copy(sentence_classes(posts, _lexicon(spark, tables_dir))).select("post_id", "class")


def train_sentiment_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """A text classifier for the five classes: tokens, hashed term counts, linear regression.

    ``labelled`` has ``sentence`` (text) and ``label`` (0-4 as double).  As the classes are
    ordered, each term raises or lowers the class, and the nearest class is the prediction.
    """
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="score", regParam=0.01, maxIter=60, solver="l-bfgs"),
        SQLTransformer(statement="SELECT *, least(greatest(round(score), 0.0), 4.0) AS prediction FROM __THIS__"),
    ])
    return pipeline.fit(labelled)


def labelled_sentences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``post_id, sentence, label`` of each post that has a class, copies counting once."""
    classes = sentence_classes(posts, lexicon).where(F.col("class").isNotNull())
    return classes.select("post_id", "sentence", F.col("class").cast("double").alias("label"))


def classify_with_model(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a trained text model to each post's first sentence: ``(post_id, class)``.

    Posts whose first sentence has no tokens get no class, as with the lexicon.
    """
    sentences = posts.select("post_id", first_sentence(F.col("text")).alias("sentence"))
    scored = model.transform(sentences.where(F.size(tokens(F.col("sentence"))) > 0))
    classes = scored.select("post_id", F.col("prediction").cast("int").alias("class"))
    empty = sentences.where(~(F.size(tokens(F.col("sentence"))) > 0) | F.col("sentence").isNull())
    return classes.unionByName(empty.select("post_id", F.lit(None).cast("int").alias("class")))


def post_sentiment_model(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Classify every post's first sentence with a trained text model.

    ``model`` is any pipeline with a ``sentence`` input and a ``prediction``.  By default it is
    loaded from the folder that the setting ``tidewater.sentiment.model`` names, where
    :func:`job_sentiment_model` stored it.  Without either, one is trained on all posts.
    """
    posts = _posts(spark, tables_dir).select("post_id", "text")
    folder = spark.conf.get(MODEL_FOLDER, None)
    if model is None and folder:
        model = PipelineModel.load(folder)
    if model is None:
        model = train_sentiment_model(labelled_sentences(posts, _lexicon(spark, tables_dir)))
    return classify_with_model(posts, model)


def job_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a sentiment model, store it, load it again and score posts it hasn't seen.

    Every fifth post id is kept for this test.  The model is stored in the folder that the setting
    ``tidewater.sentiment.model`` names, replacing the one there, or else in a folder of this run.
    """
    labelled = materialize(labelled_sentences(_posts(spark, tables_dir).select("post_id", "text"), _lexicon(spark, tables_dir)), "labelled")
    is_test = F.col("post_id") % TEST_SHARE == 0
    folder = spark.conf.get(MODEL_FOLDER, None) or f"{run_dir(spark, 'job_sentiment_model')}/model"
    train_sentiment_model(labelled.where(~is_test)).write().overwrite().save(folder)
    scored = PipelineModel.load(folder).transform(labelled.where(is_test))
    return scored.select("post_id", F.col("label").cast("int"), F.col("prediction").cast("int").alias("predicted"))


# ---------------------------------------------------------------- streaming jobs
#
# Each ``run_`` function takes any stream with the columns of ``posts`` and a folder ``work`` for
# its table and checkpoint.  It returns when all that is available is processed; with an
# ``interval`` it goes on until the query is stopped.

SOURCE_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("created_at", TimestampType()),
    StructField("text", StringType()), StructField("lang", StringType()),
    StructField("has_place", BooleanType()), StructField("country", StringType()),
])

COUNT_SCHEMA = StructType([
    StructField("country", StringType()), StructField("class", IntegerType()), StructField("count", LongType()),
])

CLASS_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("country", StringType()), StructField("class", IntegerType()),
])

RESULT_TABLE_SCHEMA = StructType([
    StructField("country", StringType()), StructField("sentiment", StringType()), StructField("count", IntegerType()),
])


def run_post_capture(spark: SparkSession, stream: DataFrame, work: str, interval: str | None = None) -> DataFrame:
    """Ingest the feed with its declared schema, exposing text, language and country."""
    rows = stream.select(
        "post_id", "created_at", "text", "lang",
        F.col("place").isNotNull().alias("has_place"), F.col("place.country").alias("country"),
    )
    table = AppendTable(f"{work}/posts", SOURCE_SCHEMA)
    table.create_if_absent(spark)
    runner.run(rows, table.write_batch, f"{work}/checkpoint", "append", interval)
    return table.rows(spark)


def stream_post_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post feed read as a stream with a declared schema."""
    return run_post_capture(spark, table_stream(spark, tables_dir), run_dir(spark, "stream_post_source"))


def _counted(stream: DataFrame) -> DataFrame:
    """Tracked English posts with a place and a first sentence that has tokens."""
    known = tracked_english_with_place(stream).where(F.size(tokens(first_sentence(F.col("text")))) > 0)
    return known.select("post_id", F.col("place.country").alias("country"), "text")


def run_country_counts(
    spark: SparkSession, stream: DataFrame, lexicon: DataFrame, work: str, dedup: bool = False, interval: str | None = None
) -> DataFrame:
    """All-time counts per (country, class).

    Each batch is scored against the lexicon, and its counts are added to those
    stored before it, so a replayed batch changes nothing.  With ``dedup`` each
    post id counts once; the ids of all counted posts stay in state, which keeps
    the counts exact however late a redelivery arrives.
    """
    posts = _counted(stream)
    if dedup:
        posts = posts.dropDuplicates(["post_id"])
    table = KeyedUpsertTable(f"{work}/counts", COUNT_SCHEMA, ["country", "class"])
    table.create_if_absent(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        classes = sentence_classes(batch, lexicon, ["post_id", "country"])
        table.add_batch(classes.groupBy("country", "class").agg(F.sum("copies").alias("count")), batch_id, "count")

    runner.run(posts, add, f"{work}/checkpoint", "append", interval)
    return table.latest(spark)


def country_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of tracked English posts with a place per country and class, with labels."""
    counts = run_country_counts(
        spark, table_stream(spark, tables_dir), _lexicon(spark, tables_dir), run_dir(spark, "country_sentiment_counts")
    )
    return counts.select("country", "class", sentiment_label(F.col("class")).alias("label"), "count")


def stream_dedup_country_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country class counts, each post id counted once despite redelivery."""
    return run_country_counts(
        spark, table_stream(spark, tables_dir), _lexicon(spark, tables_dir),
        run_dir(spark, "stream_dedup_country_sentiment"), dedup=True,
    )


def run_country_sentiment_job(
    spark: SparkSession, stream: DataFrame, lexicon: DataFrame, work: str, interval: str | None = None
) -> DataFrame:
    """Maintain the result table ``(country, sentiment, count)`` keyed by country plus class digit.

    Posts need a place with a country.  The table is created if absent, and the
    changed keys are upserted after every batch.  Offsets are checkpointed, so a
    restart resumes without loss or double counting.
    """
    table = KeyedUpsertTable(f"{work}/sentiment", RESULT_TABLE_SCHEMA, ["country"])
    table.create_if_absent(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = sentence_classes(batch, lexicon, ["post_id", "country"]).groupBy("country", "class").agg(F.sum("copies").alias("count"))
        named = counts.select(
            F.concat("country", F.col("class").cast("string")).alias("country"), sentiment_label(F.col("class")).alias("sentiment"), "count"
        )
        table.add_batch(named, batch_id, "count")

    runner.run(_counted(stream).where(F.col("country").isNotNull()), add, f"{work}/checkpoint", "append", interval)
    return table.latest(spark)


def job_country_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result table of sentiment counts per country and class, maintained from the post stream."""
    return run_country_sentiment_job(
        spark, table_stream(spark, tables_dir), _lexicon(spark, tables_dir), run_dir(spark, "job_country_sentiment")
    )


def run_per_record_counts(
    spark: SparkSession, stream: DataFrame, lexicon: DataFrame, work: str, interval: str | None = None
) -> DataFrame:
    """For every counted post, the count of its (country, class) up to its post id.

    Scored posts are stored as a log, and the counts are computed over all of it.
    """
    log = AppendTable(f"{work}/log", CLASS_SCHEMA)
    log.create_if_absent(spark)

    def store(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(each_copy(sentence_classes(batch, lexicon, ["post_id", "country"])), batch_id)

    runner.run(_counted(stream), store, f"{work}/checkpoint", "append", interval)
    counts = running_values(log.rows(spark), ["country", "class"], "post_id", "count_so_far")
    return counts.select("post_id", "country", "class", "count_so_far")


def per_record_sentiment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per counted post with the running count of its country and class."""
    return run_per_record_counts(
        spark, table_stream(spark, tables_dir), _lexicon(spark, tables_dir), run_dir(spark, "per_record_sentiment_count")
    )


# The results stated in SQL (DuckDB dialect) over ``posts`` and ``lexicon``.  Rows are
# numbered first because redelivered copies are identical rows.

_SCORED_SQL = r"""
WITH p AS (
  SELECT row_number() OVER () AS rid, * FROM posts
), f AS (
  SELECT rid,
         regexp_extract_all(lower(text), '[a-z0-9]+(?:-[a-z0-9]+)*') AS toks,
         regexp_extract_all(lower(regexp_extract(text, '^[^.!?]*')), '[a-z0-9]+(?:-[a-z0-9]+)*') AS ftoks
  FROM p
), u AS (
  SELECT rid, unnest(ftoks) AS tok FROM f
), s AS (
  SELECT u.rid, sum(coalesce(l.weight, 0)) AS total FROM u LEFT JOIN lexicon l ON l.term = u.tok GROUP BY u.rid
), c AS (
  SELECT p.*, f.toks,
         CASE WHEN len(f.ftoks) > 0 THEN CAST(least(greatest(2 + coalesce(s.total, 0), 0), 4) AS INTEGER) END AS class,
         list_has_any(f.toks, ['covid19', 'covid-19', 'coronavirus', 'pandemic']) AS is_tracked
  FROM p JOIN f ON f.rid = p.rid LEFT JOIN s ON s.rid = p.rid
), used AS (
  SELECT * FROM c WHERE is_tracked AND place IS NOT NULL AND lang = 'en' AND class IS NOT NULL
)
"""

_LABEL_SQL = """CASE class WHEN 0 THEN 'Very Negative' WHEN 1 THEN 'Negative' WHEN 2 THEN 'Neutral'
               WHEN 3 THEN 'Positive' WHEN 4 THEN 'Very Positive' END"""

POSTS_MATCHING_TERMS_SQL = _SCORED_SQL + """
SELECT post_id, list_sort(list_intersect(['covid19', 'covid-19', 'coronavirus', 'pandemic'], toks)) AS terms
FROM c WHERE is_tracked
"""

TRACKED_ENGLISH_POSTS_SQL = _SCORED_SQL + """
SELECT post_id, place.country AS country, text FROM c
WHERE is_tracked AND place IS NOT NULL AND lang = 'en'
"""

POST_SENTIMENT_CLASS_SQL = _SCORED_SQL + "SELECT post_id, class FROM c"

STREAM_POST_SOURCE_SQL = """
SELECT post_id, created_at, text, lang, place IS NOT NULL AS has_place, place.country AS country FROM posts
"""

COUNTRY_SENTIMENT_COUNTS_SQL = _SCORED_SQL + f"""
SELECT place.country AS country, class, {_LABEL_SQL} AS label, count(*) AS count
FROM used GROUP BY place.country, class
"""

STREAM_DEDUP_COUNTRY_SENTIMENT_SQL = _SCORED_SQL + """
SELECT country, class, count(*) AS count
FROM (SELECT DISTINCT post_id, place.country AS country, class FROM used) d GROUP BY country, class
"""

JOB_COUNTRY_SENTIMENT_SQL = _SCORED_SQL + f"""
SELECT place.country || CAST(class AS VARCHAR) AS country, {_LABEL_SQL} AS sentiment,
       CAST(count(*) AS INTEGER) AS count
FROM used WHERE place.country IS NOT NULL GROUP BY place.country, class
"""

PER_RECORD_SENTIMENT_COUNT_SQL = _SCORED_SQL + """
SELECT post_id, place.country AS country, class,
       count(*) OVER (PARTITION BY place.country, class ORDER BY post_id
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count_so_far
FROM used
"""
