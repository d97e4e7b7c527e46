"""Jobs over a users dump: parsing, quarantine, top users and their stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.topk import top_k_distinct_keys, top_k_distinct_scores, top_k_per_group
from tidewater.session import materialize, read_table, run_dir
from tidewater.sinks.cells import user_cells, users_from_cells
from tidewater.sinks.tables import write_and_read, write_quarantine
from tidewater.sources import user_dump

TOP_K = 10
DAY_MS = 24 * 60 * 60 * 1000
YEAR_MS = 365 * DAY_MS


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_dump").select("line")


def parse_user_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of valid users with their raw attributes."""
    return user_dump.valid_users(_lines(spark, tables_dir))


def user_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a valid user, stored in a quarantine table with its reason."""
    rejects = user_dump.rejected_lines(_lines(spark, tables_dir))
    return write_quarantine(rejects, f"{run_dir(spark, 'user_dump_rejects')}/rejects")


def top_users(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k users with the highest reputation; a user on several lines counts once."""
    users = user_dump.id_and_reputation(_lines(spark, tables_dir))
    return top_k_distinct_keys(users, "id", "reputation", k)


def top_users_distinct_reputation(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k highest distinct reputations, each with the greatest user id holding it.

    This is what a map keyed by reputation keeps when later users overwrite
    earlier ones with the same reputation.
    """
    users = user_dump.id_and_reputation(_lines(spark, tables_dir))
    return top_k_distinct_scores(users, "reputation", "id", k).select("id", "reputation")


def top_users_cells(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The top users as wide-column cells ``info:id`` and ``info:reputation``, stored and read back."""
    cells = user_cells(top_users(spark, tables_dir, k))
    return write_and_read(cells, f"{run_dir(spark, 'top_users_cells')}/cells")


def job_top_users(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Parse the dump, keep valid users, store the top k as cells and return the stored rows."""
    stored = top_users_cells(spark, tables_dir, k)
    return users_from_cells(stored)


def decode_user_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name, location and about-me text of valid users with XML escapes decoded."""
    return user_dump.decoded_text(_lines(spark, tables_dir))


def top_users_by_location(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k users with the highest reputation in each location, as the users wrote it.

    A user counts once for each location, with the highest reputation found there.
    """
    users = user_dump.located_users(_lines(spark, tables_dir))
    best = users.groupBy("location", "id").agg(F.max("reputation").alias("reputation"))
    ranked = top_k_per_group(best, ["location"], [F.col("reputation").desc(), F.col("id").asc()], k)
    return ranked.select("location", "position", "id", "reputation")


def job_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of the users who joined in a year were still active one, two and more years later.

    Users count for as many years as lie between their joining and the last access of anyone.
    """
    days = user_dump.user_days(_lines(spark, tables_dir))
    users = days.groupBy("id").agg(F.min("created").alias("joined"), F.max("accessed").alias("last")).where("joined is not null and last is not null")
    users = materialize(users.select("joined", "last"), "user-times")
    end = users.agg(F.max("last")).first()[0]
    cohort = F.year(F.date_from_unix_date(F.floor(F.col("joined") / DAY_MS).cast("int")))
    whole_years = lambda until: F.floor((until - F.col("joined")) / YEAR_MS).cast("int")
    # A few rows for each cohort, whatever the number of users.
    spans = users.groupBy(cohort.alias("cohort"), whole_years(F.lit(end).cast("bigint")).alias("possible"), whole_years(F.col("last")).alias("stayed")).count()
    years = spans.where("possible >= 1").select("*", F.explode(F.sequence(F.lit(1), F.col("possible"))).alias("years"))
    counted = years.groupBy("cohort", "years").agg(
        F.sum("count").alias("eligible"), F.sum(F.when(F.col("stayed") >= F.col("years"), F.col("count")).otherwise(0)).alias("active")
    )
    return counted.select("*", (F.col("active") / F.col("eligible")).alias("share"))


# The results of the jobs above stated in SQL (DuckDB dialect).  Each
# reads the ``user_dump`` table and shares the line classification below.

_CLASSIFIED_LINES_SQL = r"""
WITH parsed AS (
  SELECT line,
         coalesce(regexp_matches(line, '^\s*<row'), false) AS is_row,
         regexp_extract_all(line, '([A-Za-z_:][-A-Za-z0-9_.:]*)="([^"]*)"', 1) AS n,
         regexp_extract_all(line, '([A-Za-z_:][-A-Za-z0-9_.:]*)="([^"]*)"', 2) AS v
  FROM user_dump
), raw AS (
  SELECT line, is_row, n, v,
         v[len(n) - list_position(list_reverse(n), 'Id') + 1] AS id_raw,
         v[len(n) - list_position(list_reverse(n), 'Reputation') + 1] AS rep_raw
  FROM parsed
), classified AS (
  SELECT *,
         CASE WHEN regexp_full_match(id_raw, '-?[0-9]+') THEN TRY_CAST(id_raw AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(rep_raw, '-?[0-9]+') THEN TRY_CAST(rep_raw AS INTEGER) END AS reputation
  FROM raw
), reasoned AS (
  SELECT *,
         CASE WHEN NOT is_row THEN 'not_a_row'
              WHEN id_raw IS NULL THEN 'missing_id'
              WHEN id IS NULL THEN 'bad_id'
              WHEN rep_raw IS NULL THEN 'missing_reputation'
              WHEN reputation IS NULL THEN 'bad_reputation' END AS reason
  FROM classified
), valid AS (
  SELECT * FROM reasoned WHERE reason IS NULL
)
"""

USER_DUMP_REJECTS_SQL = _CLASSIFIED_LINES_SQL + """
SELECT line, reason FROM reasoned WHERE reason IS NOT NULL
"""

TOP_USERS_SQL = _CLASSIFIED_LINES_SQL + """
SELECT id, max(reputation) AS reputation FROM valid GROUP BY id
ORDER BY reputation DESC, id LIMIT 10
"""

TOP_USERS_DISTINCT_REPUTATION_SQL = _CLASSIFIED_LINES_SQL + """
SELECT max(id) AS id, reputation FROM valid GROUP BY reputation
ORDER BY reputation DESC LIMIT 10
"""

TOP_USERS_CELLS_SQL = _CLASSIFIED_LINES_SQL + """
, top AS (
  SELECT id, max(reputation) AS reputation FROM valid GROUP BY id
  ORDER BY reputation DESC, id LIMIT 10
)
SELECT CAST(id AS VARCHAR) AS row_key, 'info' AS family, 'id' AS qualifier,
       encode(CAST(id AS VARCHAR)) AS value FROM top
UNION ALL
SELECT CAST(id AS VARCHAR), 'info', 'reputation',
       unhex(lpad(hex(CAST(reputation AS BIGINT) & 4294967295), 8, '0')) FROM top
"""

PARSE_USER_DUMP_SQL = _CLASSIFIED_LINES_SQL + r"""
SELECT id, reputation,
       v[len(n) - list_position(list_reverse(n), 'DisplayName') + 1] AS display_name,
       v[len(n) - list_position(list_reverse(n), 'CreationDate') + 1] AS creation_date,
       v[len(n) - list_position(list_reverse(n), 'LastAccessDate') + 1] AS last_access_date,
       v[len(n) - list_position(list_reverse(n), 'Location') + 1] AS location,
       CASE WHEN regexp_full_match(v[len(n) - list_position(list_reverse(n), 'Views') + 1], '-?[0-9]+')
            THEN TRY_CAST(v[len(n) - list_position(list_reverse(n), 'Views') + 1] AS INTEGER) END AS views,
       CASE WHEN regexp_full_match(v[len(n) - list_position(list_reverse(n), 'UpVotes') + 1], '-?[0-9]+')
            THEN TRY_CAST(v[len(n) - list_position(list_reverse(n), 'UpVotes') + 1] AS INTEGER) END AS up_votes,
       CASE WHEN regexp_full_match(v[len(n) - list_position(list_reverse(n), 'DownVotes') + 1], '-?[0-9]+')
            THEN TRY_CAST(v[len(n) - list_position(list_reverse(n), 'DownVotes') + 1] AS INTEGER) END AS down_votes,
       CASE WHEN regexp_full_match(v[len(n) - list_position(list_reverse(n), 'AccountId') + 1], '-?[0-9]+')
            THEN TRY_CAST(v[len(n) - list_position(list_reverse(n), 'AccountId') + 1] AS BIGINT) END AS account_id,
       map_from_entries(list_filter(list_zip(n, v),
           lambda p, i: NOT list_contains(n[i + 1:], p[1]))) AS attrs
FROM valid
"""

_DECODE_SQL = r"""array_to_string(list_transform(
    list_zip(regexp_split_to_array({col}, '&#(x[0-9A-Fa-f]{{1,6}}|[0-9]{{1,7}});'),
             list_append(list_transform(regexp_extract_all({col}, '&#(x[0-9A-Fa-f]{{1,6}}|[0-9]{{1,7}});', 1),
                 lambda r: chr(CASE WHEN r[1] = 'x' THEN CAST('0x' || r[2:] AS INTEGER) ELSE CAST(r AS INTEGER) END)),
                 '')),
    lambda z: replace(replace(replace(replace(replace(z[1], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
                              '&apos;', ''''), '&amp;', '&') || z[2]), '')"""


def _decoded(name: str) -> str:
    value = f"v[len(n) - list_position(list_reverse(n), '{name}') + 1]"
    return _DECODE_SQL.format(col=value)


DECODE_USER_TEXT_SQL = _CLASSIFIED_LINES_SQL + f"""
SELECT id, {_decoded('DisplayName')} AS display_name, {_decoded('Location')} AS location,
       {_decoded('AboutMe')} AS about_me
FROM valid
"""

TOP_USERS_BY_LOCATION_SQL = _CLASSIFIED_LINES_SQL + """
, located AS (
  SELECT v[len(n) - list_position(list_reverse(n), 'Location') + 1] AS location, id, max(reputation) AS reputation
  FROM valid GROUP BY ALL
)
SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY reputation DESC, id) AS INTEGER) AS position, id, reputation
FROM located WHERE location <> '' QUALIFY position <= 10
"""

JOB_USER_RETENTION_SQL = _CLASSIFIED_LINES_SQL + r"""
, lines AS (
  SELECT id, v[len(n) - list_position(list_reverse(n), 'CreationDate') + 1] AS c,
         v[len(n) - list_position(list_reverse(n), 'LastAccessDate') + 1] AS a
  FROM classified WHERE is_row AND id IS NOT NULL
), days AS (
  SELECT id, CASE WHEN regexp_full_match(c, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}') THEN TRY_CAST(c AS TIMESTAMP) END AS c,
         CASE WHEN regexp_full_match(a, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}') THEN TRY_CAST(a AS TIMESTAMP) END AS a
  FROM lines
), users AS (
  SELECT id, min(c) AS joined, max(a) AS last FROM days GROUP BY id HAVING joined IS NOT NULL AND last IS NOT NULL
)
SELECT CAST(year(joined) AS INTEGER) AS cohort, CAST(y AS INTEGER) AS years, count(*) AS eligible,
       count(*) FILTER (last >= joined + to_days(CAST(365 * y AS INTEGER))) AS active, active / eligible AS share
FROM users, range(1, 100) t(y)
WHERE joined + to_days(CAST(365 * y AS INTEGER)) <= (SELECT max(last) FROM users)
GROUP BY ALL
"""
