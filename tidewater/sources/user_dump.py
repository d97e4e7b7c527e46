"""Users dump: lines of ``<row Id="..." Reputation="..." ... />`` elements.

Each line is classified once.  Valid users have an ``Id`` that is a decimal
64-bit integer and a ``Reputation`` that is a decimal 32-bit integer; every other
line gets the first check it fails as its reason, so valid rows and rejects are
two filters of the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import strict_int, strict_long
from tidewater.functions.xml import attribute, attribute_map, decode_xml_text, is_row_line, with_attribute_arrays

# Reasons a line does not yield a valid user, in the order they are checked.
REJECT_REASONS = ["not_a_row", "missing_id", "bad_id", "missing_reputation", "bad_reputation"]


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the attribute arrays, ``id``, ``reputation`` and ``reason`` (null for a valid user)."""
    df = with_attribute_arrays(lines, line)
    is_row = F.coalesce(is_row_line(F.col(line)), F.lit(False))
    id_raw = attribute("Id")
    rep_raw = attribute("Reputation")
    df = df.withColumns({
        "id": strict_long(id_raw),
        "reputation": strict_int(rep_raw),
    })
    reason = (
        F.when(~is_row, F.lit("not_a_row"))
        .when(id_raw.isNull(), F.lit("missing_id"))
        .when(F.col("id").isNull(), F.lit("bad_id"))
        .when(rep_raw.isNull(), F.lit("missing_reputation"))
        .when(F.col("reputation").isNull(), F.lit("bad_reputation"))
    )
    return df.withColumn("reason", reason)


def valid_users(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed users: one row per valid row line, repeats kept, with the raw attribute map."""
    return (
        classify_lines(lines, line)
        .where(F.col("reason").isNull())
        .select(
            "id",
            "reputation",
            attribute("DisplayName").alias("display_name"),
            attribute("CreationDate").alias("creation_date"),
            attribute("LastAccessDate").alias("last_access_date"),
            attribute("Location").alias("location"),
            strict_int(attribute("Views")).alias("views"),
            strict_int(attribute("UpVotes")).alias("up_votes"),
            strict_int(attribute("DownVotes")).alias("down_votes"),
            strict_long(attribute("AccountId")).alias("account_id"),
            attribute_map().alias("attrs"),
        )
    )


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are not valid users, unchanged, with the first failing check."""
    return (
        classify_lines(lines, line)
        .where(F.col("reason").isNotNull())
        .select(F.col(line).alias("line"), "reason")
    )


def id_and_reputation(lines: DataFrame, line: str = "line") -> DataFrame:
    """Only the two required fields of valid users; the scan reads just the line column."""
    return classify_lines(lines, line).where(F.col("reason").isNull()).select("id", "reputation")


def located_users(lines: DataFrame, line: str = "line") -> DataFrame:
    """``location, id, reputation`` of valid users whose location is given; it stays XML-escaped."""
    users = classify_lines(lines, line).where(F.col("reason").isNull())
    return users.select(attribute("Location").alias("location"), "id", "reputation").where(F.col("location") != "")


def user_days(lines: DataFrame, line: str = "line") -> DataFrame:
    """``id, created, accessed`` of each row line with a valid id; times in milliseconds since 1970 (UTC), null if not real ones."""

    def millis(name: str) -> Column:
        raw = attribute(name)
        # Times look like 2015-03-01T09:30:00.123.
        whole = raw.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z")
        return F.when(whole, F.unix_millis(F.concat(raw, F.lit("Z")).try_cast("timestamp")))

    users = with_attribute_arrays(lines, line).where(is_row_line(F.col(line)))
    days = users.select(strict_long(attribute("Id")).alias("id"), millis("CreationDate").alias("created"), millis("LastAccessDate").alias("accessed"))
    return days.where("id is not null")


def decoded_text(lines: DataFrame, line: str = "line") -> DataFrame:
    """Display name, location and about-me of valid users with XML escapes decoded."""
    return (
        classify_lines(lines, line)
        .where(F.col("reason").isNull())
        .select(
            "id",
            decode_xml_text(attribute("DisplayName")).alias("display_name"),
            decode_xml_text(attribute("Location")).alias("location"),
            decode_xml_text(attribute("AboutMe")).alias("about_me"),
        )
    )
