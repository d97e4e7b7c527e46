"""Joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the rows becomes one task holding a third of the work.  ``salted_join``
finds such hot keys with an aggregation that combines map-side (one partial
count per key per task), keeps at most ``max_hot_keys`` of them so the list is
small enough to fetch and broadcast, and spreads each hot key's rows over
several salt values.  When no key is hot the join is planned as a plain join.
The other side's row for a hot key is repeated once per salt, so every row still
meets exactly the rows it would meet without salting: the result is unchanged.
A row's salt is a hash of its columns, so a task that runs again, on rows in
another order, deals them out alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SkewSettings:
    """When a key counts as hot and how far its rows are spread.

    hot_rows:      a key with at least this many rows on the large side is hot.
    max_hot_keys:  at most this many hot keys (the hottest) are salted; the
                   broadcast list of hot keys never exceeds this many rows.
    rows_per_salt: a hot key gets ceil(rows / rows_per_salt) salt values.
    max_salts:     upper bound on salt values per key.
    """

    hot_rows: int = 500_000
    max_hot_keys: int = 10_000
    rows_per_salt: int = 250_000
    max_salts: int = 1024


DEFAULT_SKEW = SkewSettings()

_SALT = "__salt"
_SALTS = "__salts"


def hot_keys(df: DataFrame, key: str, settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Keys of ``df`` with at least ``hot_rows`` rows, with their salt count (bounded list)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = counts.where(F.col("count") >= settings.hot_rows)
    salts = F.least(
        F.ceil(F.col("count") / F.lit(settings.rows_per_salt)), F.lit(settings.max_salts)
    ).cast("int")
    return (
        hot.orderBy(F.col("count").desc())
        .limit(settings.max_hot_keys)
        .select(key, salts.alias(_SALTS))
    )


def fetch_hot(hot: DataFrame, settings: SkewSettings = DEFAULT_SKEW) -> DataFrame:
    """Fetch a hot-key list (at most ``max_hot_keys`` rows) into a small local table.

    Reusing the fetched table in several joins avoids recomputing the list.
    """
    rows = hot.limit(settings.max_hot_keys).collect()
    return hot.sparkSession.createDataFrame(rows, hot.schema)


def row_salt(columns: list[str], salts: Column) -> Column:
    """A row's salt from 0 to below ``salts``: the same whenever the row is computed again."""
    return F.pmod(F.xxhash64(*columns), salts).cast("int")


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    settings: SkewSettings = DEFAULT_SKEW,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` (possibly skewed on ``on``) with ``small`` (few rows per key).

    ``how`` is ``inner`` or ``left`` (all rows of ``big`` kept).  ``hot`` may pass
    a precomputed result of :func:`hot_keys` or :func:`hot_from_counts`.  The hot
    list is fetched first; it holds at most ``max_hot_keys`` rows.  With no hot
    key the plan is a plain equi-join; otherwise the listed keys are salted.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    listed = hot if hot is not None else hot_keys(big, on, settings)
    rows = listed.limit(settings.max_hot_keys).collect()
    if not rows:
        return big.join(small, on, how)
    hot_local = F.broadcast(big.sparkSession.createDataFrame(rows, listed.schema))
    salted_big = (
        big.join(hot_local, on, "left")
        .withColumn(
            _SALT,
            F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
                row_salt(big.columns, F.col(_SALTS))
            ),
        )
        .drop(_SALTS)
    )
    salted_small = (
        small.join(hot_local, on, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
        .drop(_SALTS)
    )
    return salted_big.join(salted_small, [on, _SALT], how).drop(_SALT)


def hot_from_counts(
    counts: DataFrame, key: str, count_col: str, settings: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Like :func:`hot_keys`, from an existing per-key count (no extra aggregation)."""
    salts = F.least(
        F.ceil(F.col(count_col) / F.lit(settings.rows_per_salt)), F.lit(settings.max_salts)
    ).cast("int")
    return (
        counts.where(F.col(count_col) >= settings.hot_rows)
        .orderBy(F.col(count_col).desc())
        .limit(settings.max_hot_keys)
        .select(key, salts.alias(_SALTS))
    )
