"""Wide-column cells: one row per (row key, column family, qualifier) with a binary value.

A row of a result table becomes one cell per stored column, the layout a
wide-column store keeps.  Stored as Parquet, the cells can be bulk-loaded into
such a store or read back directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.cells import int32_bytes, int32_from_bytes, utf8_bytes

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def to_cells(df: DataFrame, row_key: Column, family: str, cells: dict[str, Column]) -> DataFrame:
    """Unpivot ``df`` into cells: ``cells`` maps each qualifier to its binary value."""
    wide = df.select(row_key.cast("string").alias("row_key"),
                     *[v.alias(q) for q, v in cells.items()])
    return (
        wide.unpivot("row_key", list(cells), "qualifier", "value")
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def user_cells(df: DataFrame, family: str = "info") -> DataFrame:
    """Cells ``info:id`` (the id as UTF-8 text) and ``info:reputation`` (4 bytes, big-endian)."""
    return to_cells(
        df,
        F.col("id"),
        family,
        {
            "id": utf8_bytes(F.col("id").cast("string")),
            "reputation": int32_bytes(F.col("reputation")),
        },
    )


def users_from_cells(cells: DataFrame, family: str = "info") -> DataFrame:
    """Read ``(id, reputation)`` back from stored user cells."""
    return cells.where(
        (F.col("family") == family) & (F.col("qualifier") == "reputation")
    ).select(
        F.col("row_key").cast("bigint").alias("id"),
        int32_from_bytes(F.col("value")).alias("reputation"),
    )
