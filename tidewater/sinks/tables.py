"""Plain Parquet tables and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``.

    Spark's commit protocol makes the files visible only when the job commits,
    so a failed or retried write leaves no partial table behind.
    """
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the stored table, read back with its own schema."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Store rows a job could not use, with their reason, and return the stored table."""
    return write_and_read(rejected, path)
