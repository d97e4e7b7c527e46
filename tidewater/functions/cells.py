"""Encoding of values as wide-column cells (text as UTF-8, integers as big-endian bytes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int32_bytes(value: Column) -> Column:
    """Four bytes, big-endian two's complement (500 becomes 0x000001F4)."""
    unsigned = value.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def int32_from_bytes(value: Column) -> Column:
    """Inverse of :func:`int32_bytes`."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")


def utf8_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")
