"""Strict parsing of numbers held as text.

Spark's casts accept more than a strict reader should: they trim spaces, take
``+`` signs, ``NaN`` and ``Infinity``, and (outside ANSI mode) silently return
null.  These helpers first check the text with a regular expression and only
then cast with ``try_cast``, so malformed input becomes null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits, nothing else around them.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Optional sign, ASCII digits with an optional fraction (or a bare fraction),
# optional exponent.  Examples: 7, +4, -2, 3.5, .5, 1e1, 2E-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ASCII white space removed around keyed values before they are parsed.
ASCII_WHITESPACE = " \t\n\r\f\u000b"


def trim_ascii(col: Column) -> Column:
    """Remove ASCII white space (space, tab, LF, CR, FF, VT) from both ends."""
    return F.trim(col, F.lit(ASCII_WHITESPACE))


def strict_int(col: Column) -> Column:
    """A decimal 32-bit integer, or null when the text is anything else or overflows."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int"))


def strict_long(col: Column) -> Column:
    """A decimal 64-bit integer, or null when the text is anything else or overflows."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def finite_decimal(col: Column) -> Column:
    """The double a trimmed decimal numeral denotes; null if malformed or not finite."""
    text = trim_ascii(col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
