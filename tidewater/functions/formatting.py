"""Number formatting for report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles need at most 17 significant digits to round-trip.
_MAX_FRACTION_DIGITS = 17


def shortest_decimal(x: Column) -> Column:
    """Shortest fixed-point text with at least one fraction digit that reads back as ``x``.

    34.5 gives ``34.5`` and 60.0 gives ``60.0``.  For each digit count the
    correctly rounded text is tried in turn; the first that casts back to the
    same double wins.  Meant for values of moderate size such as averages of ages.
    """
    choice = None
    for digits in range(1, _MAX_FRACTION_DIGITS + 1):
        text = F.format_string(f"%.{digits}f", x)
        hit = text.cast("double") == x
        choice = F.when(hit, text) if choice is None else choice.when(hit, text)
    return choice.otherwise(F.format_string(f"%.{_MAX_FRACTION_DIGITS}f", x))
