"""Expressions for lines of an XML dump holding one ``<row a="..." />`` element per line.

Lines are parsed with regular expressions rather than an XML parser so that a
line cut off midway still yields its complete ``name="value"`` pairs, and so
the work stays in the JVM's code-generated projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row line starts with "<row" after optional leading white space.
ROW_LINE_PATTERN = r"^\s*<row"

# One attribute: an XML name, '=', and a double-quoted value without raw quotes.
ATTRIBUTE_PATTERN = r'([A-Za-z_:][-A-Za-z0-9_.:]*+)="([^"]*+)"'

# Numeric character references, hexadecimal (&#xA;) or decimal (&#10;), with any number of leading
# zeros.  Only code points of characters match: 1 to 10FFFF without the surrogates D800 to DFFF.
_HEX = r"x0*(?![Dd][89A-Fa-f][0-9A-Fa-f]{2};)(?:10[0-9A-Fa-f]{4}|[1-9A-Fa-f][0-9A-Fa-f]{0,4})"
_SURROGATE = r"5529[6-9]|55[3-9][0-9]{2}|56[0-9]{3}|57[0-2][0-9]{2}|573[0-3][0-9]|5734[0-3]"
_SEVEN_DIGITS = r"10[0-9]{5}|110[0-9]{4}|111[0-3][0-9]{3}|11140[0-9]{2}|111410[0-9]|111411[01]"
_DECIMAL = rf"0*(?!(?:{_SURROGATE});)(?:{_SEVEN_DIGITS}|[1-9][0-9]{{0,5}})"
CHAR_REF_PATTERN = rf"&#({_HEX}|{_DECIMAL});"

# The five predefined XML entities and the characters they stand for.
# "&amp;" comes last so that "&amp;lt;" decodes to "&lt;", not "<".
NAMED_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&amp;", "&"),
]


def is_row_line(line: Column) -> Column:
    """True for lines holding a row element (null lines give null)."""
    return line.rlike(ROW_LINE_PATTERN)
def with_attribute_arrays(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``attr_names`` and ``attr_values``: the attributes of the line in order.

    The two arrays come out of a one-row ``inline`` generator.  Filters on a
    generator's output are not pushed below it, so later checks on the
    attributes reuse these arrays instead of running the regular expression
    again inside each pushed-down predicate.
    """
    pattern = F.lit(ATTRIBUTE_PATTERN)
    pair = F.struct(
        F.regexp_extract_all(F.col(line), pattern, 1).alias("attr_names"),
        F.regexp_extract_all(F.col(line), pattern, 2).alias("attr_values"),
    )
    return df.select("*", F.inline(F.array(pair)))


def attribute(name: str, names: str = "attr_names", values: str = "attr_values") -> Column:
    """Raw value of one attribute (the last one if repeated); null when absent."""
    from_end = F.array_position(F.reverse(F.col(names)), F.lit(name))
    index = (F.size(F.col(names)) - from_end + 1).cast("int")
    return F.when(from_end > 0, F.element_at(F.col(values), index))


def attribute_map(names: str = "attr_names", values: str = "attr_values") -> Column:
    """Map of every attribute name to its raw value; a repeated name keeps its last value."""
    pairs = F.arrays_zip(F.col(names).alias("k"), F.col(values).alias("v"))
    # Keep pair i only if its name does not occur again later on the line.
    last_of_name = F.filter(
        pairs,
        lambda p, i: ~F.array_contains(F.slice(F.col(names), i + 2, F.size(F.col(names)) + 1), p["k"]),
    )
    return F.map_from_entries(last_of_name)




def _decode_named_entities(text: Column) -> Column:
    for entity, char in NAMED_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _code_point_to_text(ref: Column) -> Column:
    """'x41' or '65' (a character reference body) to the character it names."""
    hex_digits = F.when(ref.startswith("x"), F.substr(ref, F.lit(2))).otherwise(F.conv(ref, 10, 16))
    return F.decode(F.unhex(F.lpad(F.ltrim(hex_digits, F.lit("0")), 8, "0")), "UTF-32")


def decode_xml_text(text: Column) -> Column:
    """Decode XML character references and the five predefined entities.

    The text is split around numeric character references; named entities are
    decoded inside the pieces only, so a decoded ``&`` is never decoded again.
    """
    pattern = F.lit(CHAR_REF_PATTERN)
    pieces = F.split(text, CHAR_REF_PATTERN, -1)
    chars = F.transform(F.regexp_extract_all(text, pattern, 1), _code_point_to_text)
    joined = F.zip_with(
        pieces,
        F.concat(chars, F.array(F.lit(""))),
        lambda piece, char: F.concat(_decode_named_entities(piece), char),
    )
    return F.array_join(joined, "")
