"""Edge cases of numbers and character references held as text."""

import pytest
from pyspark.sql import functions as F
from tidewater.functions.xml import decode_xml_text


@pytest.mark.parametrize("raw,text", [
    ("&#x0000041;", "A"), ("&#00000000000065;b", "Ab"), ("&#x110000;", "&#x110000;"), ("&#1114112;", "&#1114112;"),
    ("&#1114111;", "\U0010ffff"), ("&#xD800;&#57343;", "&#xD800;&#57343;"), ("&#xe000;", ""), ("&#0;", "&#0;"),
    ("&amp;#65;", "&#65;"), ("&#99999999999999999999;", "&#99999999999999999999;"), ("&#x1F600; &lt;", "\U0001f600 <"),
])
def test_character_references(spark, raw, text):
    assert spark.range(1).select(decode_xml_text(F.lit(raw)).alias("t")).first().t == text
