"""Pseudonyms keep formats, link equal values and leave everything else alone."""

from __future__ import annotations

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm.pseudonyms import permuted, replace_personal_data, session_key

# All values here are made up for the test.
VALUES = {
    "mail": ["anna.bell42@mail.example.com", "x@a.example"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004"],
    "phone": ["+1 (319) 555-2132", "+49 30 1234567", "+442071838750"],
    "ip": ["10.0.255.7", "192.168.1.1"],
    "ssn": ["123-45-6789"],
    "date": ["1999-12-31", "29.02.2024", "07/11/1950"],
}
LEFT_ALONE = ["4111111111111112", "256.1.1.1", "2023-02-30", "1.2.3", "000-12-3456", "12345", "a@b", "v1.2.3.4.5", "3.14", "@home",
              "password=b7db7aa4a5fcc78305", "2024-13-01", "99999999999999999999999"]
SHAPES = {"mail": r"[a-z.]+\d*@[a-z.]+", "phone": r"\+[\d ()-]+", "ssn": r"\d{3}-\d\d-\d{4}"}


def replaced(spark, texts, key="key one"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.text for r in replace_personal_data(docs, key).orderBy("doc_id").collect()]


def luhn(text: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_formats_and_links(spark):
    kinds = [(kind, v) for kind, values in VALUES.items() for v in values]
    texts = [f"See {v}, ({v})\nand {v}" for _, v in kinds]
    got = replaced(spark, texts)
    assert got == replaced(spark, texts) and got != replaced(spark, texts, "key two")
    for (kind, value), text in zip(kinds, got):
        new = re.fullmatch(r"See (.*), \((.*)\)\nand (.*)", text)
        assert new and len(set(new.groups())) == 1 and new[1] != value
        shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", s))
        assert kind == "ip" or shape(new[1]) == shape(value)
        if kind == "card":
            assert luhn(new[1]) and new[1][0] == value[0]
        elif kind == "ip":
            ipaddress.ip_address(new[1])
        elif kind == "date":
            day, month, year = re.split("[./]", new[1]) if "-" not in new[1] else new[1].split("-")[::-1]
            datetime.date(int(year), int(month), int(day))
        else:
            assert re.fullmatch(SHAPES[kind], new[1])


def test_other_text_stays(spark):
    texts = [f"left {v} right" for v in LEFT_ALONE] + ["", None, "no digits", "x" * 70_000, "1" * 70_000, "a.b-" * 20_000]
    assert replaced(spark, texts) == texts


@pytest.mark.parametrize("bases", [[10, 10, 10], [26, 1, 10], [7, 7], [5]])
def test_permutation_reaches_every_value_once(spark, bases):
    n = 1
    digits = []
    for b in bases:
        digits.append(F.floor(F.col("id") / n) % b)
        n *= b
    values = spark.range(n).select(F.array(*[d.cast("bigint") for d in digits]).alias("v"))
    out = values.select(permuted(F.col("v"), F.array(*[F.lit(b).cast("bigint") for b in bases]), F.lit("k"), "t").alias("p"))
    found = {tuple(r.p) for r in out.collect()}
    assert len(found) == n and all(0 <= x < b for p in found for x, b in zip(p, bases))


def test_other_columns_and_empty_table(spark):
    rows = [(1, "10.0.0.1", "a", 3), (1, "10.0.0.1", "a", 3), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string, own int")
    got = replace_personal_data(docs, "k")
    assert got.schema == docs.schema and got.drop("text").collect() == docs.drop("text").collect()
    assert replace_personal_data(docs.limit(0), "k").collect() == []


def test_other_written_forms(spark):
    """All values are made up for the test."""
    dates = ["25.12.1990", "12/25/1990", "1990-12-25", "1990-12-25T10:00", "4.7.1980", "04/07/1980", "12/5/1980", "7/14/1980"]
    phones = ["(319) 555-2132", "319-555-2132", "319.555.2132", "1-319-555-2132", "1 (319) 555-2132"]
    new = [re.fullmatch(r"on (.*), \((.*)\)", t) for t in replaced(spark, [f"on {v}, ({v})" for v in dates + phones])]
    assert all(m and m[1] == m[2] for m in new) and all(m[1] != v for m, v in zip(new, dates + phones))
    day_first, month_first, iso, timed, short, padded, _, short_month_first = (m[1] for m in new[: len(dates)])
    day, month, year = day_first.split(".")
    assert (month_first, iso, timed) == (f"{month}/{day}/{year}", f"{year}-{month}-{day}", f"{year}-{month}-{day}T10:00")
    assert [int(n) for n in short.split(".")] == [int(n) for n in padded.split("/")] and not re.search(r"\b0", short)
    month, day, year = map(int, short_month_first.split("/"))
    datetime.date(year, month, day)
    for value, m in zip(phones, new[len(dates) :]):
        assert re.sub(r"\d", "9", m[1]) == re.sub(r"\d", "9", value)
        assert re.fullmatch(r"(1[ -])?\(?[2-9]\d\d\)?[ .-][2-9]\d\d[.-]\d{4}", m[1])
    others = ["13/25/1990", "31/2/1990", "2/30/1990", "119-555-2132", "319-155-2132", "12.25/1990", "1990-12-25-7"]
    assert replaced(spark, others) == others


def test_written_forms_of_a_number_stay_linked(spark):
    """All values are made up for the test."""
    groups = [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["319-555-2132", "(319) 555-2132", "+1 (319) 555-2132", "1-319-555-2132", "+13195552132"],
        ["+442071838750", "+44 20 7183 8750", "+44 (20) 7183-8750"],
    ]
    for group in groups:
        new = replaced(spark, [f"at {v}." for v in group])
        digits = {re.sub(r"\D", "", t)[-10 if "555" in group[0] else 0 :] for t in new}
        assert len(digits) == 1 and digits != {re.sub(r"\D", "", group[0])}
        assert [re.sub(r"\d", "9", t) for t in new] == [re.sub(r"\d", "9", f"at {v}.") for v in group]


def test_new_social_security_numbers_are_valid_and_differ(spark):
    """All values are made up for the test."""
    own = [f"{area:03d}-{group:02d}-{serial:04d}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in range(1, 300)]
    new = replaced(spark, own)
    assert len(set(new)) == len(own)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", t) for t in new)


def test_key_is_random_and_not_in_the_plan(spark, capsys):
    assert session_key(spark) != session_key(spark)
    docs = spark.createDataFrame([(1, "10.0.0.1")], "doc_id bigint, text string")
    replace_personal_data(docs, "very secret").explain("extended")
    assert "very secret" not in capsys.readouterr().out
