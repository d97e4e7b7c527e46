"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Validated numbers and dates, and mail addresses, are replaced by others of the
same format under a secret key.  The replacement is a keyed permutation of all
values of that format (a Feistel network over mixed bases, as in Bellare,
Ristenpart, Rogaway and Stegers, "Format-preserving encryption", SAC 2009).
Equal values therefore stay equal in all documents, different ones stay
different, and nobody gets back without the key.

| Kind | Taken as valid if | Stays as it is |
| --- | --- | --- |
| mail address | local part, ``@``, domain with a final name | punctuation |
| card number | 13 to 19 digits, also in groups, with a right check digit | first digit; the check digit is made right |
| phone number | ``+``, country code, further digits, 8 to 15 in all | country code |
| North American phone number | 3-3-4 digits, area and exchange from 200 | a ``1`` before it |
| network address | four numbers up to 255 | |
| social security number | 3-2-4 digits with numbers that are issued | |
| date | a calendar date from 1900 to 2098, year first or last | the order and separators |

Dates with the year last have the day first, or the month if only that gives a date.

Only values are permuted, not how they are written.  So all written forms of a number or a date get
the same new one, each in its own form, and a North American number does with and without ``+1``.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import with_value
from tidewater.session import read_table

KINDS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "date": r"(?<![\w/.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?=[Tt]\d\d|(?![\w/-]))"
    r"|(?:0?[1-9]|[12]\d|3[01])([./])(?:0?[1-9]|[12]\d|3[01])\1(?:19|20)\d\d(?![\w/-]))",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){1,4}[ .-]?\d{2,4}(?!\w)",
    "local": r"(?<![\w+.-])(?:1[ .-]|1(?=\())?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
#: Any of the kinds, with the date's separators written out, as groups would shift.
ANY = "|".join(KINDS.values()).replace(r"([./])", "[./]").replace(r"\1", "[./]")
#: Calling codes of one and two digits; all others have three.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_AMERICAN = r"^1?[2-9]\d\d[2-9]\d{6}$"
_ROUNDS = 8
#: Days from 1900-01-01 that two digits of base 269 can number: up to 2098-02-12.
_DAY_BASE, _FIRST_DAY = 269, "1900-01-01"


def permuted(values: Column, bases: Column, key: Column, kind: str) -> Column:
    """Permute an array of digits, each below its base, among all arrays with these bases."""

    def run(own: Column) -> Column:
        half = F.floor(F.size(own["b"]) / 2)

        def one_round(state: Column, k: Column) -> Column:
            first = k % 2 == 0
            other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
            told = F.concat_ws("|", key, F.lit(kind), k.cast("string"), F.concat_ws(",", own["b"]), F.concat_ws(",", other))

            def shift(secret: Column) -> Column:
                return F.zip_with(
                    F.transform(state, lambda v, j: F.struct(v.alias("v"), j.alias("j"))),
                    own["b"],
                    lambda s, b: F.when((s["j"] < half) == first, F.pmod(s["v"] + F.pmod(F.xxhash64(secret, s["j"]), b), b)).otherwise(s["v"]),
                )

            return with_value(F.sha2(told, 256), shift)

        return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), own["v"], one_round)

    return with_value(F.struct(values.alias("v"), bases.alias("b")), run)


def _permuted_text(found: Column, key: Column, kind: str, fixed: Column, from_two: Column | None = None) -> Column:
    """Permute the digits and letters of a match after its first ``fixed`` characters.

    Digits at the places ``from_two`` stay between 2 and 9.
    """

    def as_digit(c: Column, j: Column) -> Column:
        digit, lower, upper = c.between("0", "9"), c.between("a", "z"), c.between("A", "Z")
        high = F.lit(False) if from_two is None else F.array_contains(from_two, j)
        base = F.when(j < fixed, 1).when(high, 8).when(digit, 10).when(lower | upper, 26).otherwise(1).cast("bigint")
        start = F.when(high, 50).when(digit, 48).when(lower, 97).otherwise(65).cast("bigint")
        return F.struct(c.alias("c"), base.alias("b"), start.alias("s"), F.when(base > 1, F.ascii(c) - start).otherwise(0).cast("bigint").alias("v"))

    def render(parts: Column) -> Column:
        new = permuted(parts["v"], parts["b"], key, kind)
        return F.array_join(F.zip_with(parts, new, lambda p, v: F.when(p["b"] > 1, F.char(p["s"] + v)).otherwise(p["c"])), "")

    return with_value(F.transform(F.split(found, ""), as_digit), render)


def _in_form_of(found: Column, digits: Column) -> Column:
    """``digits`` written as the digits of ``found`` are, with the same characters between them."""
    between = F.split(found, "[0-9]", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda c, d: F.concat(c, F.coalesce(d, F.lit("")))), "")


def _card(digits: Column, key: Column) -> Column:
    """Permute all digits between the first and the last, and make the last one right again."""

    def checked(changed: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(changed, d.cast("string")))
        return F.filter(tries, lambda number: F.call_function("luhn_check", number))[0]

    return with_value(_permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card", F.lit(1)), checked)


def _phone(digits: Column, key: Column) -> Column:
    """Permute the digits after the country code; an American area and exchange start from 2."""
    american, own = digits.rlike(_AMERICAN), F.length(digits) - 10
    code = F.when(american, own).otherwise(F.length(F.regexp_extract(digits, _COUNTRY, 0)))
    from_two = F.when(american, F.array(own, own + 3)).otherwise(F.array().cast("array<int>"))
    # A leading 1 isn't part of the number, so it mustn't tell numbers apart.
    number = _permuted_text(F.substring(digits, code + 1, F.length(digits)), key, "phone", F.lit(0), F.transform(from_two, lambda k: k - code))
    return F.concat(F.substring(digits, F.lit(1), code), number)


def _ssn(digits: Column, key: Column) -> Column:
    """Another issued number: the area isn't 000, 666 or from 900, and no part is all zeros."""
    area, group, serial = (F.substring(digits, *part).cast("bigint") for part in ((1, 3), (4, 2), (6, 4)))
    values = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    bases = F.array(*[F.lit(b).cast("bigint") for b in (898, 99, 9999)])

    def written(new: Column) -> Column:
        parts = ((new[0] + F.when(new[0] >= 665, 2).otherwise(1), 3), (new[1] + 1, 2), (new[2] + 1, 4))
        return F.concat(*[F.lpad(value.cast("string"), width, "0") for value, width in parts])

    return with_value(permuted(values, bases, key, "ssn"), written)


def _ip(found: Column, key: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("bigint"))
    return F.array_join(permuted(parts, F.array_repeat(F.lit(256).cast("bigint"), 4), key, "ip").cast("array<string>"), ".")


def _date(found: Column, key: Column) -> Column:
    separator, year = F.substring(found, -5, 1), F.substring(found, -4, 4)
    year_first = F.substring(found, 5, 1) == "-"
    one, two = (F.regexp_extract(found, r"^(\d\d?)[./](\d\d?)", k) for k in (1, 2))
    month_first = two.try_cast("int") > 12
    last = F.when(month_first, F.concat_ws("-", year, one, two)).otherwise(F.concat_ws("-", year, two, one))
    day = F.when(year_first, found).otherwise(last).try_cast("date")
    number = F.date_diff(day, F.lit(_FIRST_DAY).cast("date"))
    digits = F.array(F.floor(number / _DAY_BASE), (number % _DAY_BASE).cast("bigint"))
    moved = permuted(digits, F.array_repeat(F.lit(_DAY_BASE).cast("bigint"), 2), key, "date")
    new = F.date_add(F.lit(_FIRST_DAY).cast("date"), (moved[0] * _DAY_BASE + moved[1]).cast("int"))
    short = F.length(found) < 10
    new_day, new_month = (F.when(short, F.date_format(new, p)).otherwise(F.date_format(new, 2 * p)) for p in "dM")
    first, second = F.when(month_first, new_month).otherwise(new_day), F.when(month_first, new_day).otherwise(new_month)
    text = F.when(year_first, F.date_format(new, "yyyy-MM-dd")).otherwise(
        F.concat(first, separator, second, separator, F.date_format(new, "yyyy"))
    )
    return F.when(number.between(0, _DAY_BASE**2 - 1), text)


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one match of :data:`ANY`, or the match itself if its value isn't valid."""

    def of(kind: str) -> Column:
        return found.rlike(f"^(?:{KINDS[kind]})$")

    def numbers(digits: Column) -> Column:
        return (
            F.when(found.startswith("+"), F.when(F.length(digits).between(8, 15), _phone(digits, key)))
            .when(of("ssn"), _ssn(digits, key))
            .when(of("local"), _phone(digits, key))
            .when(F.call_function("luhn_check", digits), _card(digits, key))
        )

    new = (
        F.when(found.contains("@"), _permuted_text(found, key, "mail", F.lit(0)))
        .when(of("ip"), _ip(found, key))
        .when(of("date"), _date(found, key))
        .otherwise(_in_form_of(found, with_value(F.regexp_replace(found, "[^0-9]", ""), numbers)))
    )
    return F.coalesce(new, found)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every valid personal value in ``text`` replaced by its pseudonym under ``key``.

    All rows, other columns and all other characters of the texts stay as they
    are; null texts stay null.  The key comes from a table of one row, so that
    query plans and the logs that hold them don't show it.
    """
    secret = f"secret-{uuid.uuid4().hex}"
    keyed = docs.crossJoin(F.broadcast(docs.sparkSession.createDataFrame([(key,)], f"`{secret}` string")))
    text = F.col("text").cast("string")
    # Texts without digits and mail addresses need no search: for them all of this is null.
    searched = F.when(text.rlike("[0-9@]"), text)
    found = F.regexp_extract_all(searched, F.lit(ANY), F.lit(0))
    pairs = F.arrays_zip(F.split(searched, ANY, -1).alias("own"), F.transform(found, lambda m: pseudonym(m, F.col(secret))).alias("new"))
    joined = F.array_join(F.transform(pairs, lambda p: F.concat(p["own"], F.coalesce(p["new"], F.lit("")))), "")
    return keyed.withColumn("text", F.coalesce(joined, text)).drop(secret)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text of ``documents`` with pseudonyms, and whether it held personal data.

    The key is the session's setting ``tidewater.pseudonyms.secret``; without one,
    each call draws a key of its own.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs.withColumn("before", F.col("text")), session_key(spark))
    return replaced.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("changed"))


def session_key(spark: SparkSession) -> str:
    """The secret key of pseudonyms: the one that is set, or a new random one."""
    return spark.conf.get("tidewater.pseudonyms.secret", None) or secrets.token_hex(32)
