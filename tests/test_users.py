import pytest
from pyspark.sql import functions as F

from tidewater.functions.xml import decode_xml_text
from tidewater.plans import users
from tidewater.sinks.cells import user_cells
from tidewater.sources import user_dump
from tidewater.operators.topk import top_k_distinct_keys, top_k_per_group

from .oracle import assert_matches_sql

# Dump lines made up for the test; several are deliberately malformed.
SMALL_DUMP = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="-1" Reputation="1" AboutMe="&lt;p&gt;" />',
    '  <row Id="1" Reputation="90" />',
    '  <row Id="2" Reputation="500" />',
    '  <row Id="3" Reputation="500" Location="" />',
    '  <row Id="4" />',
    '  <row Id="5" Reputation="n/a" />',
    '  <row Id="6" reputation="700" />',
    '  <row Id="7" Reputation="2147483648" />',
    '  <row Id="8" Reputation="+5" />',
    '  <row Id="9" Reputation="12" Reputation="13" WebsiteUrl="http://x.example/?Id=" />',
    '  <row Id="10" Reputation="40" AboutMe="cut off mid',
    "",
    "</users>",
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_classification_reasons(spark):
    rows = {
        r.line: r.reason
        for r in user_dump.rejected_lines(_lines(spark, SMALL_DUMP)).collect()
    }
    assert rows['<?xml version="1.0" encoding="utf-8"?>'] == "not_a_row"
    assert rows[""] == "not_a_row"
    assert rows['  <row Id="4" />'] == "missing_reputation"
    assert rows['  <row Id="5" Reputation="n/a" />'] == "bad_reputation"
    assert rows['  <row Id="6" reputation="700" />'] == "missing_reputation"
    assert rows['  <row Id="7" Reputation="2147483648" />'] == "bad_reputation"
    assert rows['  <row Id="8" Reputation="+5" />'] == "bad_reputation"


def test_valid_users_last_value_wins(spark):
    valid = {r.id: r for r in user_dump.valid_users(_lines(spark, SMALL_DUMP)).collect()}
    assert sorted(valid) == [-1, 1, 2, 3, 9, 10]
    assert valid[9].reputation == 13
    assert valid[9].attrs["WebsiteUrl"] == "http://x.example/?Id="
    assert valid[3].location == ""
    assert valid[10].reputation == 40 and "AboutMe" not in valid[10].attrs


def test_top_k_keeps_ties_by_id(spark):
    users_df = user_dump.id_and_reputation(_lines(spark, SMALL_DUMP))
    got = [tuple(r) for r in top_k_distinct_keys(users_df, "id", "reputation", 2).collect()]
    assert got == [(2, 500), (3, 500)]


def test_top_k_distinct_keys_with_hot_key(spark):
    # One id fills most of the best rows, so the candidate window must grow.
    rows = [(1, 1000)] * 300 + [(i, 1000 - i) for i in range(2, 40)]
    df = spark.createDataFrame(rows, "id long, reputation int")
    got = [tuple(r) for r in top_k_distinct_keys(df, "id", "reputation", 5).collect()]
    want = sorted({i: r for i, r in rows}.items(), key=lambda x: (-x[1], x[0]))[:5]
    assert got == want


def test_cells_encoding(spark):
    df = spark.createDataFrame([(3, 500), (-1, -2)], "id long, reputation int")
    cells = {(r.row_key, r.qualifier): bytes(r.value) for r in user_cells(df).collect()}
    assert cells[("3", "reputation")].hex() == "000001f4"
    assert cells[("3", "id")] == b"3"
    assert cells[("-1", "reputation")].hex() == "fffffffe"


@pytest.mark.parametrize(
    "text,want",
    [
        ("&lt;p&gt;Hi&lt;/p&gt;&#xA;", "<p>Hi</p>\n"),
        ("&amp;lt;", "&lt;"),
        ("&#38;amp;", "&amp;"),
        ("caf&#233; &#x1F600; &quot;q&quot; &apos;", "café \U0001F600 \"q\" '"),
        ("&#xA;", "\n"),
        ("plain", "plain"),
    ],
)
def test_decode_xml_text(spark, text, want):
    got = spark.range(1).select(decode_xml_text(F.lit(text)).alias("t")).first().t
    assert got == want


@pytest.mark.parametrize(
    "query,sql",
    [
        (users.user_dump_rejects, users.USER_DUMP_REJECTS_SQL),
        (users.top_users, users.TOP_USERS_SQL),
        (users.job_top_users, users.TOP_USERS_SQL),
        (users.top_users_distinct_reputation, users.TOP_USERS_DISTINCT_REPUTATION_SQL),
        (users.top_users_cells, users.TOP_USERS_CELLS_SQL),
        (users.parse_user_dump, users.PARSE_USER_DUMP_SQL),
        (users.decode_user_text, users.DECODE_USER_TEXT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_users_match_sql(spark, request, query, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(query(spark, tables), sql, tables)


def test_decode_matches_python(spark, odd_dir):
    import re

    def decode(text):
        if text is None:
            return None
        pieces = re.split(r"(&#(?:x[0-9A-Fa-f]{1,6}|[0-9]{1,7});)", text)
        out = []
        for p in pieces:
            m = re.fullmatch(r"&#(x[0-9A-Fa-f]{1,6}|[0-9]{1,7});", p)
            if m:
                body = m.group(1)
                out.append(chr(int(body[1:], 16) if body.startswith("x") else int(body)))
            else:
                for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]:
                    p = p.replace(ent, ch)
                out.append(p)
        return "".join(out)

    got = users.decode_user_text(spark, odd_dir).collect()
    raw = {r.id: r for r in users.parse_user_dump(spark, odd_dir).collect()}
    assert got
    for r in got:
        src = raw[r.id]
        assert r.about_me == decode(src.attrs.get("AboutMe"))
        assert r.display_name == decode(src.display_name)


def test_top_k_same_under_repartitioning(spark):
    import random

    rng = random.Random(4)
    rows = [(rng.randrange(300), rng.randrange(50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "id long, reputation int")
    best = {}
    for i, r in rows:
        best[i] = max(best.get(i, r), r)
    want = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:10]
    for parts in (1, 7, 31):
        got = [tuple(r) for r in top_k_distinct_keys(df.repartition(parts), "id", "reputation", 10).collect()]
        assert got == want


def test_top_k_distinct_keys_stored_candidates(spark):
    rows = [(i % 50, i) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, reputation int")
    best = {}
    for i, r in rows:
        best[i] = max(best.get(i, r), r)
    want = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:7]
    got = [tuple(r) for r in top_k_distinct_keys(df, "id", "reputation", 7).collect()]
    assert got == want


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_top_users_by_location_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(users.top_users_by_location(spark, tables), users.TOP_USERS_BY_LOCATION_SQL, tables)


def test_top_k_per_group_is_cut_before_the_shuffle(spark):
    rows = spark.createDataFrame([("a", k) for k in range(50)] + [("b", 1), ("b", 1)], "g string, x int")
    best = top_k_per_group(rows, ["g"], [F.col("x").desc()], 3)
    assert sorted(map(tuple, best.collect())) == [("a", 47, 3), ("a", 48, 2), ("a", 49, 1), ("b", 1, 1), ("b", 1, 2)]
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")
