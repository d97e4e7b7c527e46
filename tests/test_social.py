import pytest
from pyspark.sql import functions as F

from tidewater.functions.formatting import shortest_decimal
from tidewater.operators import graph as g
from tidewater.operators.components import ComponentsDidNotConverge, connected_components
from tidewater.operators.skew import SkewSettings, row_salt, salted_join
from tidewater.plans import social

from .oracle import assert_matches_sql

# A graph made up for the test.  Everybody follows somebody; Noor has no followers.
PEOPLE = [(11, "Noor", 61), (12, "Ivo", 19), (13, "Mei", 44), (14, "Tariq", 33), (15, "Lena", 30), (16, "Oskar", 72), (17, "Pia", 38)]
EDGES = [(11, 12, 3), (13, 12, 9), (16, 12, 1), (12, 13, 4), (14, 13, 6), (17, 14, 2), (14, 17, 5), (15, 16, 8), (11, 15, 7)]

TINY = SkewSettings(hot_rows=2, max_hot_keys=3, rows_per_salt=1, max_salts=4)


@pytest.fixture()
def small_graph(spark):
    v = spark.createDataFrame(PEOPLE, "id long, name string, age int")
    e = spark.createDataFrame(EDGES, "src long, dst long, likes int")
    return g.Graph(v, e)


def test_degrees_and_followers(spark, small_graph):
    v = {r.id: r for r in g.with_endpoints(small_graph.vertices, small_graph.edges).collect()}
    assert [v[i].in_deg for i in range(11, 18)] == [0, 3, 2, 1, 1, 1, 1]
    assert [v[i].out_deg for i in range(11, 18)] == [2, 1, 1, 2, 1, 1, 1]
    entries = g.follower_entries(small_graph.vertices, small_graph.edges, TINY)
    stats = {
        r.id: r
        for r in g.aggregate_messages(
            entries, "dst", [g.oldest_follower_aggregate(), F.avg("src_age").alias("mean_age")]
        ).collect()
    }
    names = {i: stats[i].oldest.follower_name for i in stats}
    assert names == {12: "Oskar", 13: "Tariq", 14: "Pia", 15: "Noor", 16: "Lena", 17: "Tariq"}
    assert stats[12].mean_age == 59.0 and stats[13].mean_age == 26.0


def test_subgraph_components(spark, small_graph):
    sub = g.subgraph(small_graph, F.col("age") > 30, TINY)
    got = {r.id: r.component for r in connected_components(sub.vertices.select("id"), sub.edges, settings=TINY).collect()}
    assert got == {11: 11, 13: 13, 14: 13, 16: 16, 17: 13}


def test_components_long_chain_and_isolated(spark):
    n = 3000
    ids = spark.range(1, n + 1).select(F.col("id"))
    # A chain numbered out of order, plus a separate triangle and isolated ids.
    chain = spark.range(1, n).select(
        ((F.col("id") * 7919) % n + 1).alias("src"), (((F.col("id") + 1) * 7919) % n + 1).alias("dst")
    )
    extra = spark.createDataFrame([(n + 1, n + 2), (n + 2, n + 3), (n + 3, n + 1), (n + 5, n + 5)], "src long, dst long")
    all_ids = ids.unionByName(spark.range(n + 1, n + 7).select("id"))
    labels = {r.id: r.component for r in connected_components(all_ids, chain.unionByName(extra)).collect()}
    assert all(labels[i] == 1 for i in range(1, n + 1))
    assert labels[n + 1] == labels[n + 2] == labels[n + 3] == n + 1
    assert labels[n + 4] == n + 4 and labels[n + 5] == n + 5 and labels[n + 6] == n + 6


def test_components_match_union_find(spark):
    import random

    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in range(400):
        members.setdefault(find(i), []).append(i)
    want = {i: min(m) for m in members.values() for i in m}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(spark.range(400), df, settings=TINY).collect()}
    assert got == want


def test_components_round_limit_raises(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(spark.range(1, 201), chain, max_rounds=1)


def test_salts_do_not_depend_on_row_order(spark):
    rows = [(1, i) for i in range(60)]

    def salts(order):
        df = spark.createDataFrame(order, "k long, x long")
        return {r.x: r.salt for r in df.select("x", row_salt(df.columns, F.lit(4)).alias("salt")).collect()}

    assert salts(rows) == salts(rows[::-1]) and set(salts(rows).values()) == {0, 1, 2, 3}


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (3, 2), (None, 3)], "k long, x long")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k long, s string")
    for how in ("inner", "left"):
        got = sorted(map(tuple, salted_join(big, small, "k", how, TINY).select("k", "x", "s").collect()),
                     key=str)
        want = sorted(map(tuple, big.join(small, "k", how).select("k", "x", "s").collect()), key=str)
        assert got == want


@pytest.mark.parametrize("x,text", [(34.5, "34.5"), (60.0, "60.0"), (36.58686440677966, "36.58686440677966"),
                                    (100.0 / 3, "33.333333333333336"), (0.1 + 0.2, "0.30000000000000004")])
def test_shortest_decimal(spark, x, text):
    assert spark.range(1).select(shortest_decimal(F.lit(x)).alias("t")).first().t == text


CASES = [
    ("social_graph_vertices", social.SOCIAL_GRAPH_VERTICES_SQL),
    ("dangling_follows", social.DANGLING_FOLLOWS_SQL),
    ("persons_at_least_30", social.PERSONS_AT_LEAST_30_SQL),
    ("follow_triplets", social.FOLLOW_TRIPLETS_SQL),
    ("strong_likes_triplets", social.STRONG_LIKES_TRIPLETS_SQL),
    ("in_degrees", social.IN_DEGREES_SQL),
    ("out_degrees", social.OUT_DEGREES_SQL),
    ("person_degrees", social.PERSON_DEGREES_SQL),
    ("balanced_degree_persons", social.BALANCED_DEGREE_PERSONS_SQL),
    ("likes_received", social.LIKES_RECEIVED_SQL),
    ("top_followed_persons", social.TOP_FOLLOWED_PERSONS_SQL),
    ("oldest_follower", social.OLDEST_FOLLOWER_SQL),
    ("mean_follower_age", social.MEAN_FOLLOWER_AGE_SQL),
    ("subgraph_over_30", social.SUBGRAPH_OVER_30_SQL),
    ("components_over_30", social.COMPONENTS_OVER_30_SQL),
    ("components_all", social.COMPONENTS_ALL_SQL),
    ("component_sizes_over_30", social.COMPONENT_SIZES_OVER_30_SQL),
    ("job_social_profile", social.JOB_SOCIAL_PROFILE_SQL),
    ("follower_report_lines", social.FOLLOWER_REPORT_LINES_SQL),
    ("mean_age_report_lines", social.MEAN_AGE_REPORT_LINES_SQL),
    ("liked_by_report_lines", social.LIKED_BY_REPORT_LINES_SQL),
    ("age_report_lines", social.AGE_REPORT_LINES_SQL),
    ("component_report_lines", social.COMPONENT_REPORT_LINES_SQL),
    ("likes_report_lines", social.LIKES_REPORT_LINES_SQL),
    ("strong_likes_report", social.STRONG_LIKES_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_social_matches_sql(spark, request, name, sql, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(social, name)(spark, tables), sql, tables)


def test_graph_edge_cases(spark):
    # People and follows made up for the test.  Person 2 appears twice; the
    # smaller (name, age) row wins, a null age sorting lowest.
    people = spark.createDataFrame(
        [(1, "Ann", 40), (2, "Zed", 41), (2, "Bea", None), (3, "Cal", 30), (4, "Dot", 50), (5, "Eve", 50)],
        "person_id long, name string, age int",
    )
    edges = spark.createDataFrame(
        [(1, 1, 3), (4, 1, 6), (5, 1, 6), (2, 1, 1), (2, 1, 1), (3, 99, 9)],
        "src long, dst long, likes int",
    )
    vertices = g.collapse_vertices(people, "person_id", ["name", "age"])
    got = {r.id: r for r in g.with_endpoints(vertices, edges).collect()}
    assert (got[2].name, got[2].age) == ("Bea", None)
    assert got[99].known is False and got[99].name is None and got[99].in_deg == 1
    assert (got[1].in_deg, got[1].out_deg) == (5, 1)
    entries = g.follower_entries(vertices, edges, TINY)
    stats = {r.id: r.oldest for r in g.aggregate_messages(entries, "dst", [g.oldest_follower_aggregate()]).collect()}
    # Followers of 1: itself (40), 4 and 5 (both 50), 2 twice (no age): the tie goes to id 4.
    assert (stats[1].follower_id, stats[1].follower_age) == (4, 50)
    at_least_30 = {r.id for r in vertices.where(F.col("age") >= 30).collect()}
    over_30 = g.subgraph(g.Graph(vertices, edges), F.col("age") > 30, TINY)
    assert 3 in at_least_30 and 3 not in {r.id for r in over_30.vertices.collect()}
    assert {(r.src, r.dst) for r in over_30.edges.collect()} == {(1, 1), (4, 1), (5, 1)}
