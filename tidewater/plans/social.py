"""Jobs over a follower graph: ``persons(person_id, name, age)`` and ``follows(src, dst, likes)``.

Vertices are the distinct person ids, a repeated id keeping its row with the
smallest (name, age), nulls lowest, plus every edge endpoint without a person
row (null name and age).  Every follows row is an edge: self-loops, parallel
and repeated edges all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import shortest_decimal
from tidewater.operators import graph as g
from tidewater.operators.components import connected_components
from tidewater.operators.topk import top_k
from tidewater.session import materialize, read_table

TRIPLET_COLUMNS = ["src", "src_name", "src_age", "dst", "dst_name", "dst_age", "likes"]


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows collapsed to one per id: ``(id, name, age)``."""
    rows = read_table(spark, tables_dir, "persons").select("person_id", "name", "age")
    return g.collapse_vertices(rows, "person_id", ["name", "age"])


def follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follows").select("src", "dst", "likes")


def follower_graph(spark: SparkSession, tables_dir: str) -> g.Graph:
    return g.Graph(persons(spark, tables_dir), follows(spark, tables_dir))


def all_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with ``known`` and both degrees."""
    return g.with_endpoints(persons(spark, tables_dir), follows(spark, tables_dir))


# ---------------------------------------------------------------- vertices and edges

def social_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex set: persons collapsed by id plus unknown edge endpoints."""
    return all_vertices(spark, tables_dir).select("id", "name", "age", "known")


def dangling_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose source, destination or both have no person row."""
    ids = read_table(spark, tables_dir, "persons").select(F.col("person_id").alias("id")).distinct()
    flags = ids.select("id", F.lit(True).alias("known"))
    edges = g.attach_both_endpoints(follows(spark, tables_dir), flags, ["known"], "left")
    missing = (
        F.when(F.col("src_known").isNull() & F.col("dst_known").isNull(), F.lit("both"))
        .when(F.col("src_known").isNull(), F.lit("src"))
        .when(F.col("dst_known").isNull(), F.lit("dst"))
    )
    return edges.select("src", "dst", "likes", missing.alias("missing")).where(F.col("missing").isNotNull())


def persons_at_least_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices aged 30 or more (unknown endpoints have no age, so only persons qualify)."""
    return persons(spark, tables_dir).where(F.col("age") >= 30)


def follow_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge with the name and age of both endpoints."""
    graph = follower_graph(spark, tables_dir)
    return g.triplets(graph.vertices, graph.edges, ["name", "age"]).select(*TRIPLET_COLUMNS)


def strong_likes_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with more than five likes, with both endpoints' attributes."""
    graph = follower_graph(spark, tables_dir)
    strong = graph.edges.where(F.col("likes") > 5)
    return g.triplets(graph.vertices, strong, ["name", "age"]).select(*TRIPLET_COLUMNS)


# ---------------------------------------------------------------- degrees

def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming edges per destination id; ids without in-edges have no row."""
    return g.in_degrees(follows(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing edges per source id; ids without out-edges have no row."""
    return g.out_degrees(follows(spark, tables_dir))


def person_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its in- and out-degree, 0 when it has none."""
    return all_vertices(spark, tables_dir).select("id", "name", "age", "in_deg", "out_deg")


def balanced_degree_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    return (
        all_vertices(spark, tables_dir)
        .where(F.col("in_deg") == F.col("out_deg"))
        .select("id", "name", F.col("in_deg").alias("degree"))
    )


def likes_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination: number of in-edges and the total of their likes (null if all null)."""
    return g.aggregate_messages(
        follows(spark, tables_dir),
        "dst",
        [F.count(F.lit(1)).alias("n_edges"), F.sum("likes").cast("bigint").alias("total_likes")],
    )


def top_followed_persons(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k vertices with the most in-edges, ties to the smaller id."""
    vertices = all_vertices(spark, tables_dir).select("id", "name", "in_deg")
    return top_k(vertices, k, [F.col("in_deg").desc(), F.col("id").asc()])


# ---------------------------------------------------------------- follower statistics

def _follower_stats(graph: g.Graph, hot_src: DataFrame | None = None) -> DataFrame:
    """Per vertex with followers: the oldest follower and the mean follower age."""
    entries = g.follower_entries(graph.vertices, graph.edges, hot=hot_src)
    return g.aggregate_messages(
        entries, "dst", [g.oldest_follower_aggregate(), F.avg("src_age").alias("mean_age")]
    )


def oldest_follower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest follower of each vertex that has one; ties go to the smaller follower id."""
    graph = follower_graph(spark, tables_dir)
    entries = g.follower_entries(graph.vertices, graph.edges)
    return g.aggregate_messages(entries, "dst", [g.oldest_follower_aggregate()]).select(
        "id", "oldest.follower_id", "oldest.follower_name", "oldest.follower_age"
    )


def mean_follower_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age of each vertex's followers, one term per in-edge."""
    graph = follower_graph(spark, tables_dir)
    entries = g.follower_entries(graph.vertices, graph.edges)
    return g.aggregate_messages(entries, "dst", [F.avg("src_age").alias("mean_age")])


# ---------------------------------------------------------------- subgraph and components

def _over_30(spark: SparkSession, tables_dir: str) -> g.Graph:
    return g.subgraph(follower_graph(spark, tables_dir), F.col("age") > 30)


def subgraph_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose two endpoints are both older than thirty."""
    return _over_30(spark, tables_dir).edges.select("src", "dst", "likes")


def components_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component label (smallest id) of each vertex of the over-thirty subgraph."""
    sub = _over_30(spark, tables_dir)
    return connected_components(sub.vertices.select("id"), sub.edges)


def vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex id once: person ids and edge endpoints, in one aggregation."""
    people = read_table(spark, tables_dir, "persons").select(F.col("person_id").alias("id"))
    ends = follows(spark, tables_dir).select(F.explode(F.array("src", "dst")).alias("id"))
    return people.unionByName(ends).where(F.col("id").isNotNull()).distinct()


def components_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component label (smallest id) of every vertex of the whole graph."""
    return connected_components(vertex_ids(spark, tables_dir), follows(spark, tables_dir))


def component_sizes_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices and edges of each component of the over-thirty subgraph."""
    sub = _over_30(spark, tables_dir)
    labels = materialize(connected_components(sub.vertices.select("id"), sub.edges), "component_labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    # Counted per vertex first, so both sides of the join hold each id once.
    per_vertex = sub.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    edge_counts = per_vertex.join(labels, "id").groupBy("component").agg(F.sum("n").alias("n_edges"))
    return sizes.join(edge_counts, "component", "left").select(
        "component", "n_vertices", F.coalesce(F.col("n_edges"), F.lit(0)).cast("bigint").alias("n_edges")
    )


# ---------------------------------------------------------------- profile

def job_social_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vertex: degrees, oldest follower, mean follower age, over-thirty component.

    The vertices with their degrees are stored once; all parts read them, and the degrees tell which ids are hot.
    """
    vertices = materialize(all_vertices(spark, tables_dir), "vertices")
    graph = g.Graph(vertices.where("known").select("id", "name", "age"), follows(spark, tables_dir))
    hot = g.hot_ends(vertices)
    stats = _follower_stats(graph, hot["src"])
    over_30 = g.subgraph(graph, F.col("age") > 30, hot=hot)
    components = connected_components(over_30.vertices.select("id"), over_30.edges)
    # All three sides hold each id once, so these joins are co-partitioned and unskewed.
    joined = vertices.join(stats, "id", "left").join(components, "id", "left")
    return joined.select(
        "id", "name", "age", "in_deg", "out_deg",
        F.col("oldest.follower_name").alias("oldest_name"),
        F.col("oldest.follower_age").alias("oldest_age"),
        F.col("mean_age").alias("mean_follower_age"),
        "component",
    )


# ---------------------------------------------------------------- report sentences

def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with a name: only persons have one."""
    return persons(spark, tables_dir).where(F.col("name").isNotNull())


def follower_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'<follower> is the oldest follower of <name>.' or '<name> does not have any followers.'"""
    stats = _follower_stats(follower_graph(spark, tables_dir)).select("id", "oldest")
    joined = _named(spark, tables_dir).join(stats, "id", "left")
    line = F.when(
        F.col("oldest").isNull(), F.concat(F.col("name"), F.lit(" does not have any followers."))
    ).otherwise(
        F.concat(F.col("oldest.follower_name"), F.lit(" is the oldest follower of "), F.col("name"), F.lit("."))
    )
    return joined.select("id", line.alias("line"))


def mean_age_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'The average age of <name>'s followers is <m>.' or the no-followers sentence."""
    stats = _follower_stats(follower_graph(spark, tables_dir)).select("id", "mean_age")
    joined = _named(spark, tables_dir).join(stats, "id", "left")
    line = F.when(
        F.col("mean_age").isNull(), F.concat(F.col("name"), F.lit(" does not have any followers."))
    ).otherwise(
        F.concat(F.lit("The average age of "), F.col("name"), F.lit("'s followers is "),
                 shortest_decimal(F.col("mean_age")), F.lit("."))
    )
    return joined.select("id", line.alias("line"))


def liked_by_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'User <id> is called <name> and is liked by <in_deg> people.'"""
    degrees = g.in_degrees(follows(spark, tables_dir))
    joined = _named(spark, tables_dir).join(degrees, "id", "left")
    line = F.format_string(
        "User %d is called %s and is liked by %d people.",
        F.col("id"), F.col("name"), F.coalesce(F.col("in_deg"), F.lit(0)),
    )
    return joined.select("id", line.alias("line"))


def age_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'<name> is <age>' for named vertices aged 30 or more."""
    rows = _named(spark, tables_dir).where(F.col("age") >= 30)
    return rows.select("id", F.format_string("%s is %d", F.col("name"), F.col("age")).alias("line"))


def component_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'<name> is in component <c>' for named vertices older than thirty."""
    labels = components_over_30(spark, tables_dir)
    joined = _named(spark, tables_dir).join(labels, "id", "inner")
    line = F.format_string("%s is in component %d", F.col("name"), F.col("component"))
    return joined.select("id", line.alias("line"))


def _named_triplets(spark: SparkSession, tables_dir: str, strong_only: bool) -> DataFrame:
    graph = follower_graph(spark, tables_dir)
    edges = graph.edges.where(F.col("likes") > 5) if strong_only else graph.edges
    named = graph.vertices.where(F.col("name").isNotNull()).select("id", "name")
    return g.attach_both_endpoints(edges, named, ["name"], "inner")


def likes_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'<src name> likes <dst name>' for every edge between two named vertices."""
    rows = _named_triplets(spark, tables_dir, strong_only=False)
    return rows.select("src", "dst", F.concat(F.col("src_name"), F.lit(" likes "), F.col("dst_name")).alias("line"))


def strong_likes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'<src name> loves <dst name>' for edges with more than five likes between named vertices."""
    rows = _named_triplets(spark, tables_dir, strong_only=True)
    return rows.select("src", "dst", F.concat(F.col("src_name"), F.lit(" loves "), F.col("dst_name")).alias("line"))


# The results stated in SQL (DuckDB dialect) over ``persons`` and ``follows``.  The shared
# prefix builds the vertex set; components use a recursive reachability query.

def _graph_prefix(recursive: bool = False) -> str:
    return ("WITH RECURSIVE" if recursive else "WITH") + """
pv AS (
  SELECT id, name, age FROM (
    SELECT person_id AS id, name, age,
           row_number() OVER (PARTITION BY person_id ORDER BY name, age NULLS FIRST) AS rn
    FROM persons) t WHERE rn = 1
), deg AS (
  SELECT id, sum(i) AS in_deg, sum(o) AS out_deg FROM (
    SELECT src AS id, 0 AS i, 1 AS o FROM follows
    UNION ALL SELECT dst, 1, 0 FROM follows) e
  GROUP BY id
), v AS (
  SELECT coalesce(pv.id, deg.id) AS id, pv.name, pv.age, pv.id IS NOT NULL AS known,
         CAST(coalesce(deg.in_deg, 0) AS BIGINT) AS in_deg,
         CAST(coalesce(deg.out_deg, 0) AS BIGINT) AS out_deg
  FROM pv FULL JOIN deg ON pv.id = deg.id
), fe AS (
  SELECT f.dst, f.src, a.name, a.age FROM follows f JOIN v a ON a.id = f.src WHERE a.age IS NOT NULL
), oldest AS (
  SELECT id, follower_id, follower_name, follower_age FROM (
    SELECT dst AS id, src AS follower_id, name AS follower_name, age AS follower_age,
           row_number() OVER (PARTITION BY dst ORDER BY age DESC, src) AS rn FROM fe) t
  WHERE rn = 1
), mean_age AS (
  SELECT dst AS id, avg(age) AS mean_age FROM fe GROUP BY dst
)"""


_COMPONENTS_OVER_30_CTE = """
, kept AS (SELECT id FROM v WHERE age > 30)
, ke AS (SELECT f.src AS a, f.dst AS b FROM follows f
         JOIN kept s ON s.id = f.src JOIN kept d ON d.id = f.dst)
, und AS (SELECT a, b FROM ke UNION SELECT b, a FROM ke)
, reach(id, comp) AS (
    SELECT id, id FROM kept
    UNION
    SELECT u.b, r.comp FROM reach r JOIN und u ON u.a = r.id
)
, comps AS (SELECT id, min(comp) AS component FROM reach GROUP BY id)
"""

SOCIAL_GRAPH_VERTICES_SQL = _graph_prefix() + " SELECT id, name, age, known FROM v"

DANGLING_FOLLOWS_SQL = """
WITH ids AS (SELECT DISTINCT person_id FROM persons)
SELECT f.src, f.dst, f.likes,
       CASE WHEN s.person_id IS NULL AND d.person_id IS NULL THEN 'both'
            WHEN s.person_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM follows f
LEFT JOIN ids s ON f.src = s.person_id
LEFT JOIN ids d ON f.dst = d.person_id
WHERE s.person_id IS NULL OR d.person_id IS NULL
"""

PERSONS_AT_LEAST_30_SQL = _graph_prefix() + " SELECT id, name, age FROM v WHERE age >= 30"

_TRIPLETS_SELECT = """
SELECT f.src, a.name AS src_name, a.age AS src_age, f.dst, b.name AS dst_name, b.age AS dst_age, f.likes
FROM follows f LEFT JOIN v a ON a.id = f.src LEFT JOIN v b ON b.id = f.dst
"""

FOLLOW_TRIPLETS_SQL = _graph_prefix() + _TRIPLETS_SELECT

STRONG_LIKES_TRIPLETS_SQL = _graph_prefix() + _TRIPLETS_SELECT + " WHERE f.likes > 5"

IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_deg FROM follows GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_deg FROM follows GROUP BY src"

PERSON_DEGREES_SQL = _graph_prefix() + " SELECT id, name, age, in_deg, out_deg FROM v"

BALANCED_DEGREE_PERSONS_SQL = _graph_prefix() + """
SELECT id, name, in_deg AS degree FROM v WHERE in_deg = out_deg
"""

LIKES_RECEIVED_SQL = """
SELECT dst AS id, count(*) AS n_edges, CAST(sum(likes) AS BIGINT) AS total_likes
FROM follows GROUP BY dst
"""

TOP_FOLLOWED_PERSONS_SQL = _graph_prefix() + """
SELECT id, name, in_deg FROM v ORDER BY in_deg DESC, id LIMIT 10
"""

OLDEST_FOLLOWER_SQL = _graph_prefix() + " SELECT * FROM oldest"

MEAN_FOLLOWER_AGE_SQL = _graph_prefix() + " SELECT * FROM mean_age"

SUBGRAPH_OVER_30_SQL = _graph_prefix() + """
SELECT f.src, f.dst, f.likes FROM follows f
JOIN v a ON a.id = f.src JOIN v b ON b.id = f.dst
WHERE a.age > 30 AND b.age > 30
"""

COMPONENTS_OVER_30_SQL = _graph_prefix(True) + _COMPONENTS_OVER_30_CTE + " SELECT id, component FROM comps"

COMPONENTS_ALL_SQL = _graph_prefix(True) + """
, und AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows)
, reach(id, comp) AS (
    SELECT id, id FROM v
    UNION
    SELECT u.b, r.comp FROM reach r JOIN und u ON u.a = r.id
)
SELECT id, min(comp) AS component FROM reach GROUP BY id
"""

COMPONENT_SIZES_OVER_30_SQL = _graph_prefix(True) + _COMPONENTS_OVER_30_CTE + """
SELECT c.component, count(*) AS n_vertices,
       CAST(coalesce(max(e.n), 0) AS BIGINT) AS n_edges
FROM comps c
LEFT JOIN (SELECT c2.component, count(*) AS n FROM ke JOIN comps c2 ON c2.id = ke.a
           GROUP BY c2.component) e ON e.component = c.component
GROUP BY c.component
"""

JOB_SOCIAL_PROFILE_SQL = _graph_prefix(True) + _COMPONENTS_OVER_30_CTE + """
SELECT v.id, v.name, v.age, v.in_deg, v.out_deg,
       o.follower_name AS oldest_name, o.follower_age AS oldest_age,
       m.mean_age AS mean_follower_age, c.component
FROM v LEFT JOIN oldest o ON o.id = v.id
LEFT JOIN mean_age m ON m.id = v.id
LEFT JOIN comps c ON c.id = v.id
"""

FOLLOWER_REPORT_LINES_SQL = _graph_prefix() + """
SELECT pv.id,
       CASE WHEN o.id IS NULL THEN pv.name || ' does not have any followers.'
            ELSE o.follower_name || ' is the oldest follower of ' || pv.name || '.' END AS line
FROM pv LEFT JOIN oldest o ON o.id = pv.id
"""

MEAN_AGE_REPORT_LINES_SQL = _graph_prefix() + """
SELECT pv.id,
       CASE WHEN m.id IS NULL THEN pv.name || ' does not have any followers.'
            ELSE 'The average age of ' || pv.name || '''s followers is '
                 || CAST(m.mean_age AS VARCHAR) || '.' END AS line
FROM pv LEFT JOIN mean_age m ON m.id = pv.id
"""

LIKED_BY_REPORT_LINES_SQL = _graph_prefix() + """
SELECT pv.id, 'User ' || pv.id || ' is called ' || pv.name || ' and is liked by '
              || coalesce(d.n, 0) || ' people.' AS line
FROM pv LEFT JOIN (SELECT dst, count(*) AS n FROM follows GROUP BY dst) d ON d.dst = pv.id
"""

AGE_REPORT_LINES_SQL = _graph_prefix() + """
SELECT id, name || ' is ' || age AS line FROM pv WHERE age >= 30
"""

COMPONENT_REPORT_LINES_SQL = _graph_prefix(True) + _COMPONENTS_OVER_30_CTE + """
SELECT pv.id, pv.name || ' is in component ' || c.component AS line
FROM pv JOIN comps c ON c.id = pv.id
"""

LIKES_REPORT_LINES_SQL = _graph_prefix() + """
SELECT f.src, f.dst, a.name || ' likes ' || b.name AS line
FROM follows f JOIN pv a ON a.id = f.src JOIN pv b ON b.id = f.dst
"""

STRONG_LIKES_REPORT_SQL = _graph_prefix() + """
SELECT f.src, f.dst, a.name || ' loves ' || b.name AS line
FROM follows f JOIN pv a ON a.id = f.src JOIN pv b ON b.id = f.dst
WHERE f.likes > 5
"""
