"""Property graphs as a pair of DataFrames.

A graph is ``vertices(id, ...)`` and ``edges(src, dst, ...)``.  Edges form a
directed multigraph: self-loops, parallel and repeated edges are all kept and
all counted.  Vertex attributes reach the edges by joins on the endpoint ids;
those joins are salted, because a few vertices (popular accounts) can be the
endpoint of a large share of all edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.skew import DEFAULT_SKEW, SkewSettings, fetch_hot, hot_from_counts, hot_keys, salted_join


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame  # id bigint, name string, age int (name and age may be null)
    edges: DataFrame     # src bigint, dst bigint, likes int


def collapse_vertices(rows: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """One row per id: the row whose attribute tuple sorts first (nulls lowest).

    The aggregation combines map-side, so an id repeated on many rows costs one
    partial row per task.
    """
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("best")
    return (
        rows.groupBy(F.col(id_col).alias("id"))
        .agg(best)
        .select("id", *[F.col(f"best.{a}").alias(a) for a in attrs])
    )


def endpoint_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_deg, out_deg)`` for every id that is an endpoint of some edge.

    One pass and one aggregation: each edge contributes an out-edge to ``src``
    and an in-edge to ``dst`` (a self-loop adds one to both).
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("in_deg"), F.sum("o").cast("bigint").alias("out_deg")
    )


def with_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """All vertices: the given ones plus edge endpoints without a row (null attributes).

    Adds ``known`` (the id had a vertex row) and both degrees, 0 when none.
    Both inputs are aggregated by id, so the full outer join needs no further
    shuffle.
    """
    degrees = endpoint_degrees(edges)
    known = vertices.withColumn("known", F.lit(True))
    joined = known.join(degrees, "id", "full")
    return joined.select(
        "id",
        *[c for c in vertices.columns if c != "id"],
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("in_deg"), F.lit(0)).cast("bigint").alias("in_deg"),
        F.coalesce(F.col("out_deg"), F.lit(0)).cast("bigint").alias("out_deg"),
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_deg)`` for each destination; vertices without in-edges have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_deg"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_deg)`` for each source; vertices without out-edges have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_deg"))


def attach_endpoint(
    edges: DataFrame,
    vertices: DataFrame,
    end: str,
    attrs: list[str],
    how: str = "left",
    settings: SkewSettings = DEFAULT_SKEW,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``<end>_<attr>`` columns with the attributes of the ``end`` vertex of each edge.

    ``hot`` may give the hot endpoint ids (see :func:`hot_keys`) when ``edges``
    is itself the result of a join and counting it again would be wasteful.
    """
    side = vertices.select(
        F.col("id").alias(end), *[F.col(a).alias(f"{end}_{a}") for a in attrs]
    )
    return salted_join(edges, side, end, how, settings, hot=hot)


def attach_both_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    attrs: list[str],
    how: str = "left",
    settings: SkewSettings = DEFAULT_SKEW,
    hot: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Attach both endpoints; hot ids of each end are counted on the plain edges, unless ``hot`` gives them."""
    hot = hot or {"src": hot_keys(edges, "src", settings), "dst": hot_keys(edges, "dst", settings)}
    with_src = attach_endpoint(edges, vertices, "src", attrs, how, settings, hot=hot["src"])
    return attach_endpoint(with_src, vertices, "dst", attrs, how, settings, hot=hot["dst"])


def hot_ends(vertices: DataFrame, settings: SkewSettings = DEFAULT_SKEW) -> dict[str, DataFrame]:
    """Hot ids of each end of the edges, from the degrees of :func:`with_endpoints`."""
    return {
        end: fetch_hot(hot_from_counts(vertices.where("id is not null").select(F.col("id").alias(end), degree), end, degree, settings), settings)
        for end, degree in (("src", "out_deg"), ("dst", "in_deg"))
    }


def triplets(
    vertices: DataFrame, edges: DataFrame, attrs: list[str], settings: SkewSettings = DEFAULT_SKEW
) -> DataFrame:
    """Every edge with the attributes of both endpoints (null for unknown endpoints)."""
    return attach_both_endpoints(edges, vertices, attrs, "left", settings)


def aggregate_messages(
    edges_with_attrs: DataFrame, receiver: str, aggregates: list[Column], where: Column | None = None
) -> DataFrame:
    """Send one message per edge to ``receiver`` and merge them with ``aggregates``.

    ``edges_with_attrs`` carries whatever endpoint attributes the messages read
    (see :func:`attach_endpoint`); only the needed endpoint is joined.  The merge
    is an aggregation with map-side partial results, so a receiver with many
    in-edges is reduced in every task before the shuffle.
    """
    rows = edges_with_attrs if where is None else edges_with_attrs.where(where)
    return rows.groupBy(F.col(receiver).alias("id")).agg(*aggregates)


def follower_entries(
    vertices: DataFrame, edges: DataFrame, settings: SkewSettings = DEFAULT_SKEW, hot: DataFrame | None = None
) -> DataFrame:
    """One row per in-edge whose source has a known age: ``dst, src, src_name, src_age``."""
    aged = vertices.where(F.col("age").isNotNull())
    return attach_endpoint(edges.select("src", "dst"), aged, "src", ["name", "age"], "inner", settings, hot)


def oldest_follower_aggregate() -> Column:
    """Oldest follower entry, ties to the smallest follower id."""
    return F.min_by(
        F.struct(F.col("src").alias("follower_id"), F.col("src_name").alias("follower_name"),
                 F.col("src_age").alias("follower_age")),
        F.struct(-F.col("src_age").cast("bigint"), F.col("src")),
    ).alias("oldest")


def subgraph(
    graph: Graph, keep: Column, settings: SkewSettings = DEFAULT_SKEW, hot: dict[str, DataFrame] | None = None
) -> Graph:
    """Vertices passing ``keep`` and the edges whose two endpoints both pass."""
    kept = graph.vertices.where(keep)
    flags = kept.select("id", F.lit(True).alias("ok"))
    edges = attach_both_endpoints(graph.edges, flags, ["ok"], "inner", settings, hot)
    return Graph(kept, edges.drop("src_ok", "dst_ok"))
