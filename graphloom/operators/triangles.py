"""Triangle counts on the simple undirected view of a graph.

Each undirected edge is oriented from the endpoint of lower degree to the one
of higher degree (ties by id).  A triangle is then found exactly once as a
two-edge path ``u -> v -> w`` closed by ``u -> w``.  With this orientation a
vertex's out-degree is at most ``sqrt(2E)``, so the number of two-edge paths
is bounded by ``E * sqrt(2E)`` even when one vertex touches a large share of
the edges (its edges all point into it and start no paths).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import both_ways, simple_undirected, vertices_of


def _triangles(edges: DataFrame) -> DataFrame:
    """Each triangle once, as ``a, b, c``."""
    pairs = simple_undirected(edges)
    deg = both_ways(pairs).groupBy(F.col("src").alias("id")).agg(F.count("*").alias("d"))
    ranked = (
        pairs.join(deg.select(F.col("id").alias("src"), F.col("d").alias("ds")), "src")
        .join(deg.select(F.col("id").alias("dst"), F.col("d").alias("dd")), "dst")
    )
    src_first = F.struct("ds", "src") < F.struct("dd", "dst")
    oriented = ranked.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
    )
    first = oriented.select(F.col("u").alias("a"), F.col("v").alias("b"))
    second = oriented.select(F.col("u").alias("b"), F.col("v").alias("c"))
    closing = oriented.select(F.col("u").alias("a"), F.col("v").alias("c"))
    return first.join(second, "b").join(closing, ["a", "c"], "left_semi").select("a", "b", "c")


def triangle_count(edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex of the graph, zeros included."""
    tri = _triangles(edges)
    per_vertex = tri.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    return vertices_of(edges).join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def graph_triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``count``: the number of triangles of the graph (0 when none)."""
    return _triangles(edges).agg(F.count("*").cast("long").alias("count"))
