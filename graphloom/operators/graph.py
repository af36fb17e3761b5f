"""Analytic graphs: edge tables ``(src, dst, weight)`` and the views algorithms use.

An analytic graph is a directed multigraph given by its edges; its vertices
are the edge endpoints.  Helpers here derive the undirected, simple or
weighted views, and join vertex state to edges with a broadcast only when the
state's size is known to fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, fits_broadcast


def as_graph(df: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None) -> DataFrame:
    """Edges with long endpoints and a double weight (1.0 when absent or null)."""
    w = F.lit(1.0) if weight is None else F.coalesce(F.col(weight).cast("double"), F.lit(1.0))
    out = df.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"), w.alias("weight"))
    return out.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct endpoint ids, column ``id``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def positive_weights(edges: DataFrame) -> DataFrame:
    """Weighted view: null weight as 1.0; weights <= 0 and NaN dropped."""
    w = F.coalesce(F.col("weight"), F.lit(1.0))
    return edges.withColumn("weight", w).where((F.col("weight") > 0) & ~F.isnan("weight"))


def both_ways(edges: DataFrame, *cols: str) -> DataFrame:
    """Every edge forward and reversed as ``(src, dst, cols...)`` rows."""
    fwd = edges.select("src", "dst", *cols)
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return fwd.unionByName(rev)


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(src < dst)`` without self-loops."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def neighbours(edges: DataFrame) -> DataFrame:
    """Distinct undirected adjacency ``(src, dst)`` both ways, self-loops dropped."""
    pairs = simple_undirected(edges)
    return both_ways(pairs)


def hot_keys(rows: DataFrame, key: str, share: int = 4) -> DataFrame | None:
    """Keys of ``rows`` holding more than ``1 / (share * P)`` of all rows, where P
    is the session's shuffle partition count; None when there are none.

    Fewer than ``share * P`` keys can pass that bar, so the result has a
    proven size bound and may be broadcast.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = rows.groupBy(F.col(key).alias("id")).count()
    total = rows.count()
    limit = max(total // (share * parts), 1)
    hot = cut_lineage(counts.where(F.col("count") > limit).select("id"))
    return hot if not hot.isEmpty() else None


def join_state(rows: DataFrame, state: DataFrame, rows_key: str, state_rows: int,
               state_row_bytes: int = 24, hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` to per-vertex ``state`` (key column ``id``).

    The state is broadcast when its known row count times its row width fits
    the session's broadcast limit.  Otherwise rows whose key is one of the
    ``hot`` keys (see ``hot_keys``) join the matching state rows map-side by a
    broadcast of bounded size and never shuffle; only the remaining rows
    shuffle on the key.
    """
    spark = rows.sparkSession
    if fits_broadcast(spark, state_rows, state_row_bytes):
        right = F.broadcast(state)
        return rows.join(right, rows[rows_key] == right["id"])
    if hot is None:
        return rows.join(state, rows[rows_key] == state["id"])
    marks = F.broadcast(hot.select(F.col("id").alias(rows_key)))
    hot_state = F.broadcast(state.join(F.broadcast(hot), "id"))
    hot_rows = rows.join(marks, rows_key, "left_semi")
    cold_rows = rows.join(marks, rows_key, "left_anti")
    split = hot_rows.join(hot_state, hot_rows[rows_key] == hot_state["id"])
    rest = cold_rows.join(state, cold_rows[rows_key] == state["id"])
    return split.unionByName(rest)


def union_edges(labels: list[tuple[str, DataFrame, str, str, str | None]]) -> DataFrame:
    """Bag union of several edge labels as one algorithm graph.

    Each entry is ``(label, frame, src column, dst column, weight column or None)``;
    every label keeps its own weight property (null or absent as 1.0).  Rows
    with a null endpoint are dropped; copies stay.  Column ``label`` names the
    origin of each edge.
    """
    parts = [as_graph(df, src, dst, weight).withColumn("label", F.lit(name)) for name, df, src, dst, weight in labels]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_properties(df: DataFrame, keys: list[str], name: str = "props") -> DataFrame:
    """Keys as they are plus every other column packed into one struct column."""
    others = [c for c in df.columns if c not in keys]
    return df.select(*keys, F.struct(*others).alias(name))
