"""Graph algorithms over the follow graph of a folder of landing tables.

The follow graph takes every ``follow_rows`` row whose ``src_key`` and
``dst_key`` are valid signed 64-bit integer keys as an edge ``src -> dst``.
Parallel edges, repeated rows and self-loops all stay; the vertices are the
endpoint ids.  Each job below runs one algorithm with its shipped settings.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.keys import parse_int_key
from graphloom.operators import centrality
from graphloom.sources.files import landing_table

SQL_DIR = Path(__file__).with_name("sql")


def result_sql(name: str) -> str:
    """The DuckDB statement of a job's result, kept beside the job as ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def follow_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges ``src, dst, weight`` of the follow graph (weight as landed, may be null)."""
    rows = landing_table(spark, folder, "follow_rows")
    edges = rows.select(
        parse_int_key("src_key").alias("src"),
        parse_int_key("dst_key").alias("dst"),
        F.col("weight"),
    )
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def top_targets(edges: DataFrame, n: int = 5) -> list[int]:
    """The ``n`` ids most often named as edge target (ties to the smaller id).

    A top-n report: only ``n`` ids reach the driver.
    """
    rows = (
        edges.groupBy(F.col("dst").alias("id"))
        .count()
        .orderBy(F.col("count").desc(), F.col("id").asc())
        .limit(n)
        .collect()
    )
    return [r["id"] for r in rows]


def follow_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of accounts: 10 rounds, reset probability 0.15."""
    return centrality.pagerank(follow_graph(spark, folder), max_iter=10, reset_prob=0.15)


def follow_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In, out and total degree of every account in the follow graph."""
    return centrality.degrees(follow_graph(spark, folder))


def weighted_follow_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The follow graph with weights: null as 1.0, rows with weight <= 0 or NaN dropped."""
    from graphloom.operators.graph import positive_weights

    return positive_weights(follow_graph(spark, folder))


def follow_louvain(spark: SparkSession, folder: str) -> DataFrame:
    """Louvain communities of the weighted follow graph (20 levels, 10 rounds, tol 0.5)."""
    from graphloom.operators.communities import louvain

    return louvain(weighted_follow_graph(spark, folder), max_iter=20, internal_iter=10, tol=0.5)


def follow_k_core(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts surviving the 1-core peel (at most 9 peels) with their degree inside it."""
    from graphloom.operators.communities import k_core

    return k_core(follow_graph(spark, folder), k=1, max_iter=10)


def follow_label_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Labels after 20 synchronous rounds of label propagation."""
    from graphloom.operators.communities import label_propagation

    return label_propagation(follow_graph(spark, folder), max_iter=20)


def follow_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components, run to convergence."""
    from graphloom.operators.communities import connected_components

    return connected_components(follow_graph(spark, folder))


def follow_strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly connected components, run to convergence."""
    from graphloom.operators.communities import strongly_connected_components

    return strongly_connected_components(follow_graph(spark, folder))


def follow_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Hops from every account to each of the five most-followed accounts."""
    from graphloom.operators.paths import shortest_paths

    edges = follow_graph(spark, folder)
    return shortest_paths(edges, top_targets(edges, 5))


def follow_shortest_path_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, a map from each reachable landmark to its hop distance."""
    from graphloom.operators.paths import shortest_path_maps

    edges = follow_graph(spark, folder)
    return shortest_path_maps(edges, top_targets(edges, 5))


def follow_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each account, direction ignored."""
    from graphloom.operators.triangles import triangle_count

    return triangle_count(follow_graph(spark, folder))


def follow_graph_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total triangles of the follow graph."""
    from graphloom.operators.triangles import graph_triangle_count

    return graph_triangle_count(follow_graph(spark, folder))


def follow_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness of accounts over pairs at most 5 hops apart."""
    from graphloom.operators.betweenness import betweenness

    return betweenness(follow_graph(spark, folder), max_hops=5)


def follow_weighted_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness over least-weight paths within each source's 5-hop view."""
    from graphloom.operators.betweenness import weighted_betweenness

    return weighted_betweenness(weighted_follow_graph(spark, folder), max_hops=5)


def follow_k_hop_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts within 2 undirected hops of each of the five most-followed accounts."""
    from graphloom.operators.paths import k_hop_neighborhood

    edges = follow_graph(spark, folder)
    return k_hop_neighborhood(edges, top_targets(edges, 5), 2)


def follow_community_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the weighted follow graph collapsed to super-vertices."""
    from graphloom.operators.communities import connected_components, contract

    edges = weighted_follow_graph(spark, folder)
    membership = connected_components(edges).withColumnRenamed("component", "community")
    return contract(edges, membership)


def payment_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The payment graph: ``payer_id -> payee_id`` weighted by amount (null as 1.0).

    Rows with a null endpoint are dropped; copies, parallel payments and
    self-payments stay.
    """
    from graphloom.operators.graph import as_graph

    return as_graph(landing_table(spark, folder, "payment_rows"), "payer_id", "payee_id", "amount")


def payment_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Total payment weight touching each account; exact copies of a payment count once."""
    from graphloom.operators.graph import as_graph

    rows = landing_table(spark, folder, "payment_rows").distinct()
    return centrality.strength(as_graph(rows, "payer_id", "payee_id", "amount"))
