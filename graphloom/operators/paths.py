"""Reachability by breadth-first rounds: landmark distances and k-hop neighbourhoods.

All sources advance together: the state is a table of ``(source, id)`` pairs
already reached, and each round joins only the newest frontier to the edges
and drops pairs already seen (``left_anti``), so every pair is produced once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import neighbours, vertices_of
from graphloom.session import RoundState, cut_lineage, fits_broadcast


def _bfs(adj: DataFrame, seeds: DataFrame, max_hops: int | None) -> DataFrame:
    """``source, id, hops`` for every ``id`` reachable from a seed along ``adj``.

    ``adj`` has ``(src, dst)``: a step goes from ``src`` to ``dst``.  ``seeds``
    has ``source, id`` (hops 0).
    """
    spark = adj.sparkSession
    state = RoundState()
    visited, _ = state.keep(seeds.select("source", "id", F.lit(0).alias("hops")))
    frontier, n_frontier = state.keep(seeds.select("source", "id"))
    hops = 0
    while n_frontier and (max_hops is None or hops < max_hops):
        hops += 1
        front = frontier.withColumnRenamed("id", "src")
        if fits_broadcast(spark, n_frontier, 16):
            front = F.broadcast(front)
        step = (
            adj.join(front, "src")
            .select("source", F.col("dst").alias("id"))
            .distinct()
            .join(visited.select("source", "id"), ["source", "id"], "left_anti")
        )
        frontier, n_frontier = state.keep(step, replaces=frontier)
        if n_frontier:
            visited, _ = state.keep(
                visited.unionByName(frontier.select("source", "id", F.lit(hops).alias("hops"))),
                replaces=visited,
                lazy=True,
            )
    out = cut_lineage(visited)
    state.release()
    return out


def _seeds(edges: DataFrame, sources: Iterable[int]) -> DataFrame:
    spark = edges.sparkSession
    ids = [int(s) for s in sources]
    wanted = spark.createDataFrame([(s,) for s in ids], "id bigint")
    return vertices_of(edges).join(F.broadcast(wanted), "id").select(F.col("id").alias("source"), "id")


def shortest_paths(edges: DataFrame, landmarks: Iterable[int]) -> DataFrame:
    """``id, landmark, distance``: fewest edges on a directed path from ``id`` to ``landmark``.

    The search walks edges backwards from each landmark.  Unreachable pairs
    are absent; landmarks that are not vertices give no rows.
    """
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()
    found = _bfs(reverse, _seeds(edges, landmarks), None)
    return found.select("id", F.col("source").alias("landmark"), F.col("hops").alias("distance"))


def shortest_path_maps(edges: DataFrame, landmarks: Iterable[int]) -> DataFrame:
    """``id, distances``: per vertex a map landmark -> distance (empty when none)."""
    pairs = shortest_paths(edges, landmarks)
    maps = pairs.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("landmark", "distance"))).alias("distances")
    )
    empty = F.create_map().cast("map<bigint,int>")
    return vertices_of(edges).join(maps, "id", "left").select(
        "id", F.coalesce(F.col("distances"), empty).alias("distances")
    )


def k_hop_neighborhood(edges: DataFrame, sources: Iterable[int], k: int) -> DataFrame:
    """``source, id, hops`` for every ``id`` within ``k`` undirected hops of a source."""
    found = _bfs(neighbours(edges), _seeds(edges, sources), k)
    return found.select("source", "id", "hops")
