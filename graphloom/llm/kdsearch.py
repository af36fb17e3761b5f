"""Exact nearest vectors by inner product with one KD-tree per shard.

Median splits give leaves with tight bounding boxes.  No vector of a box can
score above the box's bound for a query, so leaves are visited best bound first
and the visit ends when the next bound falls below the query's k-th score.  That
score is first found in one shard and then carried into the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

NONE = np.iinfo(np.int64).min


def as_matrix(lists: list, width: int | None = None) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones are filled with zeros."""
    width = max(map(len, lists), default=0) if width is None else width
    out = np.zeros((len(lists), width), np.int64)
    for i, values in enumerate(lists):
        out[i, : len(values)] = values
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer ``a @ b.T``, in floating point where no sum can lose a digit."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class KDTree:
    """Leaves of at most ``leaf`` vectors with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256):
        self.leaves = []
        parts = [np.arange(len(ids))]
        while parts:
            rows = parts.pop()
            low, high = vectors[rows].min(0), vectors[rows].max(0)
            widest = int((high - low).argmax()) if vectors.shape[1] else 0
            if len(rows) <= leaf or high[widest] == low[widest]:
                order = rows[np.argsort(ids[rows], kind="stable")]
                self.leaves += [order[i: i + leaf] for i in range(0, len(order), leaf)]
                continue
            rows = rows[np.argsort(vectors[rows, widest], kind="stable")]
            parts += [rows[: len(rows) // 2], rows[len(rows) // 2:]]
        self.low = np.stack([vectors[rows].min(0) for rows in self.leaves])
        self.high = np.stack([vectors[rows].max(0) for rows in self.leaves])
        self.ids, self.vectors = ids, vectors

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray):
        """Best ``k`` rows per query with scores of at least ``kth``: ids and scores,
        highest first, ties to smaller ids; unused places score ``NONE``."""
        bounds = product(np.maximum(queries, 0), self.high) + product(np.minimum(queries, 0), self.low)
        visits = np.argsort(-bounds, 1, kind="stable")
        top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        top = np.full((len(queries), k), NONE)
        kth = kth.copy()
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf_of = visits[active, step]
            going = bounds[active, leaf_of] >= kth[active]
            active, leaf_of = active[going], leaf_of[going]
            if not len(active):
                break
            for leaf in np.unique(leaf_of):
                asking, rows = active[leaf_of == leaf], self.leaves[leaf]
                scores = product(queries[asking], self.vectors[rows])
                own = query_ids[asking][:, None] == self.ids[rows]
                ids = np.broadcast_to(self.ids[rows], scores.shape)
                all_ids = np.concatenate([top_ids[asking], np.where(own, np.iinfo(np.int64).max, ids)], 1)
                all_scores = np.concatenate([top[asking], np.where(own, NONE, scores)], 1)
                best = np.lexsort((all_ids, ~all_scores), 1)[:, :k]
                top_ids[asking] = np.take_along_axis(all_ids, best, 1)
                top[asking] = np.take_along_axis(all_scores, best, 1)
                kth[asking] = np.maximum(kth[asking], top[asking, -1])
        return top_ids, top


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries`` by inner product:
    ``query_id, rank, vec_id, score``, ranks from 1.

    Both tables have ``vec_id`` and ``vector``, an array of longs without nulls.
    Every pair of a shard and a block of queries is one group of work, so no task
    holds more than ``shard_rows`` vectors twice, however large either table is.  Rows
    with the query's id are not its neighbours; ties go to the smaller id; vectors
    of unequal length compare as if filled with zeros.  An empty table gives no rows.
    """
    vectors = cut_lineage(vectors.select("vec_id", "vector"))
    queries = cut_lineage(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).distinct())
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // shard_rows))
    stored = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id", "query"), F.lit(blocks)))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        rows, wanted = left.column("vector").to_pylist(), right.column("query").to_pylist()
        width = max(max(map(len, rows)), max(map(len, wanted)))
        tree = KDTree(left.column("vec_id").to_numpy(), as_matrix(rows, width))
        ids = right.column("query_id").to_numpy()
        ids_found, scores = tree.search(ids, as_matrix(wanted, width), k, right.column("kth").to_numpy())
        real = (scores > NONE) & (ids_found < np.iinfo(np.int64).max)
        return pa.table([np.repeat(ids, k).reshape(-1, k)[real], ids_found[real], scores[real]], names=names)

    def searched(asked: DataFrame, shard_of) -> DataFrame:
        left = stored.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        right = asked.withColumn("shard", F.explode(shard_of))
        return (
            left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long")
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    home = F.pmod(F.col("query_id"), F.lit(shards))
    first = cut_lineage(searched(asked.withColumn("kth", F.lit(NONE)), F.array(home)))
    if shards == 1:
        found = first
    else:
        kth = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
        known = asked.join(kth, "query_id", "left").withColumn(
            "kth", F.when(F.col("n") >= k, F.col("low")).otherwise(F.lit(NONE))).drop("low", "n")
        others = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), F.array(home))
        found = first.unionByName(searched(known, others))
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` nearest rows of each embedding whose ``vec_id`` is divisible by ``every``.

    Components are turned into ``floor(scale * x)``.  Embeddings that are null or
    hold a null, infinite or undefined component take no part.
    """
    values = F.col("embedding")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    usable = embeddings.where(F.col("vec_id").isNotNull() & values.isNotNull() & finite).select(
        "vec_id", F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return nearest(usable, usable.where(F.col("vec_id") % every == 0), k)
