"""A hash-tree manifest of a data set that proves single rows and exposes changed ones.

Every row is a leaf.  Eight consecutive nodes hash into their parent until one
is left: first within each group of rows, then over the groups' roots.  Nodes
are aligned in blocks of four levels (4096 leaves), each built in one task, so a
tree of any size takes a few rounds that shrink 4096-fold.

Trees are persistent.  A row that arrived changed makes a version of the tree
that shares all untouched nodes and copies only the leaf's ancestors, first those
of its block, then those above, whose siblings come down with the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.ordering import positions
from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

FANOUT = 8
BLOCK_LEVELS = 4
BLOCK = FANOUT**BLOCK_LEVELS

STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
STEPS_SQL = "array<struct<left: string, right: string>>"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of a row's fields; each is written with its length, so no two rows read alike."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


class Tree:
    """A block's nodes, level by level from its leaves to its root; never changed once built."""

    def __init__(self, leaves: list[str], width: int):
        self.levels = [leaves]
        while width > 1 and len(self.levels) <= BLOCK_LEVELS:
            below = self.levels[-1]
            self.levels.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
            width = -(-width // FANOUT)

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def steps(self, at: int) -> list[tuple[str, str]]:
        """The siblings left and right of a leaf's path, from the leaf upwards."""
        out = []
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            out.append(("".join(level[first:at]), "".join(level[at + 1:first + FANOUT])))
            at //= FANOUT
        return out


def version(leaf: str, steps: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes that a tree with another leaf does not share: that leaf and its copied ancestors."""
    copied = [leaf]
    for left, right in steps:
        copied.append(digest((left, copied[-1], right)))
    return copied


def _block_root(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by("position")
    width = table["size"][0].as_py()
    root = Tree(table["digest"].to_pylist(), width).root
    return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [-(-width // BLOCK)], "digest": [root]})


def _by_block(nodes: DataFrame):
    return nodes.withColumn("_block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "_block")


def _roots(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The layers of block roots above ``nodes``, up to one node a tree."""
    layers = []
    while not layers or largest > 1:
        nodes = cut_lineage(_by_block(nodes.select("tree", "position", "size", "digest")).applyInArrow(
            _block_root, "tree string, position long, size long, digest string"))
        layers.append(nodes)
        largest = -(-largest // BLOCK)
    return layers


def _paths(table: pa.Table, upper: dict) -> list[list[tuple[str, str]]]:
    """The steps from every node of a sorted block to the root, given those above the block."""
    tree = Tree(table["digest"].to_pylist(), table["size"][0].as_py())
    above = [(s["left"], s["right"]) for s in upper["steps"]]
    return [[*tree.steps(i), *above] for i in range(len(table))]


def _as_steps(paths: list[list[tuple[str, str]]]) -> pa.Array:
    return pa.array([[{"left": a, "right": b} for a, b in path] for path in paths], STEPS)


def _steps_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, position, subroot, root, steps`` of every node, given those of the block roots above."""
    def down(_: tuple, table: pa.Table, upper: pa.Table) -> pa.Table:
        table, upper = table.sort_by("position"), upper.to_pylist()[0]
        return pa.table({
            "tree": table["tree"], "position": table["position"],
            "subroot": pa.array([upper["subroot"]] * len(table), pa.string()),
            "root": [upper["root"]] * len(table), "steps": _as_steps(_paths(table, upper)),
        })

    return _by_block(nodes.select("tree", "position", "size", "digest")).cogroup(
        above.groupBy("tree", "position")).applyInArrow(
        down, f"tree string, position long, subroot string, root string, steps {STEPS_SQL}")


def _check_leaves(leaves: DataFrame, above: DataFrame, key: str, key_type: str) -> DataFrame:
    """The manifest's rows: each received leaf's version of the tree against the root."""
    def check(_: tuple, table: pa.Table, upper: pa.Table) -> pa.Table:
        table, upper = table.sort_by("position"), upper.to_pylist()[0]
        paths, root = _paths(table, upper), upper["root"]
        folded = [version(leaf, path)[-1] for leaf, path in zip(table["seen"].to_pylist(), paths)]
        return pa.table({
            key: table["key"], "leaf": table["digest"], "subroot": [upper["subroot"]] * len(paths),
            "root": [root] * len(paths), "proof": _as_steps(paths), "folded_root": folded,
            "verified": [f == root for f in folded],
        })

    return _by_block(leaves).cogroup(above.groupBy("tree", "position")).applyInArrow(
        check, f"`{key}` {key_type}, leaf string, subroot string, root string, proof {STEPS_SQL}, "
               "folded_root string, verified boolean")


def manifest(rows: DataFrame, fields: list[str], key: str, group: str,
             received: Mapping[str, str] | None = None) -> DataFrame:
    """Every row's leaf, the roots above it, its proof, and whether its received copy matches.

    ``fields`` are hashed in order; leaves ascend by ``key`` within ``group``, and
    groups' roots ascend by group (both null first).  ``received`` maps fields to the
    columns holding their values in a copy to be checked; without it the rows
    themselves are checked.

    Returns ``key``, ``leaf, subroot, root``, ``proof`` (for each level from the leaf
    upwards the digests ``left`` and ``right`` of the path), ``folded_root`` (the root of the
    tree's version with the received leaf) and ``verified``.  Rows sharing a key are
    ordered by their digests; equal rows are leaves of their own.  An empty table gives
    an empty result.
    """
    received = received or {}
    leaves = rows.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([F.col(received.get(f, f)) for f in fields]).alias("seen"),
    )
    leaves = cut_lineage(positions(leaves, "tree", F.col("key").asc_nulls_first(), F.col("digest"), F.col("seen")))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    layers = _roots(leaves, largest)

    # the groups' roots are the leaves of one more tree
    groups = layers[-1].select(F.lit("").alias("all"), "tree", F.col("digest").alias("subroot"))
    groups = cut_lineage(positions(groups, "all", F.col("tree")))
    tops = groups.select(F.col("all").alias("tree"), "position", "size", F.col("subroot").alias("digest"))
    upper = _roots(tops, groups.count())
    none = F.array().cast(STEPS_SQL)
    above = upper[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"),
                             F.col("digest").alias("root"), none.alias("steps"))
    for layer in [*upper[-2::-1], tops]:
        above = _steps_down(layer, above)
    above = (
        groups.select(F.col("tree").alias("_tree"), "position", F.col("subroot").alias("_subroot")).join(above, "position")
        .select(F.col("_tree").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("_subroot").alias("subroot"),
                "root", "steps")
    )
    for layer in layers[-2::-1]:
        above = _steps_down(layer, above)
    return _check_leaves(leaves, above, key, rows.schema[key].dataType.simpleString())
