"""The trie of conversation prefixes: which conversations share their first turns.

A prefix is known by the running hash of its turns.  Most turns belong to one
conversation only, so prefix hashes are first counted in a count-min sketch,
which never counts too low: where it says one, the prefix is proven to be single
and everything below it is written at once, without a shuffle.  Only the
other prefixes are grouped exactly.

Subtree totals need no walk over the levels.  Every node is credited to its
smallest member; that conversation's running total from its last turn upwards,
summed over the members of a node, is the total of the node's subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.ordering import positions, running
from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

#: Cells of one sketch row are at least four times the prefixes, up to this power of two.
LARGEST_SKETCH_BITS = 24
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
SLICE = 8192
WORDS = r"[^\x20\x09-\x0D]+"


def _cells(prefix: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each prefix hash in every row of the sketch, rows one after another."""
    return [(prefix.astype(np.uint64) * np.uint64(odd) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
            for row, odd in enumerate(ODD)]


def sketch(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Count-min sketch of the long column ``prefix``; cells stop at two, as only "one" matters.

    Every task counts its own rows; the tables are added up slice by slice in parallel,
    so the driver receives one table of ``3 * 2**bits`` bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(len(ODD) << bits, np.uint8)
        for batch in batches:
            for row in _cells(batch.column(0).to_numpy(zero_copy_only=False), bits):
                found, times = np.unique(row, return_counts=True)
                cells[found] = np.minimum(cells[found] + np.minimum(times, 2), 2)
        yield from slices({i: cells[i * SLICE:(i + 1) * SLICE] for i in range(-(-len(cells) // SLICE))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = np.frombuffer(cells.as_py(), np.uint8)
                total[at] = np.minimum(total[at] + cells, 2) if at in total else cells
        yield from slices(total)

    def slices(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        used = {i: c.tobytes() for i, c in parts.items() if c.any()}
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.int64()), pa.array(used.values(), pa.binary())],
                                         names=["slice", "cells"])

    schema = "slice long, cells binary"
    out = np.zeros(len(ODD) << bits, np.uint8)
    for row in prefixes.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).toLocalIterator():
        cells = np.frombuffer(row["cells"], np.uint8)
        out[row["slice"] * SLICE:row["slice"] * SLICE + len(cells)] = cells
    return out


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of conversations ending at each prefix, ascending, joined by commas.

    The hash has to read a prefix's ids one after another; they stream through it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, sha256()
        for batch in batches:
            prefix, check, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            starts = np.flatnonzero((prefix[1:] != prefix[:-1]) | (check[1:] != check[:-1])) + 1
            done = []
            for a, b in zip([0, *starts], [*starts, len(ids)]) if len(ids) else ():
                listed = ",".join(map(str, ids[a:b].tolist())).encode()
                if at == (prefix[a], check[a]):
                    state.update(b"," + listed)
                    continue
                if at is not None:
                    done.append((*at, state.hexdigest()))
                at, state = (prefix[a], check[a]), sha256(listed)
            yield rows(done)
        if at is not None:
            yield rows([(*at, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["prefix", "check", "ends_sha256"])

    order = ["prefix", "check", "conv_id"]
    return ends.select(order).repartition("prefix", "check").sortWithinPartitions(order).mapInArrow(
        read, "prefix long, check long, ends_sha256 string")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: hashes of its prefix and the prefix before, and the last text's words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    light = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("_a"), F.xxhash64(F.lit("check"), role, text).alias("_b"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    placed = positions(light, "conv_id", F.col("turn").asc_nulls_first(), F.col("_a"), F.col("_b"))
    placed = placed.withColumns({c: F.xxhash64("position", c) for c in ("_a", "_b")})
    hashed = running(placed, "conv_id", "position", {"prefix": (F.col("_a"), "xor"), "check": (F.col("_b"), "xor")})
    below = hashed.select(
        "conv_id", (F.col("position") + 1).alias("depth"), "prefix", "check", F.col("prefix").bitwiseXOR(F.col("_a")).alias("above"),
        F.col("check").bitwiseXOR(F.col("_b")).alias("check_above"), "words", (F.col("position") + 1 < F.col("size")).alias("goes_on"))
    begun = light.select("conv_id", F.lit(True).alias("goes_on"))
    if conversations is not None:
        begun = begun.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(False).alias("goes_on")))
    none = F.lit(None).cast("long")
    tops = begun.groupBy("conv_id").agg(F.max("goes_on").alias("goes_on")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("prefix"),
        F.lit(0).cast("long").alias("check"), none.alias("above"), none.alias("check_above"),
        F.lit(0).cast("long").alias("words"), "goes_on")
    return cut_lineage(tops.unionByName(below))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns ``(role, text)``, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are read in order of ``turn`` (null
    first; ties in a fixed order), a null role or text counts as empty, and turns without a
    ``conv_id`` are left out.  ``conversations`` may name ids (``conv_id``) that have no turn.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words of repeated turns in the subtree, each turn's first use not
    counted) and ``ends_sha256`` (of the ids of conversations that end here).  No
    conversations give no rows.

    The sketch has at most ``2**LARGEST_SKETCH_BITS`` cells a row.  Beyond a quarter as many
    prefixes it proves fewer of them single and more are shuffled; results stay the same.
    """
    steps = _steps(turns, conversations)
    bits = min(LARGEST_SKETCH_BITS, max(12, (4 * steps.count()).bit_length()))
    counts = sketch(steps.where("depth > 0").select("prefix"), bits)

    @F.pandas_udf("boolean")
    def maybe_shared(prefix: pd.Series) -> pd.Series:
        cells = _cells(prefix.to_numpy(np.int64), bits)
        return pd.Series(np.logical_and.reduce([counts[c] > 1 for c in cells]))

    marked = cut_lineage(steps.withColumns({
        "shared": (F.col("depth") == 0) | maybe_shared("prefix"),
        "below_shared": (F.col("depth") <= 1) | maybe_shared(F.coalesce("above", F.lit(0).cast("long"))),
    }))
    tails = marked.where("not below_shared").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.col("goes_on").cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("goes_on"), "").otherwise(F.col("conv_id").cast("string")), 256).alias("ends_sha256"))
    return _exact_nodes(marked.where("below_shared")).unionByName(tails)


def _exact_nodes(members: DataFrame) -> DataFrame:
    """The nodes whose parent may be shared, from their members' rows."""
    node = ["prefix", "check"]
    first = (
        members.groupBy(*node).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                   F.count("*").alias("_members"), F.max("goes_on").alias("_inner"))
        .drop(*node)
    )
    credited = members.join(first, ["conv_id", "depth"], "left")
    # below a prefix proven single a conversation ends in a leaf of its own
    leaf = F.when(F.col("goes_on"), ~F.col("shared")).otherwise(F.col("_members").isNotNull() & ~F.col("_inner"))
    credited = credited.select(
        *members.columns, leaf.cast("long").alias("_leaf"),
        F.coalesce((F.col("_members") - 1) * F.col("words"), F.lit(0)).alias("_saved"))
    summed = running(credited, "conv_id", "depth", {"leaves": (F.col("_leaf"), "sum"), "saved": (F.col("_saved"), "sum")},
                     down=True)
    nodes = cut_lineage(summed.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"),
        F.min("check_above").alias("check_above"), F.count("*").alias("n_convs"), F.max("goes_on").alias("goes_on"),
        F.sum(F.least(F.lit(1), "leaves")).alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    children = nodes.groupBy(F.col("above").alias("prefix"), F.col("check_above").alias("check")).agg(
        F.count("*").alias("_children"))
    nodes = cut_lineage(
        nodes.join(children, node, "left").join(_end_digests(members.where("not goes_on")), node, "left")
        .withColumns({
            "n_children": F.greatest(F.coalesce("_children", F.lit(0)), ((F.col("n_convs") == 1) & F.col("goes_on")).cast("long")),
            "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)),
        }))
    return _with_parents(nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` plus ``parent_conv_id``.

    Fewer than four parents a task can have more children than a quarter of a task's even
    share; these few are broadcast, so that no task gets all children of a crowded one.

    A parent that is not among ``nodes`` lies below a prefix proven single, so it has the
    same one conversation as its child.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = F.col("n_children") > max(nodes.count() // (4 * tasks), 1)
    parents = nodes.select(F.col("prefix").alias("above"), F.col("check").alias("check_above"),
                           F.col("conv_id").alias("parent_conv_id"), crowded.alias("_crowded"))
    many, few = parents.where("_crowded").drop("_crowded"), parents.where("not _crowded").drop("_crowded")
    tried = nodes.join(F.broadcast(many), ["above", "check_above"], "left")
    done = F.col("parent_conv_id").isNotNull() | F.col("above").isNull()
    rest = tried.where(~done).drop("parent_conv_id").join(few, ["above", "check_above"], "left")
    return tried.where(done).unionByName(rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id")))
