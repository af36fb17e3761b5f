"""Near-duplicate groups by SimHash and pivot distance tables.

A fingerprint's distances to many fixed reference fingerprints (pivots) are
looked up in tables.  Two fingerprints within d bits differ by at most d in each
of those distances, so most pairs are discarded without comparing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.communities import connected_components
from graphloom.session import cut_lineage, ship_module

ship_module(__name__)

LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set when more than half of the hashes set it."""
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    blocks = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)]).reshape(-1, 255)
    for shift in range(8):
        # eight bit counts at once, one per byte: 255 hashes cannot overflow them
        sums = ((blocks >> np.uint64(shift)) & LANES).sum(1, dtype=np.uint64)
        counts[shift::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    bits = np.flatnonzero(2 * counts > len(hashes))
    return sum(1 << int(b) for b in bits)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())]
    return majority_bits(np.array(hashes, np.uint64))


def fingerprints(docs: DataFrame, shingle: int, row=None) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every whole text, and ``row``,
    a long that tells rows of one id apart (0 unless given)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                                             names=["doc_id", "fingerprint", "row"])

    row = F.lit(0).cast("long") if row is None else row
    return docs.select("doc_id", F.col("text").cast("binary"), row.alias("row")).mapInArrow(
        run, "doc_id long, fingerprint long, row long")


class PivotTables:
    """Distances from every value of each fingerprint block to that block's pivots.

    The 64 bits are split into ``max_distance + 2`` blocks.  Fingerprints within
    ``max_distance`` bits agree in two blocks at least, hence in all pivot
    distances of those blocks, and those distances are the keys they meet under.
    """

    def __init__(self, max_distance: int, pivots: int = 16, seed: int = 11):
        edges = np.linspace(0, 64, max_distance + 3).astype(int)
        self.max_distance = max_distance
        self.blocks = [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
        rng = np.random.default_rng(seed)
        self.pivots = [rng.integers(0, 1 << width, pivots, dtype=np.uint64) for _, width in self.blocks]

    def distances(self, prints: np.ndarray) -> np.ndarray:
        """Array (fingerprint, block, pivot)."""
        out = np.empty((len(prints), len(self.blocks), len(self.pivots[0])), np.int8)
        for i, ((low, width), pivots) in enumerate(zip(self.blocks, self.pivots)):
            part = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
            out[:, i] = np.bitwise_count(part[:, None] ^ pivots)
        return out

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """One meeting key per fingerprint and pair of blocks."""
        table = self.distances(prints)
        rng = np.random.default_rng(0)
        mix = rng.integers(1, 1 << 62, table.shape[1:], dtype=np.int64) | 1
        block_keys = (table * mix).sum(2)
        pairs = list(combinations(range(len(self.blocks)), 2))
        return np.stack([(block_keys[:, i] * 31 + block_keys[:, j]) * 131 + n for n, (i, j) in enumerate(pairs)], 1)

    def close_pairs(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one meeting point: discarded by the largest difference of pivot
        distances (those of a block, summed over blocks), survivors compared bit by bit."""
        a, b = np.triu_indices(len(prints), 1)
        table = self.distances(prints).astype(np.int16)
        apart = np.abs(table[a] - table[b]).max(2).sum(1)
        near = apart <= self.max_distance
        a, b = prints[a[near]], prints[b[near]]
        true = np.bitwise_count(a ^ b) <= self.max_distance
        return a[true], b[true]


def near_links(prints: DataFrame, max_distance: int, crowd: int = 64) -> DataFrame:
    """Links ``src, dst`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct values in column ``fingerprint``.  Where at most
    ``crowd`` fingerprints meet, their pairs are compared by pivot distances.
    Larger crowds would have too many pairs: there each fingerprint is listed
    under all values within half the distance, and everything listed under one
    value is linked to the smallest, which joins the same groups (for an odd
    distance one side is listed a bit further out and the pair is verified).
    """
    tables = PivotTables(max_distance)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            keys = tables.keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(values, keys.shape[1]))],
                                             names=["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tables.close_pairs(np.array(m.as_py(), np.int64).view(np.uint64)) for m in batch.column(0)]
            src, dst = (np.concatenate([f[side] for f in found] or [np.empty(0, np.uint64)]) for side in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))],
                                             names=["src", "dst"])

    met = cut_lineage(prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long"))
    sizes = met.groupBy("key").count().where("count > 1")
    few = (
        met.join(sizes.where(F.col("count") <= crowd), "key").groupBy("key")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members")).select("members").distinct()
        .mapInArrow(compare, "src long, dst long")
    )
    many = met.join(sizes.where(F.col("count") > crowd), "key").select("fingerprint").distinct()
    return few.unionByName(_crowd_links(many, max_distance)).distinct()


def _crowd_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links through shared values at most half of ``max_distance`` away."""
    near, far = max_distance // 2, (max_distance + 1) // 2

    def around(radius: int) -> np.ndarray:
        flips = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
        return np.array(flips, np.uint64)

    def spread(radius: int):
        flips = around(radius)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 4096):
                    values = whole.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                    reached = (values.view(np.uint64)[:, None] ^ flips).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reached.ravel()), pa.array(np.repeat(values, len(flips)))], names=["via", "fingerprint"])
        return run

    listed = prints.mapInArrow(spread(near), "via long, fingerprint long")
    hubs = listed.groupBy("via").agg(F.min("fingerprint").alias("src"))
    links = listed.join(hubs, "via").select("src", F.col("fingerprint").alias("dst"))
    if far != near:
        wide = prints.mapInArrow(spread(far), "via long, fingerprint long")
        links = links.unionByName(
            wide.join(listed.withColumnRenamed("fingerprint", "src"), "via")
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("fingerprint"))) <= max_distance)
            .select("src", F.col("fingerprint").alias("dst")))
    return links.where("src <> dst")


def labelled_fingerprints(marked: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint, first, component`` of every distinct fingerprint: ``first`` is the
    row with the smallest id that has it (null ids come last)."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    prints = cut_lineage(marked.groupBy("fingerprint").agg(first))
    groups = connected_components(near_links(prints, max_distance))
    return prints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def without_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for every group of near-copies (see ``near_duplicates``): that
    with the smallest doc_id, also where rows share an id or are repeated as a whole."""
    row = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    labelled = labelled_fingerprints(fingerprints(docs, shingle, row), max_distance)
    kept = labelled.groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.row").alias("_kept"))
    rows = docs.withColumn("_row", row)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_kept"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_row"]).drop("_row")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of at most
    ``max_distance`` bits: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the group.

    Lower-cased words in shingles of ``shingle`` words are hashed; a shorter text
    is one shingle.  Null, empty and blank texts have fingerprint zero and form a
    group like any other.  Repeated ids keep a row each.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    labelled = labelled_fingerprints(marked, max_distance)
    firsts = labelled.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"))
    return (
        marked.join(labelled.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )
