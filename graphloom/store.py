"""A graph kept as Parquet tables in one folder.

Layout under ``root``::

    vertex/<label>/<version>/      one table per vertex label (id, props...)
    edge/<label>/<version>/        one table per edge label (src, dst, rank, props...)
    quarantine/<label>/<version>/  rejected rows (label, kind, payload, reason, ...)
    <kind>/<label>/versions/       the folders of each finished version

``merge`` keeps a table in hash buckets of its key.  It rewrites only the buckets
that the new rows fall into; the next version names a folder for every bucket, old
ones included.  Rows keep their order (column ``_order``), so that a late, older row
never replaces a newer one, whichever job brings it.

Every write goes to a new folder, so a table is never overwritten while a plan
still reads it (a merge reads the old version and writes the next one).  A
version counts once it is recorded, after all its rows are written: a later job
that opens the same root reads the last finished version and adds the next.
One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from graphloom.operators.dedup import latest_per_key

#: Column of a stored table that orders rows of one key; hidden from readers.
ORDER = "_order"


class Version(NamedTuple):
    number: int
    folders: dict[int | None, str]  # by bucket; None names a table without buckets
    buckets: int


class GraphStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[tuple[str, str], Version] = {}

    def _base(self, kind: str, label: str) -> str:
        return f"{self.root}/{kind}/{label}"

    def _latest(self, kind: str, label: str) -> Version | None:
        """The last finished version, from the record in the folder."""
        key = (kind, label)
        if key not in self._current:
            try:
                record = self.spark.read.schema("version int, folder string, bucket int, buckets int").parquet(
                    f"{self._base(kind, label)}/versions")
            except AnalysisException as error:
                if "PATH_NOT_FOUND" not in str(error):
                    raise
                return None
            last = record.agg(F.max("version")).first()[0]
            if last is None:
                return None
            rows = record.where(F.col("version") == last).collect()
            self._current[key] = Version(last, {r["bucket"]: r["folder"] for r in rows}, rows[0]["buckets"] or 0)
        return self._current[key]

    def version(self, kind: str, label: str) -> int:
        latest = self._latest(kind, label)
        return latest.number if latest else 0

    def folders(self, kind: str, label: str) -> list[str]:
        """The folders that hold the last version of a table."""
        latest = self._latest(kind, label)
        return [f"{self._base(kind, label)}/{f}" for f in latest.folders.values()] if latest else []

    def exists(self, kind: str, label: str) -> bool:
        return self.version(kind, label) > 0

    def read(self, kind: str, label: str) -> DataFrame:
        paths = self.folders(kind, label)
        if not paths:
            raise KeyError(f"no {kind} table {label!r} in {self.root}")
        return self.spark.read.parquet(*paths).drop(ORDER)

    def _record(self, kind: str, label: str, version: Version) -> None:
        rows = [(version.number, folder, bucket, version.buckets) for bucket, folder in version.folders.items()]
        record = self.spark.createDataFrame(rows, "version int, folder string, bucket int, buckets int")
        record.coalesce(1).write.mode("append").parquet(f"{self._base(kind, label)}/versions")
        self._current[(kind, label)] = version

    def write(self, kind: str, label: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of a table and return the stored copy."""
        v = self.version(kind, label) + 1
        folder = f"v{v}-{uuid.uuid4().hex[:12]}"
        path = f"{self._base(kind, label)}/{folder}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._record(kind, label, Version(v, {None: folder}, 0))
        return self.spark.read.parquet(path)

    def replace(self, kind: str, label: str, rows: DataFrame, key: list[str], buckets: int = 64) -> DataFrame:
        """Write a table anew from ``rows`` alone, one row per ``key`` as ``merge`` does."""
        return self._merge(kind, label, rows, key, buckets, {})

    def merge(self, kind: str, label: str, rows: DataFrame, key: list[str], buckets: int = 64) -> DataFrame:
        """Add ``rows`` to a table with one row per ``key``, the greatest by ``_order``; returns the table.

        Equal orders are decided by the other columns, so merging the same rows again
        changes nothing, and the order of merges does not matter.  Stored rows
        without an order count as the oldest.  ``buckets`` is fixed by the first merge
        into a table; choose it so that a bucket is worth rewriting for a few rows.
        """
        latest = self._latest(kind, label)
        if latest and latest.buckets:
            buckets = latest.buckets
        return self._merge(kind, label, rows, key, buckets, latest.folders if latest else {})

    def _merge(self, kind: str, label: str, rows: DataFrame, key: list[str], buckets: int, old: dict[int | None, str]) -> DataFrame:

        def in_buckets(df: DataFrame) -> DataFrame:
            return df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))

        rows = in_buckets(rows).persist()
        touched = {r[0] for r in rows.select("_bucket").distinct().collect()}  # at most one value a bucket
        if old and not touched:
            rows.unpersist()
            return self.read(kind, label)
        stale = [f for b, f in old.items() if b in touched or b is None]
        merged = rows
        if stale:
            stored = self.spark.read.parquet(*[f"{self._base(kind, label)}/{f}" for f in stale])
            merged = in_buckets(stored).unionByName(rows, allowMissingColumns=True)
        merged = latest_per_key(merged, ["_bucket", *key], [ORDER])
        number = self.version(kind, label) + 1
        folder = f"v{number}-{uuid.uuid4().hex[:12]}"
        path = f"{self._base(kind, label)}/{folder}"
        if not touched:  # a new table without rows
            merged.drop("_bucket").write.parquet(path)
            self._record(kind, label, Version(number, {None: folder}, 0))
            rows.unpersist()
            return self.read(kind, label)
        merged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        if None in old:  # every row of a table without buckets found one
            touched = {r[0] for r in self.spark.read.parquet(path).select("_bucket").distinct().collect()}
            old = {}
        rows.unpersist()
        self._record(kind, label, Version(number, old | {b: f"{folder}/_bucket={b}" for b in touched}, buckets))
        return self.read(kind, label)

    def vertices(self, label: str, props: list[str] | str | None = "all") -> DataFrame:
        """A stored vertex label as ``id`` plus all (``"all"``), chosen (a list)
        or no (None) properties; the scan reads only the chosen columns."""
        return _scan(self.read("vertex", label), ["id"], props)

    def edges(self, label: str, props: list[str] | str | None = "all") -> DataFrame:
        """A stored edge label as ``src, dst, rank`` plus all, chosen or no properties."""
        return _scan(self.read("edge", label), ["src", "dst", "rank"], props)


def _scan(table: DataFrame, keys: list[str], props: list[str] | str | None) -> DataFrame:
    if props == "all":
        return table
    return table.select(*keys, *(props or []))
