"""File sinks: results as CSV or text lines, and sharded bulk exports.

Writes run in parallel, one file per task; none is funnelled through a single
task.  Bulk exports write one directory per storage shard with rows sorted by
key inside every file, which is what a bulk loader ingests shard by shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.keys import shard_of


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Result as CSV files with a header line."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def write_text(df: DataFrame, path: str, sep: str = ",") -> None:
    """Result as text lines: every column as text, joined by ``sep`` (nulls as empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_sharded(df: DataFrame, path: str, shard_col: str, order: Sequence[str]) -> None:
    """One directory per shard, rows sorted by ``order`` within every file.

    Range partitioning on (shard, order) balances tasks even when one shard
    holds far more rows than the others, and keeps each file's rows in key
    order.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(shard_col), *[F.col(c) for c in order]]
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(shard_col)
        .parquet(path)
    )


def bulk_export_vertices(df: DataFrame, path: str, num_shards: int) -> None:
    """Vertices (one row per id) in one directory per shard, sorted by id."""
    write_sharded(df.withColumn("shard", shard_of("id", num_shards)), path, "shard", ["id"])


def both_directions(edges: DataFrame, num_shards: int) -> DataFrame:
    """Each edge as an ``out`` row under its source's shard and an ``in`` row under
    its target's shard, with the same values."""
    return edges.withColumn(
        "_dir",
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), shard_of("src", num_shards).alias("shard")),
                F.struct(F.lit("in").alias("direction"), shard_of("dst", num_shards).alias("shard")),
            )
        ),
    ).select("*", "_dir.direction", "_dir.shard").drop("_dir")


def bulk_export_edges(edges: DataFrame, path: str, num_shards: int) -> None:
    """Edges in both directions, one directory per shard, sorted by the key that
    starts at the shard's vertex (source for ``out``, target for ``in``)."""
    rows = both_directions(edges, num_shards).withColumn(
        "_k1", F.when(F.col("direction") == "out", F.col("src")).otherwise(F.col("dst"))
    ).withColumn("_k2", F.when(F.col("direction") == "out", F.col("dst")).otherwise(F.col("src")))
    spark = edges.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col("shard"), F.col("_k1"), F.col("_k2"), F.col("rank"), F.col("direction")]
    (
        rows.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .drop("_k1", "_k2")
        .write.mode("overwrite")
        .partitionBy("shard")
        .parquet(path)
    )
