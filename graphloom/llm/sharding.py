"""Contiguous shards of near-equal byte size.

Rows are put in one global order, each partition's byte total gives the offset
of the partitions after it, and the running sum of bytes is cut at equal
targets.  Only row sizes travel; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage


def balanced_shards(rows: DataFrame, n_shards: int, key: str, group: str, size: str,
                    whole_share: float = 0.01) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards are contiguous in the order (``group``, ``key``) and their totals of
    ``size`` differ from the mean by at most one row plus ``whole_share`` of it.
    Rows of one group stay together when the group is no larger than that
    share; a larger group that meets a cut is split there, so a group holding a
    third of all rows still spreads over its fair number of shards.

    Null keys and groups sort first, copies of a row take neighbouring slots,
    and an empty table gives an empty result.  ``size`` must be positive.
    """
    order = [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col(size)]
    ordered = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))

    # one row per partition: these windows see as many rows as there are partitions
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (
        ordered.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_n"))
        .select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
                F.sum("_bytes").over(every).alias("_total"))
    )

    def shard_at(middle):
        return F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.col("_total"))).cast("int")

    inside = Window.partitionBy("_part").orderBy(*order)
    placed = cut_lineage(
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("_start", F.col("_bytes_before") - F.col(size)
                    + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", shard_at(F.col("_start") + F.col(size) / 2))
    )

    # at most one group meets each cut: the last of one shard that is also the first of the next
    group_key = F.struct(F.col(group).alias("g"))
    ends = (
        placed.groupBy("shard").agg(F.min_by(group_key, "_row").alias("first"), F.max_by(group_key, "_row").alias("last"))
        .select("shard", F.explode(F.array_distinct(F.array("first", "last"))).alias("_group"))
        .groupBy("_group").count().where("count > 1").select("_group")
    )
    kept_whole = (
        placed.withColumn("_group", group_key).join(F.broadcast(ends), "_group")
        .groupBy("_group").agg(F.min("_start").alias("_from"), F.sum(size).alias("_sum"), F.max("_total").alias("_total"))
        .where(F.col("_sum") * n_shards <= F.col("_total") * whole_share)
        .select("_group", shard_at(F.col("_from") + F.col("_sum") / 2).alias("_whole"))
    )
    sharded = (
        placed.withColumn("_group", group_key).join(F.broadcast(kept_whole), "_group", "left")
        .withColumn("shard", F.coalesce("_whole", "shard"))
    )
    firsts = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (
        sharded.join(F.broadcast(firsts), "shard")
        .select(*[F.col(c) for c in rows.columns], "shard", (F.col("_row") - F.col("_first")).alias("slot"))
    )


def shard_documents(docs: DataFrame, n_shards: int = 24, row_overhead: int = 8) -> DataFrame:
    """Put documents into byte-balanced shards, equal texts side by side.

    A row weighs the UTF-8 bytes of its text plus ``row_overhead``; a null text
    weighs as an empty one.  Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(row_overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return balanced_shards(rows, n_shards, "doc_id", "text_key", "size").drop("text_key")
