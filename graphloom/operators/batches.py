"""Stable numbering of rows in key order, without a single-task window.

A global ``row_number()`` over an ordering with no partition moves every row
into one task.  ``number_rows`` instead range-partitions the rows by the
ordering, numbers rows inside each range partition, and adds the size of all
earlier partitions of the same group.  The offsets form one row per
(partition, group); they are broadcast back when their counted size fits the
session's broadcast limit, and joined by a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, fits_broadcast


def number_rows(df: DataFrame, order: Sequence[str], group: Sequence[str] = (),
                partitions: int | None = None, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``group``.

    ``order`` must identify rows uniquely within a group for the numbering to
    be stable across runs.
    """
    spark = df.sparkSession
    group, order = list(group), list(order)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n_parts, *[F.col(c) for c in group + order]).withColumn(
        "_part", F.spark_partition_id()
    )
    in_part = Window.partitionBy("_part", *group).orderBy(*order)
    # Materialised once: range bounds come from sampling, so the numbering
    # must not be recomputed from a second sample.
    numbered = cut_lineage(ranged.withColumn("_rn", F.row_number().over(in_part) - 1))
    sizes = numbered.groupBy("_part", *group).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) \
        if group else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    # one row per (range partition, group): broadcast only when that count fits
    if fits_broadcast(spark, offsets.count(), 64):
        offsets = F.broadcast(offsets)
    out = numbered.join(offsets, ["_part", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop("_part", "_rn", "_off")


def assign_batches(df: DataFrame, order: Sequence[str], size: int, group: Sequence[str] = (),
                   name: str = "batch") -> DataFrame:
    """Add ``name``: position within ``group`` in ``order``, integer-divided by ``size``."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    numbered = number_rows(df, order, group, name="_pos")
    return numbered.withColumn(name, F.floor(F.col("_pos") / F.lit(size)).cast("long")).drop("_pos")


def join_in_order(entries: Column, order: Column, sep: str) -> Column:
    """Aggregate: ``entries`` of a group joined by ``sep`` in ``order``.

    Use only on groups of bounded size (a write batch).
    """
    packed = F.array_sort(F.collect_list(F.struct(order.alias("k"), entries.alias("e"))))
    return F.array_join(F.transform(packed, lambda x: x["e"]), sep)
