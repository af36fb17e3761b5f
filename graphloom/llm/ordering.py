"""Positions and running totals within ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import cut_lineage


def positions(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """``rows`` plus ``position`` (0, 1, ... within the group) and ``size`` (rows of the group).

    Rows are range-partitioned by group and order, so a group holding most of the
    table still spreads over many tasks; one row per group and partition carries
    the count of the group's rows in earlier partitions.  ``group`` must not be null.
    """
    order = (F.col(group), *order)
    ordered = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    )
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        ordered.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .select(group, "_part", (F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_shift"),
                F.sum("_n").over(whole).alias("size"))
    )
    return (
        ordered.join(runs, [group, "_part"])
        .select(*rows.columns, (F.col("_row") - F.col("_shift")).alias("position"), "size")
    )


def running(rows: DataFrame, group: str, position: str, totals: dict[str, tuple[Column, str]], down: bool = False,
            stretch: int = 10_000) -> DataFrame:
    """``rows`` plus running totals within each group, by ascending or descending ``position``.

    ``totals`` maps new names to ``(amount, kind)`` where kind is ``"sum"`` or ``"xor"``
    of long amounts.  A group is read in stretches of positions, each in its own task, and
    only groups with more than one stretch get the totals of earlier ones added.
    """
    kinds = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}
    cut = rows.withColumn("_stretch", F.floor(F.col(position) / stretch))
    turn = (lambda c: F.col(c).desc()) if down else F.col
    inside = Window.partitionBy(group, "_stretch").orderBy(turn(position)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(turn("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy(group, "_stretch").agg(*[kinds[k][0](a).alias(f"_earlier_{n}") for n, (a, k) in totals.items()])
        .withColumn("_several", F.count("*").over(Window.partitionBy(group)))
        .where("_several > 1")
        .select(group, "_stretch", *[kinds[k][0](f"_earlier_{n}").over(earlier).alias(f"_earlier_{n}") for n, (_, k) in totals.items()])
    )
    summed = cut.withColumns({n: kinds[k][0](a).over(inside) for n, (a, k) in totals.items()})
    return summed.join(before, [group, "_stretch"], "left").select(
        *rows.columns, *[kinds[k][1](F.col(n), F.coalesce(f"_earlier_{n}", F.lit(0))).alias(n) for n, (_, k) in totals.items()])
