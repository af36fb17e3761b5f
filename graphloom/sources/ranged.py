"""Resumable ranged extraction of an ordered source.

The source is ordered by a unique key and cut into ``parallel`` ranges of
consecutive rows; with N rows the first ``N mod parallel`` ranges hold one row
more.  The first pass saves a plan: for every range its positions, its first and last
key and a digest of its rows.  A later run reads a missing range by a filter on the
key, which reaches the source, and refuses a source that has changed.  Row
positions come from ``number_rows`` (range partitioning, no single-task
window), materialised once so positions cannot shift between passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from graphloom.operators.batches import number_rows


def range_of(position, n_rows: int, parallel: int):
    """The range (0-based) holding a 0-based position."""
    base, extra = divmod(n_rows, parallel)
    big = F.lit(extra * (base + 1))
    if base == 0:
        return position.cast("int")
    return F.when(position < big, F.floor(position / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((position - big) / F.lit(base))
    ).cast("int")


def range_bounds(n_rows: int, parallel: int) -> list[tuple[int, int, int]]:
    """``(range, first position, last position + 1)`` of every range."""
    base, extra = divmod(n_rows, parallel)
    out, start = [], 0
    for r in range(parallel):
        size = base + (1 if r < extra else 0)
        out.append((r, start, start + size))
        start += size
    return out


def plan_ranges(ranges: DataFrame, key: str, parallel: int) -> DataFrame:
    """The plan of an extract: one row per range, from rows with ``range, position, digest``.

    ``before`` is the position of the first row that has the range's first key, as
    rows of one key may belong to two ranges.
    """
    first_of_key = ranges.groupBy(key).agg(F.min("position").alias("before"))
    stats = ranges.groupBy("range").agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("rows"), F.bit_xor("digest").alias("digest"))
    found = {r["range"]: r for r in stats.join(first_of_key, stats["first"] == first_of_key[key], "left").collect()}  # one a range
    rows = []
    for number, start, end in range_bounds(sum(r["rows"] for r in found.values()), parallel):
        r = found.get(number)
        rows.append((number, start, end, *([r["first"], r["last"], r["before"], r["digest"]] if r else [None] * 4)))
    kind = ranges.schema[key].dataType.simpleString()
    return ranges.sparkSession.createDataFrame(
        rows, f"range int, start long, end long, first {kind}, last {kind}, before long, digest long").coalesce(1)


def check_plan(plan: list[Row], n_rows: int, parallel: int) -> None:
    """Refuse a saved plan that is not of a source with ``n_rows`` rows in ``parallel`` ranges."""
    if sorted((r["range"], r["start"], r["end"]) for r in plan) != range_bounds(n_rows, parallel):
        raise ValueError(f"the saved ranges are not those of {n_rows} rows in {parallel} ranges; the source has changed")


def planned_range(df: DataFrame, key: str, order_by: Sequence[str], planned: Row) -> DataFrame:
    """The rows of one planned range with ``range`` and ``position``; only its keys are read."""
    near = df.where(F.col(key).between(planned["first"], planned["last"]))
    placed = number_rows(near, order_by, name="position").withColumn("position", F.col("position") + planned["before"])
    rows = placed.where(F.col("position").between(planned["start"], planned["end"] - 1)).withColumn("range", F.lit(planned["range"]))
    found = rows.agg(F.bit_xor(F.xxhash64(*order_by)), F.count("*")).first()
    if tuple(found) != (planned["digest"], planned["end"] - planned["start"]):
        raise ValueError(f"the rows of range {planned['range']} have changed since the extract began")
    return rows


def ranged_extract(df: DataFrame, order_by: Sequence[str], parallel: int,
                   finished: set[int] | None = None, n_rows: int | None = None) -> DataFrame:
    """Rows of unfinished ranges with ``range`` and ``position`` (0-based, whole order)."""
    numbered = number_rows(df, order_by, name="position")
    if n_rows is None:
        n_rows = numbered.count()
    out = numbered.withColumn("range", range_of(F.col("position"), n_rows, parallel))
    if finished:
        out = out.where(~F.col("range").isin(sorted(finished)))
    return out
