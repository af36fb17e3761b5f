"""An extract that stopped midway goes on where it was, over the same source only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphloom.plans import conversions
from graphloom.sources import ranged
from graphloom.store import GraphStore


def copied_state(spark, done, state, without):
    """The state of an extract that stopped before it wrote the ranges ``without``."""
    source, target = GraphStore(spark, done), GraphStore(spark, state)
    target.write("extract", "plan", source.read("extract", "plan"))
    for r in set(range(16)) - without:
        target.write("range", str(r), source.read("range", str(r)))


def test_a_stopped_extract_reads_only_the_missing_ranges(spark, scratch):
    # made-up payments; copies of one payment lie across the borders of ranges
    rows = spark.range(803).select((F.col("id") / 5).cast("long").alias("payment_id"), (F.col("id") % 3).alias("amount"))
    rows.coalesce(1).write.parquet(f"{scratch}/in/payment_rows.parquet")
    whole = sorted(map(tuple, conversions.ranged_extract_resume(spark, f"{scratch}/in", f"{scratch}/done").collect()))
    assert [r[2] for r in sorted(whole, key=lambda r: r[2])] == list(range(803))
    copied_state(spark, f"{scratch}/done", f"{scratch}/stopped", {0, 7, 15})
    again = conversions.ranged_extract_resume(spark, f"{scratch}/in", f"{scratch}/stopped")
    assert sorted(map(tuple, again.collect())) == whole

    plan = {r["range"]: r for r in GraphStore(spark, f"{scratch}/done").read("extract", "plan").collect()}
    stored = spark.read.parquet(f"{scratch}/in/payment_rows.parquet")
    near = stored.where(F.col("payment_id").between(plan[7]["first"], plan[7]["last"]))
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(payment_id" in scan and "LessThanOrEqual(payment_id" in scan

    changed = stored.withColumn("amount", F.when(F.col("payment_id") == plan[7]["last"], 99).otherwise(F.col("amount")))
    with pytest.raises(ValueError, match="range 7 have changed"):
        ranged.planned_range(changed, "payment_id", ["payment_id", "amount"], plan[7])


def test_state_of_another_source_is_refused(spark, scratch):
    for name, n in (("a", 700), ("b", 7189)):
        spark.range(n).select(F.col("id").alias("payment_id")).write.parquet(f"{scratch}/{name}/payment_rows.parquet")
    conversions.ranged_extract_resume(spark, f"{scratch}/a", f"{scratch}/state")
    with pytest.raises(ValueError, match="the source has changed"):
        conversions.ranged_extract_resume(spark, f"{scratch}/b", f"{scratch}/state")


def test_fewer_rows_than_ranges(spark, scratch):
    spark.range(3).select(F.col("id").alias("payment_id")).write.parquet(f"{scratch}/in/payment_rows.parquet")
    for _ in range(2):
        out = conversions.ranged_extract_resume(spark, f"{scratch}/in", f"{scratch}/state")
        assert sorted(map(tuple, out.collect())) == [(0, 0, 0), (1, 1, 1), (2, 2, 2)]
