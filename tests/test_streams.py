"""Stored labels kept current from streams and merges.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from graphloom.store import GraphStore

CHECKINS = "checkin_id long, acct_id long, lat double, lng double, place_key string, at timestamp_ntz"


def test_merges_rewrite_only_touched_buckets(spark, scratch):
    store = GraphStore(spark, f"{scratch}/g")

    def rows(*values):
        return spark.createDataFrame(values, "id long, x string, o long").select("id", "x", F.struct("o").alias("_order"))

    store.merge("vertex", "a", rows(*[(i, "old", 5) for i in range(200)]), ["id"], buckets=16)
    before = set(store.folders("vertex", "a"))
    store.merge("vertex", "a", rows((7, "new", 6), (7, "older", 4)), ["id"])
    later = GraphStore(spark, f"{scratch}/g")  # another job reads the record
    after = set(later.folders("vertex", "a"))
    assert len(before) == 16 and len(before & after) == 15
    later.merge("vertex", "a", rows((7, "late", 1), (8, "late", 1)), ["id"])
    later.merge("vertex", "a", rows(), ["id"])
    found = {r["id"]: r["x"] for r in later.vertices("a").collect()}
    assert found == {i: "new" if i == 7 else "old" for i in range(200)}


def test_merge_goes_on_with_a_table_written_whole(spark, scratch):
    store = GraphStore(spark, f"{scratch}/g")
    store.write("vertex", "a", spark.createDataFrame([(i, "old") for i in range(50)], "id long, x string"))
    one = spark.createDataFrame([(3, "new", 1)], "id long, x string, o int").select("id", "x", F.struct("o").alias("_order"))
    store.merge("vertex", "a", one, ["id"], buckets=4)
    assert {r["id"]: r["x"] for r in store.vertices("a").collect()} == {i: "new" if i == 3 else "old" for i in range(50)}
