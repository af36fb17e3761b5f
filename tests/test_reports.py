"""Suggestions, place ranks, comparisons, communities and text ids on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from graphloom.plans import load


def test_text_ids_stay_as_written(spark, tiny, scratch):
    for name in ("account_rows", "label_schema"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("7", "07", 0, 1.0, old), ("7", "07", 0, 2.0, new), (" 7", "7", 0, 1.0, old), ("", "-", 1, None, old),
            (None, "7", 0, 1.0, old), ("7", "8", None, 1.0, old)]
    spark.createDataFrame([(s, d, r, w, None, t, t) for s, d, r, w, t in rows],
                          "src_key string, dst_key string, rank long, weight double, note string, "
                          "created_at timestamp_ntz, ingested_at timestamp_ntz").write.parquet(f"{scratch}/follow_rows.parquet")
    got = load.text_id_graph_load(spark, scratch).collect()
    assert {(r.src, r.dst, r.rank, r.strength) for r in got} == {
        ("7", "07", 0, 2.0), (" 7", "7", 0, 1.0), ("", "-", 1, None)}
    assert len(got) == 3
