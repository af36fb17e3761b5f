"""Reading CSV files and edge lists."""

from __future__ import annotations

from pathlib import Path

from graphloom.sources import files


def test_a_large_csv_file_is_split(spark, scratch):
    path = Path(scratch, "edges.csv")
    path.write_text("src,dst,weight\n" + "".join(f"{i},{i + 1},0.5\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        edges = files.edge_list_csv(spark, str(path), "src", "dst", "weight")
        assert edges.rdd.getNumPartitions() > 2
        assert edges.count() == edges.distinct().count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_in_quoted_fields(spark, scratch):
    path = Path(scratch, "notes.csv")
    path.write_text('a,b\n1,"two\nlines"\n2,\n3,""\n')
    rows = files.csv(spark, str(path), header=True, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("1", "two\nlines"), ("2", None), ("3", "")]


def test_only_a_missing_weight_counts_as_one(spark):
    rows = spark.createDataFrame([("1", "2", None), ("2", "3", "0.5"), ("3", "4", "heavy"), ("x", "4", "1")],
                                 "a string, b string, w string")
    got = files.edge_table(rows, "a", "b", "w").collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 1.0), (2, 3, 0.5)]
