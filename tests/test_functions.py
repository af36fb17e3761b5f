"""Key parsing, hashing, shards, type coercion, temporal parsing, literals, S2 cells."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.functions import coerce, geo, keys, text


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_murmur_vectors():
    cases = {
        "": 6142509188972423790,
        "1": -8286773200217731421,
        "Tom": 3363960516397924823,
        "abcdefgh": 8664279048047335611,
        "Customer#000000001": 136885218890711657,
        "张三": 253073003937252505,
    }
    got = keys.murmur64a([k.encode("utf-8") for k in cases])
    assert list(got) == list(cases.values())


def test_hash_key_column_keeps_nulls(spark):
    df = one_col(spark, ["Tom", None, ""])
    got = [r[0] for r in df.select(keys.hash_key("v")).collect()]
    assert got == [3363960516397924823, None, 6142509188972423790]


def test_int_shards(spark):
    ids = list(range(1, 13)) + [-1, -2, -3]
    want = [2, 3, 4, 5, 6, 7, 8, 9, 10, 1, 2, 3, 6, 5, 4]
    df = one_col(spark, ids, "bigint")
    assert [r[0] for r in df.select(keys.shard_of("v", 10)).collect()] == want


def test_text_shards(spark):
    ids = [str(i) for i in list(range(1, 13)) + [-1, -2, -3, 19, 22]]
    want = [6, 1, 4, 7, 10, 2, 3, 7, 5, 4, 9, 4, 1, 6, 1, 9, 8]
    df = one_col(spark, ids)
    assert [r[0] for r in df.select(keys.text_shard_of("v", 10)).collect()] == want


def test_integer_key_validation(spark):
    values = ["123456", "0123456", "-123456", "000", "aaa", "0123aaa", "123a8", "", "-", " 12", "12 ",
              "99999999999999999999", "12\n", None]
    df = one_col(spark, values)
    rows = df.select(keys.parse_int_key("v"), keys.int_key_reason("v")).collect()
    assert [r[0] for r in rows] == [123456, 123456, -123456, 0] + [None] * 10
    assert [r[1] for r in rows] == [None] * 4 + ["not numeric"] * 7 + ["out of range", "not numeric", "null key"]


@pytest.mark.parametrize(
    "prop_type, value, expected",
    [
        ("bool", "TRUE", True), ("bool", "False", False), ("bool", "yes", None), ("bool", "1", None),
        ("int8", "127", 127), ("int8", "128", None), ("int16", "-32768", -32768), ("int16", "40000", None),
        ("double", "1e3", 1000.0), ("double", "-2.5", -2.5), ("double", "", None), ("double", " ", None),
        ("double", "1.5d", None), ("double", "Infinity", float("inf")),
    ],
)
def test_scalar_coercion(spark, prop_type, value, expected):
    got = one_col(spark, [value]).select(coerce.convert("v", prop_type)).first()[0]
    assert got == expected


def test_nan_text_becomes_nan(spark):
    got = one_col(spark, ["NaN"]).select(coerce.convert("v", "double")).first()[0]
    assert got != got


def test_fixed_string_counts_bytes(spark):
    df = one_col(spark, ["abc", "abcd", "äb"])
    got = [r[0] for r in df.select(coerce.convert("v", "fixed_string", 3)).collect()]
    assert got == ["abc", None, "äb"]


def test_temporal_parsing(spark):
    df = one_col(spark, ["2021-01-27", "2021-2-3", "2025-02-30", "2020/01/01", None])
    got = [r[0] for r in df.select(coerce.parse_date("v")).collect()]
    assert got == [dt.date(2021, 1, 27), dt.date(2021, 2, 3), None, None, None]
    df = one_col(spark, ["2021-01-01T12:10:10", "2021-01-01 12:10:10:5", "2021-01-01T25:00:00", "x"])
    got = [r[0] for r in df.select(coerce.parse_datetime("v")).collect()]
    assert got == [dt.datetime(2021, 1, 1, 12, 10, 10), dt.datetime(2021, 1, 1, 12, 10, 10, 5), None, None]
    df = one_col(spark, ["43535232", "1970-01-02T00:00:01", "-5", "soon"])
    got = [r[0] for r in df.select(coerce.parse_timestamp("v")).collect()]
    assert got == [43535232, 86401, -5, None]
    df = one_col(spark, ["10:10:10", "01:02:51:5037", "24:00:00", "1:2:3"])
    got = [r[0] for r in df.select(coerce.parse_time("v")).collect()]
    assert got == ["10:10:10.000000", "01:02:51.005037", None, "01:02:03.000000"]


def test_escape_order(spark):
    # made-up text with every escaped character
    raw = 'a\\b\tc\nd"e\'f\rg\bh'
    got = one_col(spark, [raw, None]).select(text.quoted(F.col("v"))).collect()
    assert got[0][0] == '"a\\\\b\\tc\\nd\\"e\\\'f\\rg\\bh"'
    assert got[1][0] == "null"


def test_s2_cells_nest():
    lat = np.array([40.7128, -33.8688, 0.0, 89.9, -45.0])
    lng = np.array([-74.006, 151.2093, 0.0, 10.0, -170.0])
    leaf = geo.leaf_cells(lat, lng)
    faces = leaf >> np.uint64(61)
    assert set(faces.tolist()) <= set(range(6))
    for level in range(10, 19):
        parent = geo.parent_cells(leaf, level)
        lsb = np.uint64(1) << np.uint64(2 * (30 - level))
        assert np.all((parent & (lsb - np.uint64(1))) == 0)
        assert np.all(parent & lsb)
        coarser = geo.parent_cells(leaf, level - 1)
        assert np.all(geo.parent_cells(parent, level - 1) == coarser)
    # New York falls in the cell whose level-10 token starts 89c25
    assert format(int(geo.parent_cells(leaf, 10)[0]), "016x").startswith("89c25")
