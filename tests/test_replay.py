"""Repair and replay of refused rows.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from graphloom.plans import load
from graphloom.store import GraphStore

ACCOUNTS = ("acct_key string, name string, nick string, age long, born string, last_login string, signup_ts string, "
            "active string, balance string, score double, city string, wake_at string, tier int, updated_at timestamp_ntz, ds string")
FOLLOWS = ("src_key string, dst_key string, rank long, weight double, note string, created_at timestamp_ntz, "
           "ingested_at timestamp_ntz, ds string")
PAYMENTS = ("payment_id long, payer_id long, payee_id long, amount double, currency string, paid_at timestamp_ntz, "
            "channel string, memo string")


def landing(spark, folder, tiny):
    def account(key, name, micros, age=30):
        return (key, name, *[None] * 1, age, *[None] * 9, dt.datetime(2026, 1, 1, 0, 0, 0, micros), "d")

    def follow(src, dst, note, micros, rank=0):
        return (src, dst, rank, 1.5, note, None, dt.datetime(2026, 1, 1, 0, 0, 0, micros), "d")

    tables = {
        "account_rows": ([account("1", "stored", 5), account(" 1 ", "older", 4), account("2", "stored", 5),
                          account(" 2", "newer", 6), account("3 ", "first", 1), account("3 ", "first", 1),
                          account("x", "never", 1), account(" 4", "never", 1, 999), account("\t5", "never", 1)], ACCOUNTS),
        "follow_rows": ([follow("1", "2", "stored", 5), follow(" 1", "2 ", "newer", 6), follow("1", " 2", "older", 4),
                         follow("1", "", "never", 1), follow(" 1", "2", "never", 1, None)], FOLLOWS),
        "payment_rows": ([(1, 1, 2, 3.0, " EUR", dt.datetime(2026, 1, 1, 0, 0, 0, 7), "card", None),
                          (2, None, 2, 3.0, "EUR", dt.datetime(2026, 1, 1), "card", None)], PAYMENTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{tiny}/label_schema.parquet").write.parquet(f"{folder}/label_schema.parquet")


def test_repaired_rows_compete_by_age(spark, tiny, scratch):
    landing(spark, scratch, tiny)
    counts = {r["label"]: tuple(r)[1:] for r in load.load_repair_replay(spark, scratch, f"{scratch}/g").collect()}
    assert counts["account"] == (7, 4, 3, 3)
    assert counts["follow"] == (4, 2, 2, 1)
    assert counts["payment"][0] == sum(counts["payment"][1:3]) and counts["payment"][3] == 1
    store = GraphStore(spark, f"{scratch}/g")
    assert {r["id"]: r["name"] for r in store.vertices("account").collect()} == {1: "stored", 2: "newer", 3: "first"}
    assert [r["note"] for r in store.edges("follow").collect()] == ["newer"]
    versions = [store.version("vertex", "account"), store.version("edge", "follow")]
    again = {r["label"]: tuple(r)[1:] for r in load.load_repair_replay(spark, scratch, f"{scratch}/g").collect()}
    assert again["account"] == (3, 0, 3, 3) and again["follow"] == (2, 0, 2, 1)
    later = GraphStore(spark, f"{scratch}/g")
    assert [later.version("vertex", "account"), later.version("edge", "follow")] == versions


def test_payments_are_replayed_and_older_rows_lose(spark, tiny, scratch):
    landing(spark, scratch, tiny)
    store = GraphStore(spark, f"{scratch}/g")
    accounts = spark.read.parquet(f"{scratch}/account_rows.parquet")
    load.merge_accepted(store, load.map_label(accounts, load.ACCOUNT, load.account_schema(spark, scratch)), load.ACCOUNT)
    failures = spark.createDataFrame(
        [("payment", '{"payment_id":9,"payer_id":1,"payee_id":2,"amount":1.0,"currency":"EUR","paid_at":"2026-01-01T00:00:00.000007"}'),
         ("account", '{"acct_key":"1","name":"undated","age":3}'), ("account", "not json"), ("shop", "{}")],
        "label string, payload string")
    status = {r["payload"][:12]: (r["status"], r["key"]) for r in load.replay_into(store, spark, scratch, failures).collect()}
    assert status == {'{"payment_id': ("loaded", "1->2@9"), '{"acct_key":': ("loaded", "1"), "not json": ("failed", None),
                      "{}": ("failed", None)}
    assert {r["id"]: r["name"] for r in store.vertices("account").collect()}[1] == "stored"
    assert store.edges("payment").first()["paid_at"] == dt.datetime(2026, 1, 1, 0, 0, 0, 7)
