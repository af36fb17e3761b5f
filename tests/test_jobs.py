"""Statements, mutations, exports, numbering, streams and replay on small built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from graphloom.operators.batches import assign_batches, number_rows
from graphloom.sinks import files, statements
from graphloom.sources import ranged
from graphloom.sources.cells import pivot_cells
from graphloom.store import GraphStore


def test_statement_shapes(spark):
    people = spark.createDataFrame([("vid1", "Tom", 10), ("vid2", "Bob", 20)], "id string, col_string string, col_int int")
    props = ["col_string", "col_int"]
    ins = statements.insert_vertex_script(people, "person", props, policy="text").first()["statement"]
    assert ins == 'INSERT vertex `person`(`col_string`,`col_int`) VALUES "vid1": ("Tom", 10), "vid2": ("Bob", 20)'
    hashed = statements.insert_vertex_script(people.limit(1), "person", props, policy="hash").first()["statement"]
    assert hashed == 'INSERT vertex `person`(`col_string`,`col_int`) VALUES hash("vid1"): ("Tom", 10)'
    friends = spark.createDataFrame([("vid1", "vid2", 1, "Tom", 10)],
                                    "src string, dst string, rank bigint, col_string string, col_int int")
    edge = statements.insert_edge_script(friends, "friend", props, policy="text").first()["statement"]
    assert edge == 'INSERT edge `friend`(`col_string`,`col_int`) VALUES "vid1"->"vid2"@1: ("Tom", 10)'
    upd = statements.update_vertex_script(
        spark.createDataFrame([("vid1", "name", 10)], "id string, col_string string, col_int int"),
        "person", props, policy="text").first()["statement"]
    assert upd == 'UPDATE VERTEX ON `person` "vid1" SET `col_string`="name",`col_int`=10'
    upd_e = statements.update_edge_script(friends, "friend", props, policy="text").first()["statement"]
    assert upd_e == 'UPDATE EDGE ON `friend` "vid1"->"vid2"@1 SET `col_string`="Tom",`col_int`=10'
    dv = statements.delete_vertex_script(people.select("id"), policy="text").first()["statement"]
    assert dv == 'DELETE VERTEX "vid1","vid2"'
    keys = spark.createDataFrame([("vid2", "vid1", None), ("vid1", "vid2", 0)], "src string, dst string, rank bigint")
    de = statements.delete_edge_script(keys, "friend", policy="text").first()["statement"]
    assert de == 'DELETE EDGE `friend` "vid1"->"vid2"@0,"vid2"->"vid1"@0'


def test_typed_literals(spark):
    row = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 12), "12:00:00", "2021-01-01T12:00:00", "43535232",
          True, 12.01, None)],
        "id bigint, d date, t timestamp_ntz, tm string, ts string, tsn string, b boolean, x double, s string",
    )
    types = {"tm": "time", "ts": "timestamp", "tsn": "timestamp"}
    stmt = statements.insert_vertex_script(row, "v", ["d", "t", "tm", "ts", "tsn", "b", "x", "s"], types=types)
    assert stmt.first()["statement"] == (
        'INSERT vertex `v`(`d`,`t`,`tm`,`ts`,`tsn`,`b`,`x`,`s`) VALUES 1: (date("2021-01-01"), '
        'datetime("2021-01-01T12:00:00"), time("12:00:00"), timestamp("2021-01-01T12:00:00"), 43535232, '
        "true, 12.01, null)"
    )


def test_batches_of_a_thousand_in_key_order(spark):
    ids = spark.range(2500).select((F.col("id") * 7 % 2500).alias("id"))
    got = {r.id: r.batch for r in assign_batches(ids, ["id"], 1000).collect()}
    assert got == {i: i // 1000 for i in range(2500)}


def test_numbering_within_groups(spark):
    df = spark.createDataFrame([(g, k) for g in (1, 2) for k in range(50)], "g int, k int")
    got = {(r.g, r.k): r.position for r in number_rows(df, ["k"], ["g"], partitions=7).collect()}
    assert got == {(g, k): k for g in (1, 2) for k in range(50)}


def test_ranged_extract_sizes_and_resume(spark):
    df = spark.range(35).withColumnRenamed("id", "k")
    out = ranged.ranged_extract(df, ["k"], 4)
    sizes = {r["range"]: r["count"] for r in out.groupBy("range").count().collect()}
    assert sizes == {0: 9, 1: 9, 2: 9, 3: 8}
    rest = ranged.ranged_extract(df, ["k"], 4, finished={0, 2})
    assert sorted(r.k for r in rest.collect()) == list(range(9, 18)) + list(range(27, 35))


def test_sharded_export_is_sorted(spark, scratch):
    df = spark.range(200).select((F.col("id") * 37 % 200 - 100).alias("id"), F.lit("x").alias("name"))
    files.bulk_export_vertices(df, f"{scratch}/v", 10)
    dirs = sorted(os.listdir(f"{scratch}/v"))
    assert [d for d in dirs if d.startswith("shard=")] == sorted(f"shard={i}" for i in range(1, 11))
    for d in dirs:
        if not d.startswith("shard="):
            continue
        for f in sorted(os.listdir(f"{scratch}/v/{d}")):
            if f.endswith(".parquet"):
                ids = [r.id for r in spark.read.parquet(f"{scratch}/v/{d}/{f}").collect()]
                assert ids == sorted(ids)
    back = spark.read.parquet(f"{scratch}/v")
    assert back.count() == 200


def test_pivot_cells_newest_version(spark):
    cells = spark.createDataFrame(
        [("r1", "p", "name", "old", 1), ("r1", "p", "name", "new", 2), ("r1", "p", "city", None, 5),
         ("r1", "p", "city", "X", 5), ("r2", "p", "other", "z", 1), ("r3", "m", "name", "no", 1)],
        "rowkey string, family string, qualifier string, value string, version long",
    )
    got = {r.rowkey: (r.name, r.city) for r in pivot_cells(cells, "p", ["name", "city"]).collect()}
    assert got == {"r1": ("new", "X"), "r2": (None, None)}


def _feed_rows(spark):
    # made-up broker messages for the test, including a redelivered copy and bad payloads
    rows = [
        ("graph.follow", 0, 1, '{"src":"1","dst":"2","rank":0,"weight":1.5,"note":"a","created_at":"2026-01-01T00:00:00"}', dt.datetime(2026, 1, 1, 0, 0, 1)),
        ("graph.follow", 0, 2, '{"src":"1","dst":"2","rank":0,"weight":2.5,"note":"b","created_at":"2025-12-01T00:00:00"}', dt.datetime(2026, 1, 2)),
        ("graph.follow", 0, 2, '{"src":"1","dst":"2","rank":0,"weight":2.5,"note":"b","created_at":"2025-12-01T00:00:00"}', dt.datetime(2026, 1, 2)),
        ("graph.follow", 1, 1, '{"src":"x","dst":"2","rank":0}', dt.datetime(2026, 1, 3)),
        ("graph.follow", 1, 2, '{"src":"3","dst":"4"', dt.datetime(2026, 1, 3)),
        ("graph.follow", 1, 3, '{"src":"3","dst":"4","rank":null}', dt.datetime(2026, 1, 3)),
        ("graph.follow", 1, 4, '{"src":"3","dst":"4","rank":7,"weight":null}', dt.datetime(2026, 1, 4)),
        ("graph.account", 0, 9, '{"acct_key":"5","name":"n","age":3}', dt.datetime(2026, 1, 4)),
    ]
    return spark.createDataFrame(
        [(t, p, o, None, v.encode(), ts, 0) for t, p, o, v, ts in rows],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp_ntz, timestampType int",
    )


def test_store_versions_do_not_overwrite(spark, scratch):
    store = GraphStore(spark, f"{scratch}/g")
    t1 = store.write("vertex", "a", spark.createDataFrame([(1,)], "id bigint"))
    t2 = store.write("vertex", "a", t1.unionByName(spark.createDataFrame([(2,)], "id bigint")))
    assert sorted(r.id for r in t2.collect()) == [1, 2]
    assert store.version("vertex", "a") == 2


def test_delivery_never_resends(spark, scratch):
    from graphloom.sinks.delivery import FolderSink, deliver

    batches = spark.createDataFrame([(i, f"statement {i}") for i in range(5)], "batch long, statement string")
    sent_to = f"{scratch}/sink"
    first = deliver(batches, FolderSink(sent_to), f"{scratch}/status", rate=1000.0)
    assert sorted(r.batch for r in first.collect()) == list(range(5))
    again = deliver(batches, FolderSink(sent_to), f"{scratch}/status", rate=1000.0)
    assert again.count() == 5
    assert len(os.listdir(sent_to)) == 5


def test_failed_sends_are_recorded(spark, scratch):
    from graphloom.sinks.delivery import deliver

    def refuse_odd(statement: str) -> None:
        if statement.endswith(("1", "3")):
            raise RuntimeError("refused")

    batches = spark.createDataFrame([(i, f"s{i}") for i in range(4)], "batch long, statement string")
    got = {r.batch: r.status for r in deliver(batches, refuse_odd, f"{scratch}/status").collect()}
    assert got == {0: "ok", 1: "failed", 2: "ok", 3: "failed"}


def test_replay_twice_changes_nothing(spark, tiny, scratch):
    from graphloom.plans import load

    store = GraphStore(spark, f"{scratch}/g")
    failures = spark.read.parquet(f"{tiny}/load_failures.parquet")
    first = sorted(map(tuple, load.replay_into(store, spark, tiny, failures).collect()))
    accounts = sorted(map(tuple, store.vertices("account").collect()))
    follows = sorted(map(tuple, store.edges("follow").collect()))
    second = sorted(map(tuple, load.replay_into(store, spark, tiny, failures).collect()))
    assert first == second
    assert sorted(map(tuple, store.vertices("account").collect())) == accounts
    assert sorted(map(tuple, store.edges("follow").collect())) == follows
    statuses = {r[3] for r in first}
    assert statuses <= {"loaded", "failed"}


def test_load_report_is_stable(spark, tiny):
    from graphloom.plans import load

    one = sorted(map(tuple, load.graph_load_report(spark, tiny).collect()))
    two = sorted(map(tuple, load.graph_load_report(spark, tiny).collect()))
    assert one == two
    labels = {r[0] for r in one}
    assert labels == {"account", "follow", "payment"}


def test_union_and_packing(spark):
    from graphloom.operators.graph import pack_properties, union_edges

    a = spark.createDataFrame([(1, 2, None), (None, 2, 1.0)], "s bigint, d bigint, w double")
    b = spark.createDataFrame([(3, 3, 2.0)], "x bigint, y bigint, amount double")
    got = sorted(map(tuple, union_edges([("a", a, "s", "d", "w"), ("b", b, "x", "y", "amount")]).collect()))
    assert got == [(1, 2, 1.0, "a"), (3, 3, 2.0, "b")]
    packed = pack_properties(spark.createDataFrame([(1, 2, 0, 0.5, "n")], "src long, dst long, rank long, s double, note string"),
                             ["src", "dst", "rank"])
    assert packed.first()["props"]["note"] == "n"


def test_a_later_job_reads_and_extends_a_stored_graph(spark, scratch):
    one = spark.createDataFrame([(1,)], "id bigint")
    GraphStore(spark, f"{scratch}/g").write("vertex", "a", one)
    later = GraphStore(spark, f"{scratch}/g")
    assert [r.id for r in later.vertices("a").collect()] == [1]
    later.write("vertex", "a", later.vertices("a").unionByName(spark.createDataFrame([(2,)], "id bigint")))
    assert GraphStore(spark, f"{scratch}/g").vertices("a").count() == 2


def test_changed_statements_are_sent(spark, scratch):
    from graphloom.sinks.delivery import FolderSink, deliver

    for text in ("first", "second", "second"):
        deliver(spark.createDataFrame([(1, text)], "batch long, statement string"), FolderSink(f"{scratch}/out"), f"{scratch}/status")
    assert spark.read.parquet(f"{scratch}/status").count() == 2
    assert len(list(__import__("pathlib").Path(f"{scratch}/out").iterdir())) == 2


def test_replay_keeps_every_row(spark, tiny, scratch):
    from graphloom.plans import load

    rows = [("account", "vertex", '{"acct_key":"5","age":3,"born":"not a date"}', "x"),
            ("payment", "edge", '{"payment_id":1}', "x"), ("account", "vertex", '{"acct_key":"6","age":3}', "x")]
    status = load.replay_into(GraphStore(spark, f"{scratch}/g"), spark, tiny,
                              spark.createDataFrame(rows, "label string, kind string, payload string, reason string"))
    stored = {r.id for r in GraphStore(spark, f"{scratch}/g").vertices("account").collect()}
    assert status.count() == 3
    assert {int(r.key) for r in status.where("status = 'loaded'").collect()} == stored


def test_extract_and_dictionary_go_on_where_they_stopped(spark, tiny, scratch):
    from graphloom.plans import conversions

    first = conversions.ranged_extract_resume(spark, tiny, f"{scratch}/x")
    again = conversions.ranged_extract_resume(spark, tiny, f"{scratch}/x")
    assert first.count() == spark.read.parquet(f"{tiny}/payment_rows.parquet").count() == again.count()
    assert GraphStore(spark, f"{scratch}/x").version("range", "3") == 1
    ids = {tuple(r) for r in conversions.surrogate_id_dictionary(spark, tiny, f"{scratch}/d").collect()}
    assert ids == {tuple(r) for r in conversions.surrogate_id_dictionary(spark, tiny, f"{scratch}/d").collect()}
