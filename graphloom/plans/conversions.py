"""Key, type and shape conversions of the landing tables and loaded labels.

Each job reads a folder of landing tables and returns one DataFrame; the
column expressions come from ``graphloom.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions import coerce, geo
from graphloom.functions.keys import hash_key, parse_int_key, shard_of
from graphloom.functions.text import stringify, widen
from graphloom.operators.batches import number_rows
from graphloom.operators.graph import as_graph, pack_properties
from graphloom.plans import load
from graphloom.session import cut_lineage, work_dir
from graphloom.sources import cells, ranged
from graphloom.sources.files import custom_lines, edge_list_text, landing_table
from graphloom.store import GraphStore


def hash_vertex_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct account keys with their MurmurHash64A ids (hash key policy)."""
    keys = landing_table(spark, folder, "account_rows").where(F.col("acct_key").isNotNull()).select("acct_key").distinct()
    return keys.select("acct_key", hash_key("acct_key").alias("id"))


def extend_dictionary(keys: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    """Key dictionary ``acct_key, id`` covering ``keys``: old keys keep their ids,
    new keys get ids above every id used before, numbered in key order."""
    spark = keys.sparkSession
    distinct = keys.select("acct_key").where(F.col("acct_key").isNotNull()).distinct()
    if dictionary is None:
        dictionary = spark.createDataFrame([], "acct_key string, id bigint")
        start = 0
    else:
        top = dictionary.agg(F.max("id")).first()[0]
        start = 0 if top is None else top + 1
    fresh = distinct.join(dictionary.select("acct_key"), "acct_key", "left_anti")
    numbered = number_rows(fresh, ["acct_key"], name="_pos")
    new_ids = numbered.select("acct_key", (F.col("_pos") + F.lit(start)).alias("id"))
    return dictionary.select("acct_key", "id").unionByName(new_ids)


def surrogate_id_dictionary(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The surrogate-id dictionary of account keys, stored after covering all of them.

    ``state`` is the folder that keeps the dictionary between runs: keys it already
    has keep their ids.  Default: a new folder.
    """
    store = GraphStore(spark, state or work_dir(spark, "key-dictionary"))
    keys = landing_table(spark, folder, "account_rows").select("acct_key")
    known = store.read("dictionary", "account") if store.exists("dictionary", "account") else None
    return store.write("dictionary", "account", extend_dictionary(keys, known))


def _failed_list(pairs: list[tuple[str, F.Column]]) -> F.Column:
    flags = F.array(*[F.when(flag, F.lit(name)) for name, flag in sorted(pairs, key=lambda p: p[0])])
    return F.filter(flags, lambda x: x.isNotNull())


def property_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows with non-temporal properties cast to their declared types and
    the sorted list of properties that failed."""
    rows = landing_table(spark, folder, "account_rows")
    schema = load.account_schema(spark, folder)
    wanted = ["age", "tier", "active", "balance", "score", "nick", "name", "city"]
    converted, failures = {}, []
    for prop in wanted:
        p = schema.get(prop)
        src = F.col(prop)
        value = coerce.convert(coerce.quote(prop), p.prop_type, p.max_len, rows.schema[prop].dataType)
        converted[prop] = value
        failures.append((prop, coerce.failed(src, value)))
    return rows.select(
        "acct_key",
        *[converted[p].alias(p) for p in ["age", "tier", "active", "balance", "score", "nick"]],
        _failed_list(failures).alias("failed"),
    )


def temporal_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows with born, last_login, signup and wake_at parsed, and the failures."""
    rows = landing_table(spark, folder, "account_rows")
    parsed = {
        "born": coerce.parse_date("born"),
        "last_login": coerce.parse_datetime("last_login"),
        "signup": coerce.parse_timestamp("signup_ts"),
        "wake_at": coerce.parse_time("wake_at"),
    }
    sources = {"born": "born", "last_login": "last_login", "signup": "signup_ts", "wake_at": "wake_at"}
    failures = [(name, coerce.failed(F.col(sources[name]), value)) for name, value in parsed.items()]
    return rows.select(
        "acct_key", *[v.alias(k) for k, v in parsed.items()], _failed_list(failures).alias("failed")
    )


def read_type_widening(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded accounts with read-side types (long, double, UTC text temporals)."""
    table = load.accounts(spark, folder).table.select("id", "age", "tier", "score", "born", "last_login")
    return widen(table)


def stringify_values(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows with every value as text (JSON for the field list)."""
    changes = landing_table(spark, folder, "graph_changes").select("change_id", "vid", "strength", "changed_at", "fields")
    return stringify(changes)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid account id with its storage shard among 10."""
    ids = landing_table(spark, folder, "account_rows").select(parse_int_key("acct_key").alias("id"))
    return ids.where(F.col("id").isNotNull()).distinct().select("id", shard_of("id", 10).alias("shard"))


def geo_cell_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges from each check-in's S2 cells at levels 10..18 to the account."""
    rows = landing_table(spark, folder, "place_checkins").where(
        F.col("lat").between(-90.0, 90.0) & F.col("lng").between(-180.0, 180.0)
    )
    levels = list(range(10, 19))
    cells_col = geo.cell_ids(F.col("lat"), F.col("lng"), levels)
    return rows.select("checkin_id", "acct_id", F.posexplode(cells_col).alias("i", "cell")).select(
        "checkin_id", (F.col("i") + 10).cast("int").alias("level"), F.col("cell").alias("src"),
        F.col("acct_id").alias("dst"),
    )


def analytic_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Payments as algorithm edges: long endpoints, amount as weight (null as 1.0)."""
    return as_graph(landing_table(spark, folder, "payment_rows"), "payer_id", "payee_id", "amount")


def packed_graph_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded follow edges with all properties packed in one struct."""
    table = load.follows(spark, folder).table
    return pack_properties(table, ["src", "dst", "rank"])


def multi_label_edge_union(spark: SparkSession, folder: str) -> DataFrame:
    """Follow and payment edges as one algorithm graph, each with its own weight."""
    follow = landing_table(spark, folder, "follow_rows").select(
        parse_int_key("src_key").alias("src"), parse_int_key("dst_key").alias("dst"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"), F.lit("follow").alias("label"),
    )
    payment = landing_table(spark, folder, "payment_rows").select(
        F.col("payer_id").alias("src"), F.col("payee_id").alias("dst"),
        F.coalesce(F.col("amount"), F.lit(1.0)).alias("weight"), F.lit("payment").alias("label"),
    )
    both = follow.unionByName(payment)
    return both.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def vertex_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts stored by a load, read back as id plus the chosen properties name and city."""
    root = work_dir(spark, "account-scan")
    load.write_label(GraphStore(spark, root), load.accounts(spark, folder))
    return GraphStore(spark, root).vertices("account", ["name", "city"])


def edge_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Follow edges stored by a load, read back with the chosen property strength."""
    root = work_dir(spark, "follow-scan")
    load.write_label(GraphStore(spark, root), load.follows(spark, folder))
    return GraphStore(spark, root).edges("follow", ["strength"])


def wide_column_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Account cells of family ``p`` as one row per row key: name, city, age, nick."""
    return cells.pivot_cells(landing_table(spark, folder, "account_cells"), "p", ["name", "city", "age", "nick"])


def ranged_extract_resume(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Payments in 16 even ranges by (payment_id, other columns), each written before it counts.

    ``state`` is the folder of an earlier extract: its finished ranges are kept and only the
    keys of the others are read.  A source that has changed since is refused.  Default: a
    new folder.
    """
    store = GraphStore(spark, state or work_dir(spark, "ranged-extract"))
    rows = landing_table(spark, folder, "payment_rows")
    order = ["payment_id"] + [c for c in rows.columns if c != "payment_id"]
    columns = ["payment_id", "range", "position"]
    if not store.exists("extract", "plan"):
        ranges = cut_lineage(ranged.ranged_extract(rows, order, 16).select(*columns, F.xxhash64(*order).alias("digest")))
        store.write("extract", "plan", ranged.plan_ranges(ranges, "payment_id", 16))
        for r in range(16):
            store.write("range", str(r), ranges.where(F.col("range") == r).select(columns))
    else:
        plan = store.read("extract", "plan").collect()
        ranged.check_plan(plan, rows.count(), 16)
        for planned in plan:
            if not store.exists("range", str(planned["range"])):
                missing = ranged.planned_range(rows, "payment_id", order, planned)
                store.write("range", str(planned["range"]), missing.select(columns))
    out = store.read("range", "0")
    for r in range(1, 16):
        out = out.unionByName(store.read("range", str(r)))
    return out


def text_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tab-separated edge-list lines parsed to edges, weight from field 2."""
    return edge_list_text(landing_table(spark, folder, "edge_lines"), "\t", 2)


def custom_line_source(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-list lines parsed by a caller's rule (tab fields) and filter (2+ fields, no #)."""
    def parse(line):
        fields = F.split(line, "\t", -1)
        return F.struct(
            F.trim(F.get(fields, 0)).alias("src"),
            F.trim(F.get(fields, 1)).alias("dst"),
            F.size(fields).cast("int").alias("n_fields"),
        )

    def keep(row):
        return (row["n_fields"] >= 2) & ~row["src"].startswith("#")

    return custom_lines(landing_table(spark, folder, "edge_lines"), parse, keep)
