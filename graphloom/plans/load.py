"""Load jobs for the account, follow and payment labels.

Each job reads a folder of landing tables (``<folder>/<table>.parquet``):

* ``account_rows`` -> vertex label ``account`` (text keys, mostly text values),
* ``follow_rows`` -> edge label ``follow`` (text keys, ranked parallel edges),
* ``payment_rows`` -> edge label ``payment`` (numeric ids, payment id as rank),

with declared property types from ``label_schema``.  Rows failing a key or
type check go to quarantine with a reason instead of failing the job; the
survivors are deduplicated to one row per key by a deterministic order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.model import EdgeMapping, LabelSchema, Property, VertexMapping, read_label_schema
from graphloom.operators.load import KEYS, LabelLoad, kind_of, load_edges, load_vertices, map_label
from graphloom.operators.mapping import REASON, accepted, rejected
from graphloom.session import work_dir
from graphloom.sources.files import landing_table
from graphloom.store import GraphStore

ACCOUNT = VertexMapping(
    label="account",
    id_field="acct_key",
    fields=(
        ("name", None), ("nick", None), ("age", None), ("born", None),
        ("last_login", None), ("signup_ts", "signup"), ("active", None),
        ("balance", None), ("score", None), ("city", None), ("wake_at", None),
        ("tier", None),
    ),
    order_by=("updated_at",),
    raw_tie_break=True,
)

FOLLOW = EdgeMapping(
    label="follow",
    src_field="src_key",
    dst_field="dst_key",
    rank_field="rank",
    fields=(("weight", "strength"), ("note", None), ("created_at", "since")),
    order_by=("ingested_at", "created_at", "weight", "note"),
)

# The follow label's declared properties (strength, note, since).
FOLLOW_SCHEMA = LabelSchema(
    "follow", "edge",
    (Property("strength", "double", None, 0), Property("note", "string", None, 1),
     Property("since", "datetime", None, 2)),
)

PAYMENT = EdgeMapping(
    label="payment",
    src_field="payer_id",
    dst_field="payee_id",
    rank_field="payment_id",
    fields=(("amount", None), ("currency", None), ("paid_at", None), ("memo", None), ("channel", None)),
)


def account_schema(spark: SparkSession, folder: str) -> LabelSchema:
    return read_label_schema(landing_table(spark, folder, "label_schema"), "account")


def payment_schema(spark: SparkSession, folder: str) -> LabelSchema:
    return read_label_schema(landing_table(spark, folder, "label_schema"), "payment")


def accounts(spark: SparkSession, folder: str) -> LabelLoad:
    """The account label from ``account_rows`` (lazy)."""
    return load_vertices(landing_table(spark, folder, "account_rows"), ACCOUNT, account_schema(spark, folder))


def follows(spark: SparkSession, folder: str) -> LabelLoad:
    """The follow label from ``follow_rows`` (lazy)."""
    return load_edges(landing_table(spark, folder, "follow_rows"), FOLLOW, FOLLOW_SCHEMA)


def payments(spark: SparkSession, folder: str) -> LabelLoad:
    """The payment label from ``payment_rows`` (lazy)."""
    return load_edges(landing_table(spark, folder, "payment_rows"), PAYMENT, payment_schema(spark, folder))


@dataclass
class WrittenLabel:
    label: str
    table: DataFrame
    rejects: DataFrame


def write_label(store: GraphStore, load: LabelLoad) -> WrittenLabel:
    """Write a label's table and its quarantine."""
    table = store.write(load.kind, load.label, load.table)
    return WrittenLabel(load.label, table, store.write("quarantine", load.label, load.rejects))


def account_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account vertex label; returns the written table."""
    store = GraphStore(spark, work_dir(spark, "account-load"))
    return write_label(store, accounts(spark, folder)).table


def follow_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the follow edge label; returns the written table."""
    store = GraphStore(spark, work_dir(spark, "follow-load"))
    return write_label(store, follows(spark, folder)).table


def payment_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment edge label; returns the written table."""
    store = GraphStore(spark, work_dir(spark, "payment-load"))
    return write_label(store, payments(spark, folder)).table


def key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every account source row with its key verdict: valid, id, reason."""
    from graphloom.functions.keys import int_key_reason, parse_int_key

    rows = landing_table(spark, folder, "account_rows").select("acct_key")
    reason = int_key_reason("acct_key")
    return rows.select(
        "acct_key",
        reason.isNull().alias("valid"),
        parse_int_key("acct_key").alias("id"),
        reason.alias("reason"),
    )


@dataclass
class LabelSpec:
    """One label of a load: its source frame, mapping and declared schema."""

    source: DataFrame
    mapping: VertexMapping | EdgeMapping
    schema: LabelSchema | None


def replay(failures: DataFrame, item: LabelSpec, repair: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Refused rows of one label, mapped again as if they came now.

    ``failures`` has a ``payload``, the refused source row as JSON; all its columns are
    carried along.  ``repair`` may change the source columns first.  Rows refused again
    have a ``_reason``.
    """
    schema = item.source.schema
    fields = F.from_json("payload", schema, {"mode": "PERMISSIVE"})
    carried = [F.col(c).alias(f"_saved_{c}") for c in failures.columns]
    rows = failures.select(fields.alias("_row"), *carried).select("_row.*", *[f"_saved_{c}" for c in failures.columns])
    return map_label(repair(rows) if repair else rows, item.mapping, item.schema,
                     tuple(f"_saved_{c}" for c in failures.columns))


def merge_accepted(store: GraphStore, mapped: DataFrame, mapping: VertexMapping | EdgeMapping) -> DataFrame:
    """Merge the accepted rows into the stored label; a newer stored row stays."""
    kind = kind_of(mapping)
    good = accepted(mapped).drop(*[c for c in mapped.columns if c.startswith("_saved_")])
    return store.merge(kind, mapping.label, good, KEYS[kind])


def replay_into(store: GraphStore, spark: SparkSession, folder: str, failures: DataFrame) -> DataFrame:
    """Replay saved failures into the store's label tables; save what fails again.

    Returns ``label, payload, key, status, reason, attempt`` per distinct (label, payload).
    Rows of a label without a mapping fail with that reason, so none is lost.
    """
    if "attempt" not in failures.columns:  # the rejects of a load, not yet retried
        failures = failures.withColumn("attempt", F.lit(0))
    distinct = failures.groupBy("label", "payload").agg(F.max("attempt").alias("attempt")).persist()
    known = {item.mapping.label: item for item in label_specs(spark, folder)}
    parts = [distinct.where(~F.coalesce(F.col("label").isin(*known), F.lit(False))).select(
        "label", "payload", F.lit(None).cast("string").alias("key"), F.lit("no mapping for this label").alias("reason"), "attempt")]
    for label, item in known.items():
        mapped = replay(distinct.where(F.col("label") == label), item)
        merge_accepted(store, mapped, item.mapping)
        key = F.col("id").cast("string") if kind_of(item.mapping) == "vertex" else F.concat(
            F.col("src").cast("string"), F.lit("->"), F.col("dst").cast("string"), F.lit("@"), F.col("rank").cast("string"))
        parts.append(mapped.select(
            F.col("_saved_label").alias("label"), F.col("_saved_payload").alias("payload"), key.alias("key"),
            F.col(REASON).alias("reason"), F.col("_saved_attempt").alias("attempt")))
    status = store.write("replay", "status", _union(parts).select(
        "label", "payload", "key", F.when(F.col("reason").isNull(), "loaded").otherwise("failed").alias("status"),
        "reason", (F.col("attempt") + 1).cast("int").alias("attempt")))
    distinct.unpersist()
    store.write("quarantine", "replay", status.where(F.col("status") == "failed"))
    return status


def trimmed_keys(rows: DataFrame) -> DataFrame:
    """Source rows without blanks around their keys and currency."""
    texts = [c for c in ("acct_key", "src_key", "dst_key", "currency") if c in rows.columns]
    return rows.withColumns({c: F.trim(c) for c in texts})


def repair_and_replay(store: GraphStore, item: LabelSpec, repair: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Repair the quarantined rows of a label and load them again.

    Accepted rows compete with the stored ones by the label's own order, and rows
    refused again become the label's quarantine.  Returns ``label, rejected, loaded,
    failed, stored``, where each copy of a refused row counts.
    """
    label = item.mapping.label
    rejects = store.read("quarantine", label)
    again = store.write("replay", label, replay(rejects, item, repair))
    table = merge_accepted(store, again, item.mapping)
    store.write("quarantine", label, rejected(again, label, kind_of(item.mapping)))
    bad = F.col(REASON).isNotNull().cast("long")
    counted = again.select(F.lit(1).alias("rejected"), (1 - bad).alias("loaded"), bad.alias("failed"), F.lit(0).alias("stored"))
    counted = counted.unionByName(table.select(*[F.lit(int(c == "stored")).alias(c) for c in counted.columns]))
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counted.columns]).select(
        F.lit(label).alias("label"), *counted.columns)


def load_repair_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all labels, repair the rows each load refused, replay them and save what still fails.

    With ``root`` the labels of an earlier run are kept, and only what its last replay
    refused is tried again.
    """
    store = GraphStore(spark, root or work_dir(spark, "repair-replay"))
    counts = []
    for item in label_specs(spark, folder):
        kind, label = kind_of(item.mapping), item.mapping.label
        if not store.exists("quarantine", label):
            mapped = map_label(item.source, item.mapping, item.schema)
            merge_accepted(store, mapped, item.mapping)
            store.write("quarantine", label, rejected(mapped, label, kind))
        counts.append(repair_and_replay(store, item, trimmed_keys))
    return _union(counts)


def failure_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the saved load failures once; returns one status row per distinct payload."""
    store = GraphStore(spark, work_dir(spark, "failure-replay"))
    return replay_into(store, spark, folder, landing_table(spark, folder, "load_failures"))


@dataclass
class LoadSpec:
    """A whole load: vertex labels, edge labels, saved failures to replay once,
    and an optional cap on rejected rows per label."""

    vertices: list[LabelSpec]
    edges: list[LabelSpec]
    failures: DataFrame | None = None
    max_errors: int | None = None


def load_graph(spark: SparkSession, spec: LoadSpec, store: GraphStore | None, folder: str | None = None,
               dry_run: bool = False) -> DataFrame:
    """Load every vertex label, then every edge label, then replay saved failures once.

    Returns the report ``label, status, rows`` of what was written (loaded,
    rejected, replayed, failed_again; zero counts omitted).  A dry run opens
    every source and reports its row count as ``source_rows`` instead, writing
    nothing.  With ``max_errors`` a label rejecting more rows fails the load.
    """
    parts = []
    if dry_run:
        for item in spec.vertices + spec.edges:
            parts.append(item.source.groupBy().count().select(
                F.lit(item.mapping.label).alias("label"), F.lit("source_rows").alias("status"),
                F.col("count").alias("rows")))
        return _union(parts)
    for item in spec.vertices + spec.edges:
        kind, label = kind_of(item.mapping), item.mapping.label
        mapped = map_label(item.source, item.mapping, item.schema)
        table = store.replace(kind, label, accepted(mapped), KEYS[kind])
        rejects = store.write("quarantine", label, rejected(mapped, label, kind))
        if spec.max_errors is not None:
            n_rejected = rejects.count()
            if n_rejected > spec.max_errors:
                raise RuntimeError(
                    f"label {label}: {n_rejected} rejected rows exceed max_errors={spec.max_errors}")
        for frame, status in ((table, "loaded"), (rejects, "rejected")):
            parts.append(frame.groupBy().count().select(
                F.lit(label).alias("label"), F.lit(status).alias("status"), F.col("count").alias("rows")))
    if spec.failures is not None:
        status = replay_into(store, spark, folder, spec.failures)
        parts.append(status.groupBy(
            "label", F.when(F.col("status") == "loaded", F.lit("replayed")).otherwise(F.lit("failed_again")).alias("status")
        ).agg(F.count("*").alias("rows")))
    report = _union(parts)
    return report.where(F.col("rows") > 0).select("label", "status", F.col("rows").cast("long").alias("rows"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_specs(spark: SparkSession, folder: str) -> list[LabelSpec]:
    """The account, follow and payment labels of a folder of landing tables, vertices first."""
    return [
        LabelSpec(landing_table(spark, folder, "account_rows"), ACCOUNT, account_schema(spark, folder)),
        LabelSpec(landing_table(spark, folder, "follow_rows"), FOLLOW, FOLLOW_SCHEMA),
        LabelSpec(landing_table(spark, folder, "payment_rows"), PAYMENT, payment_schema(spark, folder)),
    ]


def graph_spec(spark: SparkSession, folder: str) -> LoadSpec:
    """All labels of a folder of landing tables, and its saved failures."""
    accounts, *edges = label_specs(spark, folder)
    return LoadSpec([accounts], edges, landing_table(spark, folder, "load_failures"))


def graph_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load: accounts, then follows and payments, then one replay of saved
    failures; rows per (label, status) with a nonzero count."""
    store = GraphStore(spark, work_dir(spark, "graph-load"))
    return load_graph(spark, graph_spec(spark, folder), store, folder)


def dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Open every configured source of the load and count its rows; write nothing."""
    report = load_graph(spark, graph_spec(spark, folder), None, folder, dry_run=True)
    return report.select("label", F.col("rows").alias("source_rows"))


def text_id_graph_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load accounts and follows into a graph whose ids are the keys as written; returns
    the written follow edges.  Only null keys are refused."""
    store = GraphStore(spark, work_dir(spark, "text-id-load"))
    write_label(store, load_vertices(landing_table(spark, folder, "account_rows"), replace(ACCOUNT, policy="text"),
                                     account_schema(spark, folder)))
    follow = replace(FOLLOW, src_policy="text", dst_policy="text")
    return write_label(store, load_edges(landing_table(spark, folder, "follow_rows"), follow, FOLLOW_SCHEMA)).table
