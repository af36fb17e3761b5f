"""Export jobs: sharded bulk files, statement scripts, write batches, result files.

Inputs are the loaded labels (see ``graphloom.plans.load``); every job reads
a folder of landing tables and writes under the session's checkpoint folder
when it produces files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.keys import shard_of
from graphloom.operators.batches import assign_batches
from graphloom.plans import load
from graphloom.plans.follow_graph import follow_connected_components, follow_degrees
from graphloom.session import work_dir
from graphloom.sinks import files, statements
from graphloom.sinks.delivery import FolderSink, deliver
from graphloom.sources.files import landing_table

SHARDS = 10
BATCH = 1000


def account_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Account vertices in one directory per shard (10 shards), sorted by id; read back."""
    path = work_dir(spark, "account-export")
    table = load.accounts(spark, folder).table.select("id", "name", "age", "city")
    files.bulk_export_vertices(table, path, SHARDS)
    return spark.read.parquet(path).select("id", "shard", "name", "age", "city")


def follow_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Follow edges in both directions, one directory per shard, sorted by key; read back."""
    path = work_dir(spark, "follow-export")
    table = load.follows(spark, folder).table.select("src", "dst", "rank", "strength")
    files.bulk_export_edges(table, path, SHARDS)
    return spark.read.parquet(path).select("src", "dst", "rank", "direction", "shard", "strength")


def both_direction_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded follow edge as an ``out`` row (source shard) and an ``in`` row (target shard)."""
    table = load.follows(spark, folder).table.select("src", "dst", "rank", "strength")
    return files.both_directions(table, SHARDS).select("src", "dst", "rank", "direction", "shard", "strength")


def insert_statement_script(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded accounts as ``INSERT vertex`` statements of name and age, 1000 per batch."""
    table = load.accounts(spark, folder).table.select("id", "name", "age")
    return statements.insert_vertex_script(table, "account", ["name", "age"], BATCH)


def update_statement_script(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded follow edges as ``UPDATE EDGE ... SET strength`` statements, 1000 per batch."""
    table = load.follows(spark, folder).table.select("src", "dst", "rank", "strength")
    return statements.update_edge_script(table, "follow", ["strength"], BATCH)


def delete_statement_script(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted keys of the change sets as ``DELETE VERTEX`` / ``DELETE EDGE`` batches."""
    changes = landing_table(spark, folder, "graph_changes").where(F.col("op") == "delete")
    ids = changes.where((F.col("target") == "account") & F.col("vid").isNotNull()).select(F.col("vid").alias("id"))
    keys = changes.where(
        (F.col("target") == "follow") & F.col("src").isNotNull() & F.col("dst").isNotNull()
    ).select("src", "dst", "rank")
    vertex = statements.delete_vertex_script(ids, BATCH).select(F.lit("vertex").alias("kind"), "batch", "statement")
    edge = statements.delete_edge_script(keys, "follow", BATCH).select(F.lit("edge").alias("kind"), "batch", "statement")
    return vertex.unionByName(edge)


def statement_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded follow edges numbered in key order within their source's shard, 1000 per batch."""
    table = load.follows(spark, folder).table.select("src", "dst", "rank").withColumn(
        "shard", shard_of("src", SHARDS)
    )
    return assign_batches(table, ["src", "dst", "rank"], BATCH, group=["shard"]).select(
        "src", "dst", "rank", "shard", "batch"
    )


def statement_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Account insert statements delivered to a folder sink under a rate limit, with statuses."""
    root = work_dir(spark, "delivery")
    script = insert_statement_script(spark, folder)
    return deliver(script, FolderSink(f"{root}/sink"), f"{root}/status", keys=["batch"], rate=1024.0)


def csv_result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Degree statistics written as CSV with a header, read back with the header."""
    path = work_dir(spark, "degrees-csv")
    result = follow_degrees(spark, folder)
    files.write_csv(result, path)
    back = spark.read.option("header", True).schema(
        "id bigint, degree bigint, in_degree bigint, out_degree bigint"
    ).csv(path)
    return back


def text_result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Weak components written as ``id,component`` text lines, read back."""
    path = work_dir(spark, "components-text")
    files.write_text(follow_connected_components(spark, folder), path, ",")
    return spark.read.text(path).withColumnRenamed("value", "line")
