"""Statement scripts: vertices and edges rendered as batched graph-store statements.

A store that replays these scripts receives one statement per batch of at
most ``batch`` rows, batches numbered from 0 in key order.  Rows are numbered
with ``number_rows`` (range partitioning, no single-task window), and each
batch's statement is assembled by one bounded ``collect_list``.

Statement shapes (backquoted names, spacing as shown)::

    INSERT vertex `label`(`p1`,`p2`) VALUES ID: (V1, V2), ID: (V1, V2)
    INSERT edge `label`(`p1`) VALUES SRC->DST@RANK: (V1)
    UPDATE VERTEX ON `label` ID SET `p1`=V1,`p2`=V2
    UPDATE EDGE ON `label` SRC->DST@RANK SET `p1`=V1
    DELETE VERTEX ID,ID
    DELETE EDGE `label` SRC->DST@RANK,SRC->DST@RANK
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.text import literal, quoted
from graphloom.operators.batches import assign_batches, join_in_order


def _key_text(col: Column, policy: str | None) -> Column:
    """A vertex key in a statement: decimal id, quoted text, or a policy call."""
    if policy == "hash":
        return F.concat(F.lit('hash("'), col.cast("string"), F.lit('")'))
    if policy == "uuid":
        return F.concat(F.lit('uuid("'), col.cast("string"), F.lit('")'))
    if policy == "text":
        return quoted(col.cast("string"))
    return col.cast("string")


def _edge_key(policy: str | None) -> Column:
    return F.concat(
        _key_text(F.col("src"), policy), F.lit("->"), _key_text(F.col("dst"), policy),
        F.lit("@"), F.col("rank").cast("string"),
    )


def _props(df: DataFrame, props: Sequence[str], types: dict[str, str] | None) -> list[Column]:
    types = types or {}
    return [literal(F.col(p), df.schema[p].dataType, types.get(p)) for p in props]


def _batched(df: DataFrame, order: Sequence[str], batch: int, entry: Column, head: Column | str,
             sep: str) -> DataFrame:
    rows = assign_batches(df.withColumn("_entry", entry), order, batch)
    head_col = F.lit(head) if isinstance(head, str) else head
    sort_key = F.struct(*[F.col(c) for c in order])
    return rows.groupBy("batch").agg(
        F.concat(head_col, join_in_order(F.col("_entry"), sort_key, sep)).alias("statement")
    )


def insert_vertex_script(df: DataFrame, label: str, props: Sequence[str], batch: int = 1000,
                         policy: str | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """``batch, statement``: batched ``INSERT vertex`` statements in id order."""
    names = ",".join(f"`{p}`" for p in props)
    values = F.concat(F.lit("("), F.concat_ws(", ", *_props(df, props, types)), F.lit(")"))
    entry = F.concat(_key_text(F.col("id"), policy), F.lit(": "), values)
    return _batched(df, ["id"], batch, entry, f"INSERT vertex `{label}`({names}) VALUES ", ", ")


def insert_edge_script(df: DataFrame, label: str, props: Sequence[str], batch: int = 1000,
                       policy: str | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """``batch, statement``: batched ``INSERT edge`` statements in key order."""
    names = ",".join(f"`{p}`" for p in props)
    values = F.concat(F.lit("("), F.concat_ws(", ", *_props(df, props, types)), F.lit(")"))
    entry = F.concat(_edge_key(policy), F.lit(": "), values)
    return _batched(df, ["src", "dst", "rank"], batch, entry, f"INSERT edge `{label}`({names}) VALUES ", ", ")


def _set_clause(df: DataFrame, props: Sequence[str], types: dict[str, str] | None) -> Column:
    parts = [F.concat(F.lit(f"`{p}`="), v) for p, v in zip(props, _props(df, props, types))]
    return F.concat_ws(",", *parts)


def update_vertex_script(df: DataFrame, label: str, props: Sequence[str], batch: int = 1000,
                         policy: str | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """``batch, statement``: ``UPDATE VERTEX`` statements joined by ``;`` per batch."""
    entry = F.concat(
        F.lit(f"UPDATE VERTEX ON `{label}` "), _key_text(F.col("id"), policy),
        F.lit(" SET "), _set_clause(df, props, types),
    )
    return _batched(df, ["id"], batch, entry, "", ";")


def update_edge_script(df: DataFrame, label: str, props: Sequence[str], batch: int = 1000,
                       policy: str | None = None, types: dict[str, str] | None = None) -> DataFrame:
    """``batch, statement``: ``UPDATE EDGE`` statements joined by ``;`` per batch."""
    entry = F.concat(
        F.lit(f"UPDATE EDGE ON `{label}` "), _edge_key(policy), F.lit(" SET "), _set_clause(df, props, types)
    )
    return _batched(df, ["src", "dst", "rank"], batch, entry, "", ";")


def delete_vertex_script(ids: DataFrame, batch: int = 1000, policy: str | None = None) -> DataFrame:
    """``batch, statement``: ``DELETE VERTEX`` of distinct ids, ascending, per batch."""
    keys = ids.select("id").distinct()
    return _batched(keys, ["id"], batch, _key_text(F.col("id"), policy), "DELETE VERTEX ", ",")


def delete_edge_script(keys: DataFrame, label: str, batch: int = 1000, policy: str | None = None) -> DataFrame:
    """``batch, statement``: ``DELETE EDGE`` of distinct keys (null rank as 0) per batch."""
    k = keys.select("src", "dst", F.coalesce(F.col("rank"), F.lit(0)).cast("long").alias("rank")).distinct()
    return _batched(k, ["src", "dst", "rank"], batch, _edge_key(policy), f"DELETE EDGE `{label}` ", ",")
