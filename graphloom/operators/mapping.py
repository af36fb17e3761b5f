"""Mapping source rows onto vertex and edge labels, with validation.

``map_vertices`` and ``map_edges`` turn a source DataFrame into the label's
columns in one projection: the key (parsed or hashed), every declared property
converted to its stored type, a reject ``_reason`` (null for an accepted row),
the source row as JSON ``_payload`` for quarantine and replay, and an
``_order`` struct that picks the surviving row among rows of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions import coerce, keys
from graphloom.functions.coerce import quote
from graphloom.model import EdgeMapping, LabelSchema, VertexMapping
from graphloom.store import ORDER

REASON = "_reason"
PAYLOAD = "_payload"


def _key(df: DataFrame, field: str, policy: str | None) -> tuple[Column, Column]:
    """(id expression, reject reason expression) of one key field."""
    raw = F.col(field)
    if policy is None:
        src_type = df.schema[field].dataType.simpleString()
        if src_type in ("bigint", "int", "smallint", "tinyint"):
            return raw.cast("long"), F.when(raw.isNull(), F.lit(keys.NULL_KEY))
        text = raw.cast("string")
        return keys.parse_int_key(text), keys.int_key_reason(text)
    if policy == "hash":
        text = raw.cast("string")
        return keys.hash_key(text), F.when(text.isNull(), F.lit(keys.NULL_KEY))
    if policy == "text":
        return raw.cast("string"), F.when(raw.isNull(), F.lit(keys.NULL_KEY))
    raise ValueError(f"key policy {policy!r} needs a key dictionary; see graphloom.plans.conversions.extend_dictionary")


def _props(df: DataFrame, pairs: list[tuple[str, str]], schema: LabelSchema):
    """Converted property columns ``_c<i>`` and the reject reason of each.

    The conversions are computed in their own projection, so each converted
    expression appears once in the plan and the reasons only refer to it.
    """
    values, fails = [], []
    for i, (src_field, prop) in enumerate(pairs):
        p = schema.get(prop)
        converted = coerce.convert(coerce.quote(src_field), p.prop_type, p.max_len, df.schema[src_field].dataType)
        values.append(converted.alias(f"_c{i}"))
        fails.append(
            F.when(F.col(src_field).isNotNull() & F.col(f"_c{i}").isNull(),
                   F.lit(f"bad {p.prop_type} value in {prop}"))
        )
    return values, fails


def _raw_order(columns: list[str], order_by: tuple[str, ...], raw: bool) -> Column:
    """Order of rows of one key: ``order_by`` columns, then (if ``raw``) the raw row as text."""
    parts = [f"{quote(c)} AS o{i}" for i, c in enumerate(order_by)]
    if raw:
        parts += [f"CAST({quote(c)} AS STRING) AS r{i}" for i, c in enumerate(columns)]
    if not parts:
        parts = ["0 AS o"]
    return F.expr(f"struct({', '.join(parts)})")


def _payload(columns: list[str]) -> Column:
    """The source row as JSON text, with times to the microsecond."""
    return F.to_json(F.struct(*map(quote, columns)), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def map_vertices(df: DataFrame, mapping: VertexMapping, schema: LabelSchema, carried: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``id, <props in mapping order>, _reason, _payload, _order``, then the ``carried``
    columns, which are no part of the source row."""
    columns = [c for c in df.columns if c not in carried]
    vid, key_reason = _key(df, mapping.id_field, mapping.policy)
    pairs = mapping.props()
    converted, fails = _props(df, pairs, schema)
    staged = df.select("*", vid.alias("_id"), key_reason.alias("_key_reason"), *converted)
    values = [F.col(f"_c{i}").alias(prop) for i, (_, prop) in enumerate(pairs)]
    if mapping.id_as_prop:
        values.append(F.col(mapping.id_field).alias(mapping.id_field))
    key_fail = F.when(F.col("_key_reason").isNotNull(), F.concat(F.lit("id: "), F.col("_key_reason")))
    return staged.select(
        F.col("_id").alias("id"),
        *values,
        F.coalesce(key_fail, *fails).alias(REASON),
        _payload(columns).alias(PAYLOAD),
        _raw_order(columns, mapping.order_by, mapping.raw_tie_break).alias(ORDER),
        *carried,
    )


def map_edges(df: DataFrame, mapping: EdgeMapping, schema: LabelSchema | None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``src, dst, rank, <props>, _reason, _payload, _order``, then the ``carried`` ones."""
    columns = [c for c in df.columns if c not in carried]
    src, src_reason = _key(df, mapping.src_field, mapping.src_policy)
    dst, dst_reason = _key(df, mapping.dst_field, mapping.dst_policy)
    if mapping.rank_field is None:
        rank, rank_reason = F.lit(0).cast("long"), F.lit(None).cast("string")
    else:
        raw_rank = F.col(mapping.rank_field)
        rank = raw_rank.try_cast("long")
        if mapping.require_rank:
            rank_reason = F.when(raw_rank.isNull(), F.lit("rank: null")).when(
                rank.isNull(), F.lit("rank: not numeric")
            )
        else:
            rank = F.coalesce(rank, F.lit(0).cast("long"))
            rank_reason = F.when(
                raw_rank.isNotNull() & raw_rank.try_cast("long").isNull(), F.lit("rank: not numeric")
            )
    pairs = mapping.props()
    if schema is None:
        converted = [F.col(s).alias(f"_c{i}") for i, (s, _) in enumerate(pairs)]
        fails = []
    else:
        converted, fails = _props(df, pairs, schema)
    staged = df.select(
        "*", src.alias("_src"), dst.alias("_dst"), rank.alias("_rank"),
        src_reason.alias("_src_reason"), dst_reason.alias("_dst_reason"), rank_reason.alias("_rank_reason"),
        *converted,
    )
    values = [F.col(f"_c{i}").alias(prop) for i, (_, prop) in enumerate(pairs)]
    if mapping.src_as_prop:
        values.append(F.col(mapping.src_field).alias(mapping.src_field))
    if mapping.dst_as_prop:
        values.append(F.col(mapping.dst_field).alias(mapping.dst_field))
    if mapping.rank_as_prop and mapping.rank_field:
        values.append(F.col(mapping.rank_field).alias(mapping.rank_field))
    reason = F.coalesce(
        F.when(F.col("_src_reason").isNotNull(), F.concat(F.lit("src: "), F.col("_src_reason"))),
        F.when(F.col("_dst_reason").isNotNull(), F.concat(F.lit("dst: "), F.col("_dst_reason"))),
        F.col("_rank_reason"),
        *fails,
    )
    return staged.select(
        F.col("_src").alias("src"),
        F.col("_dst").alias("dst"),
        F.col("_rank").alias("rank"),
        *values,
        reason.alias(REASON),
        _payload(columns).alias(PAYLOAD),
        _raw_order(columns, mapping.order_by, mapping.raw_tie_break).alias(ORDER),
        *carried,
    )


def accepted(mapped: DataFrame) -> DataFrame:
    """Rows that passed every check, without the bookkeeping columns."""
    return mapped.where(F.col(REASON).isNull()).drop(REASON, PAYLOAD)


def rejected(mapped: DataFrame, label: str, kind: str) -> DataFrame:
    """Quarantine rows ``label, kind, payload, reason`` of rejected source rows."""
    return mapped.where(F.col(REASON).isNotNull()).select(
        F.lit(label).alias("label"),
        F.lit(kind).alias("kind"),
        F.col(PAYLOAD).alias("payload"),
        F.col(REASON).alias("reason"),
    )
