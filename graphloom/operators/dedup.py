"""Deterministic deduplication: one row per key, the greatest by an order.

``latest_per_key`` is one hash-partitioned aggregation: ``max`` over a struct
of the order columns followed by the row's values, so ties on the order are
broken by the values themselves and the result never depends on partitioning.
The aggregation is partial (map-side), so a key repeated across many tasks is
collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order`` (nulls lowest).

    Remaining ties are broken by the other columns, compared in column order.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if all(isinstance(o, str) for o in order):
        order_sql = [f"{_q(o)} AS _o{i}" for i, o in enumerate(order)]
        value_sql = ", ".join(f"{_q(c)}" for c in values)
        packed = F.expr(f"struct({', '.join(order_sql + [f'struct({value_sql}) AS _v'])})")
    else:
        order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
        packed = F.struct(
            *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
            F.struct(*[F.col(c) for c in values]).alias("_v"),
        )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.selectExpr(*[_q(k) for k in keys], *[f"_best._v.{_q(c)} AS {_q(c)}" for c in values])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dedup_vertices(df: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
    """One row per ``id``."""
    return latest_per_key(df, ["id"], order)


def dedup_edges(df: DataFrame, order: Sequence[Column | str] = (), with_rank: bool = True) -> DataFrame:
    """One row per ``(src, dst, rank)``, or per ``(src, dst)`` without rank."""
    return latest_per_key(df, ["src", "dst", "rank"] if with_rank else ["src", "dst"], order)
