"""Loading one label: map, validate, split rejects, deduplicate.

``load_vertices`` / ``load_edges`` are lazy: they return the label's table and
its rejects as DataFrames, so a caller can write both, count them, or feed the
table straight into an algorithm in the same plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.model import EdgeMapping, LabelSchema, VertexMapping
from graphloom.operators import mapping as mp
from graphloom.operators.dedup import latest_per_key


#: Columns that tell the rows of a label apart.
KEYS = {"vertex": ["id"], "edge": ["src", "dst", "rank"]}


def kind_of(mapping: VertexMapping | EdgeMapping) -> str:
    return "vertex" if isinstance(mapping, VertexMapping) else "edge"


def map_label(source: DataFrame, mapping: VertexMapping | EdgeMapping, schema: LabelSchema | None,
              carried: tuple[str, ...] = ()) -> DataFrame:
    """Source rows as rows of either kind of label, refused ones with a reason."""
    return (mp.map_vertices if isinstance(mapping, VertexMapping) else mp.map_edges)(source, mapping, schema, carried)


@dataclass
class LabelLoad:
    """A loaded label: the deduplicated table and the quarantined source rows."""

    label: str
    kind: str
    table: DataFrame
    rejects: DataFrame


def _repartition(df: DataFrame, n: int) -> DataFrame:
    return df.repartition(n) if n and n > 0 else df


def load_vertices(source: DataFrame, mapping: VertexMapping, schema: LabelSchema) -> LabelLoad:
    """Typed vertex rows, one per id: the greatest by ``mapping.order_by``, then raw text."""
    mapped = mp.map_vertices(_repartition(source, mapping.partitions), mapping, schema)
    good = mp.accepted(mapped)
    table = latest_per_key(good, ["id"], [mp.ORDER]).drop(mp.ORDER)
    return LabelLoad(mapping.label, "vertex", table, mp.rejected(mapped, mapping.label, "vertex"))


def load_edges(source: DataFrame, mapping: EdgeMapping, schema: LabelSchema | None) -> LabelLoad:
    """Typed edge rows, one per ``(src, dst, rank)``, greatest by ``mapping.order_by``."""
    mapped = mp.map_edges(_repartition(source, mapping.partitions), mapping, schema)
    good = mp.accepted(mapped)
    table = latest_per_key(good, ["src", "dst", "rank"], [mp.ORDER]).drop(mp.ORDER)
    return LabelLoad(mapping.label, "edge", table, mp.rejected(mapped, mapping.label, "edge"))
