"""Data model: declared label schemas and source-to-label mappings.

A *label* is a vertex label (rows keyed by ``id``) or an edge label (rows keyed
by ``(src, dst, rank)``).  Its properties and their declared types come from a
schema table with one row per property::

    label string, kind string ('vertex'|'edge'), prop string,
    prop_type string, max_len int, position int

A mapping says which source field feeds the key and which feeds each
property, and how text keys become ids (``policy``: None for integer keys,
``"hash"`` for the MurmurHash64A policy).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from graphloom.functions.coerce import STORED_TYPES


@dataclass(frozen=True)
class Property:
    name: str
    prop_type: str
    max_len: int | None = None
    position: int = 0

    @property
    def spark_type(self):
        return STORED_TYPES[self.prop_type]


@dataclass(frozen=True)
class LabelSchema:
    label: str
    kind: str
    properties: tuple[Property, ...]

    def names(self) -> list[str]:
        return [p.name for p in self.properties]

    def get(self, name: str) -> Property:
        for p in self.properties:
            if p.name == name:
                return p
        raise KeyError(f"label {self.label!r} has no property {name!r}")

    def struct(self) -> StructType:
        return StructType([StructField(p.name, p.spark_type, True) for p in self.properties])


def read_label_schema(schema_table: DataFrame, label: str) -> LabelSchema:
    """The declared schema of ``label`` from a schema table.

    The schema table is metadata of a fixed, small size (one row per declared
    property), so only the rows of one label are brought to the driver.
    """
    rows = schema_table.where(F.col("label") == label).select(
        "kind", "prop", "prop_type", "max_len", "position"
    ).collect()
    rows = sorted(set(map(tuple, rows)), key=lambda r: (r[4], r[1]))
    rows = [dict(zip(("kind", "prop", "prop_type", "max_len", "position"), r)) for r in rows]
    if not rows:
        raise ValueError(f"label {label!r} is not declared")
    kinds = {r["kind"] for r in rows}
    if len(kinds) != 1:
        raise ValueError(f"label {label!r} is declared as both {sorted(kinds)}")
    props = tuple(
        Property(r["prop"], r["prop_type"], r["max_len"], r["position"]) for r in rows
    )
    for p in props:
        if p.prop_type not in STORED_TYPES:
            raise ValueError(f"property {label}.{p.name} has unknown type {p.prop_type!r}")
    return LabelSchema(label, kinds.pop(), props)


@dataclass(frozen=True)
class VertexMapping:
    """How source rows become vertices of one label.

    ``fields`` pairs each source field with the property it feeds; when the
    property name is None the source name is kept.  ``order_by`` names source
    columns that pick the surviving row among rows of the same id (greatest
    wins); remaining ties go to the greatest converted values, or, with
    ``raw_tie_break``, first to the greatest raw row compared column by column
    as text.  ``policy`` None takes keys as integers, ``"hash"`` as hashes of their
    text, ``"text"`` as they are written.
    """

    label: str
    id_field: str
    fields: tuple[tuple[str, str | None], ...]
    policy: str | None = None
    id_as_prop: bool = False
    order_by: tuple[str, ...] = ()
    raw_tie_break: bool = False
    batch: int = 1000
    partitions: int = 0

    def props(self) -> list[tuple[str, str]]:
        return [(src, prop or src) for src, prop in self.fields]


@dataclass(frozen=True)
class EdgeMapping:
    """How source rows become edges of one label.

    ``rank_field`` None gives every edge rank 0.  Each endpoint has its own key
    policy.  ``require_rank`` rejects rows whose rank field is null instead of
    reading the null as 0.
    """

    label: str
    src_field: str
    dst_field: str
    fields: tuple[tuple[str, str | None], ...]
    rank_field: str | None = None
    src_policy: str | None = None
    dst_policy: str | None = None
    src_as_prop: bool = False
    dst_as_prop: bool = False
    rank_as_prop: bool = False
    require_rank: bool = True
    order_by: tuple[str, ...] = ()
    raw_tie_break: bool = False
    batch: int = 1000
    partitions: int = 0

    def props(self) -> list[tuple[str, str]]:
        return [(src, prop or src) for src, prop in self.fields]
