"""Wide-column cell exports: one row per stored cell version, pivoted to rows.

A wide-column store exports ``rowkey, family, qualifier, value, version``.
``pivot_cells`` turns the cells of one family into one row per row key with a
string column per chosen qualifier, taking for each the value of the newest
version (ties to the greatest value, nulls lowest).  It is one aggregation by
row key with one conditional ``max`` per field, partial on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_cells(cells: DataFrame, family: str, fields: Sequence[str]) -> DataFrame:
    """``rowkey, <field>...`` for every row key with a cell in ``family``."""
    fam = cells.where(F.col("family") == family)
    aggs = [
        F.max(
            F.when(F.col("qualifier") == f, F.struct(F.col("version"), F.col("value").alias("value")))
        )["value"].alias(f)
        for f in fields
    ]
    return fam.groupBy("rowkey").agg(*aggs)
