"""Text rendering: statement literals, stringified values, read-side types,
and the CSV empty-string marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Characters escaped with a backslash in statement string literals, in the
# order they are replaced (backslash first): backslash, tab, newline, double
# quote, single quote, carriage return, backspace.
ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ('"', '\\"'), ("'", "\\'"), ("\r", "\\r"), ("\b", "\\b")]

# Marker a CSV source writes for an empty string, to keep it apart from null.
EMPTY_MARKER = "__EMPTY__"


def escape(col: Column) -> Column:
    """Escape a string for a double-quoted statement literal."""
    out = col
    for raw, escaped in ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def quoted(col: Column) -> Column:
    """``"escaped text"``, or ``null`` for a null value."""
    return F.when(col.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escape(col), F.lit('"')))


def timestamp_text(ts: Column, sep: str = " ") -> Column:
    """``yyyy-MM-dd<sep>HH:mm:ss`` plus ``.SSSSSS`` when microseconds are nonzero."""
    base = F.date_format(ts, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def literal(col: Column, data_type, prop_type: str | None = None) -> Column:
    """Statement literal of a typed value: quoted text, decimal numbers, typed temporals."""
    if prop_type == "date" or isinstance(data_type, DateType):
        value = F.concat(F.lit('date("'), F.date_format(col, "yyyy-MM-dd"), F.lit('")'))
    elif prop_type == "datetime" or isinstance(data_type, (TimestampNTZType, TimestampType)):
        value = F.concat(F.lit('datetime("'), timestamp_text(col, "T"), F.lit('")'))
    elif prop_type == "time":
        value = F.concat(F.lit('time("'), col, F.lit('")'))
    elif prop_type == "timestamp" and isinstance(data_type, StringType):
        value = F.when(col.rlike(r"^-?[0-9]+\z"), col).otherwise(
            F.concat(F.lit('timestamp("'), col, F.lit('")'))
        )
    elif isinstance(data_type, StringType):
        return quoted(col)
    else:
        value = col.cast("string")
    return F.when(col.isNull(), F.lit("null")).otherwise(value)


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text: numbers in decimal, timestamps ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``,
    bytes as UTF-8, lists, maps and structs as JSON; nulls stay null."""
    cols = []
    for field in df.schema.fields:
        c, t = F.col(field.name), field.dataType
        if isinstance(t, (ArrayType, MapType, StructType)):
            v = F.to_json(c)
        elif isinstance(t, (TimestampNTZType, TimestampType)):
            v = timestamp_text(c)
        elif isinstance(t, BinaryType):
            v = F.decode(c, "UTF-8")
        else:
            v = c.cast("string")
        cols.append(v.alias(field.name))
    return df.select(*cols)


def widen(df: DataFrame) -> DataFrame:
    """Read-side types: small integers to long, float to double, dates to
    ``yyyy-MM-dd`` text and timestamps to ``yyyy-MM-ddTHH:mm:ss[.SSSSSS]`` text."""
    cols = []
    for field in df.schema.fields:
        c, t = F.col(field.name), field.dataType
        if isinstance(t, (ByteType, ShortType, IntegerType, LongType)):
            v = c.cast("long")
        elif isinstance(t, FloatType):
            v = c.cast("double")
        elif isinstance(t, DateType):
            v = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, (TimestampNTZType, TimestampType)):
            v = timestamp_text(c, "T")
        else:
            v = c
        cols.append(v.alias(field.name))
    return df.select(*cols)


def mark_empty(col: Column, marker: str = EMPTY_MARKER) -> Column:
    """The value to write to CSV: ``""`` becomes the marker, others unchanged."""
    return F.when(col == "", F.lit(marker)).otherwise(col)


def restore_empty(df: DataFrame, columns: list[str], marker: str = EMPTY_MARKER) -> DataFrame:
    """Turn the marker back into ``""`` in ``columns``; null stays null."""
    return df.select(
        *[
            (F.when(F.col(c) == marker, F.lit("")).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
