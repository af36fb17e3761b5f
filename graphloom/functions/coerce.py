"""Property coercion: landing values to the declared property types.

Each converter takes a source column (text or already typed) and returns the
typed column; a value that does not convert becomes null.  ``failed(src, out)``
tells a failed conversion from a null input.  Everything is a Catalyst
expression, so the whole coercion of a label is one projection inside
whole-stage codegen.

Declared types and their stored Spark types:

=============== ======================== ==========================================
declared        stored                   accepted input
=============== ======================== ==========================================
bool            boolean                  true / false in any case
int8..int64     tinyint .. bigint        integers within the type's range
float, double   float, double            decimal text with sign, exponent, NaN, Infinity
string          string                   anything, byte for byte
fixed_string(n) string                   text of at most n UTF-8 bytes
date            date                     y-m-d (1 or 2 digit month and day), a real date
datetime        timestamp_ntz            date, ``T`` or a space, h:m:s, optional ``:micros``
timestamp       bigint (epoch seconds)   integer text, or datetime text read as UTC
time            string HH:mm:ss.SSSSSS   h:m:s with an optional ``:micros`` field
=============== ======================== ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Declared type name -> stored Spark type.
STORED_TYPES: dict[str, DataType] = {
    "bool": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "vid": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
    "fixed_string": StringType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "timestamp": LongType(),
    "time": StringType(),
}

# Inclusive ranges of the integer property types.
INT_RANGES = {
    "int8": (-128, 127),
    "int16": (-32768, 32767),
    "int32": (-2147483648, 2147483647),
    "int64": (-9223372036854775808, 9223372036854775807),
    "vid": (-9223372036854775808, 9223372036854775807),
}

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DATETIME_TEXT = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?\z"
)
TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?\z"
MAX_MICROS = 999_999


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _is_text(source_type: DataType | None) -> bool:
    return source_type is None or isinstance(source_type, StringType)


# Each converter takes the input as SQL expression text and returns SQL text,
# so a whole conversion becomes one expression built by a single call.


def bool_sql(c: str, source_type: DataType | None = None) -> str:
    if isinstance(source_type, BooleanType):
        return c
    low = f"lower(CAST({c} AS STRING))"
    return f"CASE WHEN {low} = 'true' THEN true WHEN {low} = 'false' THEN false END"


def integer_sql(c: str, prop_type: str, source_type: DataType | None = None) -> str:
    lo, hi = INT_RANGES[prop_type]
    stored = STORED_TYPES[prop_type].simpleString()
    value = f"try_cast({c} AS BIGINT)"
    if _is_text(source_type):
        return (f"CASE WHEN {c} RLIKE {sql_literal(INTEGER_TEXT)} AND {value} BETWEEN {lo} AND {hi} "
                f"THEN CAST({value} AS {stored}) END")
    return f"CASE WHEN {value} BETWEEN {lo} AND {hi} THEN CAST({value} AS {stored}) END"


def floating_sql(c: str, prop_type: str, source_type: DataType | None = None) -> str:
    stored = STORED_TYPES[prop_type].simpleString()
    if _is_text(source_type):
        return f"CASE WHEN {c} RLIKE {sql_literal(DECIMAL_TEXT)} THEN CAST(try_cast({c} AS DOUBLE) AS {stored}) END"
    return f"CAST(CAST({c} AS DOUBLE) AS {stored})"


def fixed_string_sql(c: str, max_len: int | None) -> str:
    text = f"CAST({c} AS STRING)"
    if max_len is None:
        return text
    return f"CASE WHEN octet_length({text}) <= {int(max_len)} THEN {text} END"


def date_sql(c: str, source_type: DataType | None = None) -> str:
    """``y-m-d`` text (1 or 2 digit month and day) as a date; impossible dates are null."""
    if isinstance(source_type, DateType):
        return c
    text = f"CAST({c} AS STRING)"
    return f"CASE WHEN {text} RLIKE {sql_literal(DATE_TEXT)} THEN try_to_date({text}, 'yyyy-M-d') END"


def _part(text: str, pattern: str, i: int) -> str:
    return f"regexp_extract({text}, {sql_literal(pattern)}, {i})"


def _micros(text: str, pattern: str, i: int) -> str:
    part = _part(text, pattern, i)
    return f"(CASE WHEN {part} = '' THEN 0 ELSE try_cast({part} AS INT) END)"


def datetime_sql(c: str, source_type: DataType | None = None) -> str:
    """Date, ``T`` or a space, h:m:s, and an optional fourth field of integer micros."""
    if isinstance(source_type, TimestampNTZType):
        return c
    if isinstance(source_type, TimestampType):
        return f"CAST({c} AS TIMESTAMP_NTZ)"
    text = f"CAST({c} AS STRING)"
    y, mo, d, h, mi, sec = (f"try_cast({_part(text, DATETIME_TEXT, i)} AS INT)" for i in range(1, 7))
    micros = _micros(text, DATETIME_TEXT, 8)
    base = f"try_make_timestamp_ntz({y}, {mo}, {d}, {h}, {mi}, {sec})"
    return (f"CASE WHEN {text} RLIKE {sql_literal(DATETIME_TEXT)} AND {sec} < 60 AND {micros} <= {MAX_MICROS} "
            f"THEN timestampadd(MICROSECOND, {micros}, {base}) END")


def epoch_seconds_sql(ts: str) -> str:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp, read as UTC."""
    return (f"(CAST(datediff(to_date({ts}), DATE'1970-01-01') AS BIGINT) * 86400 "
            f"+ hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}))")


def timestamp_sql(c: str, source_type: DataType | None = None) -> str:
    """Epoch seconds from integer text, or from datetime text read as UTC."""
    if source_type is not None and not isinstance(source_type, StringType):
        if isinstance(source_type, TimestampNTZType):
            return epoch_seconds_sql(c)
        return f"try_cast({c} AS BIGINT)"
    text = f"CAST({c} AS STRING)"
    return (f"CASE WHEN {text} RLIKE {sql_literal(r'^-?[0-9]+\z')} THEN try_cast({text} AS BIGINT) "
            f"ELSE {epoch_seconds_sql(datetime_sql(text))} END")


def time_sql(c: str, source_type: DataType | None = None) -> str:
    """h:m:s with an optional fourth ``:micros`` field, written ``HH:mm:ss.SSSSSS``."""
    text = f"CAST({c} AS STRING)"
    h, mi, sec = (f"try_cast({_part(text, TIME_TEXT, i)} AS INT)" for i in (1, 2, 3))
    micros = _micros(text, TIME_TEXT, 5)
    ok = (f"{text} RLIKE {sql_literal(TIME_TEXT)} AND {h} < 24 AND {mi} < 60 AND {sec} < 60 "
          f"AND {micros} <= {MAX_MICROS}")
    return f"CASE WHEN {ok} THEN format_string('%02d:%02d:%02d.%06d', {h}, {mi}, {sec}, {micros}) END"


def convert_sql(c: str, prop_type: str, max_len: int | None = None,
                source_type: DataType | None = None) -> str:
    """SQL text converting expression ``c`` to the declared ``prop_type``."""
    if prop_type == "bool":
        return bool_sql(c, source_type)
    if prop_type in INT_RANGES:
        return integer_sql(c, prop_type, source_type)
    if prop_type in ("float", "double"):
        return floating_sql(c, prop_type, source_type)
    if prop_type == "string":
        return f"CAST({c} AS STRING)"
    if prop_type == "fixed_string":
        return fixed_string_sql(c, max_len)
    if prop_type == "date":
        return date_sql(c, source_type)
    if prop_type == "datetime":
        return datetime_sql(c, source_type)
    if prop_type == "timestamp":
        return timestamp_sql(c, source_type)
    if prop_type == "time":
        return time_sql(c, source_type)
    raise ValueError(f"unknown property type {prop_type!r}")


def convert(c: str, prop_type: str, max_len: int | None = None,
            source_type: DataType | None = None) -> Column:
    """Convert SQL expression ``c`` (e.g. a quoted column) to ``prop_type``; failures become null."""
    return F.expr(convert_sql(c, prop_type, max_len, source_type))


def parse_date(c: str, source_type: DataType | None = None) -> Column:
    return F.expr(date_sql(c, source_type))


def parse_datetime(c: str, source_type: DataType | None = None) -> Column:
    return F.expr(datetime_sql(c, source_type))


def parse_timestamp(c: str, source_type: DataType | None = None) -> Column:
    return F.expr(timestamp_sql(c, source_type))


def parse_time(c: str, source_type: DataType | None = None) -> Column:
    return F.expr(time_sql(c, source_type))


def failed(source: Column, converted: Column) -> Column:
    """True when a non-null source value gave no converted value."""
    return source.isNotNull() & converted.isNull()
