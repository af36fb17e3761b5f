"""File sources: Parquet, ORC, JSON lines, CSV and text, plus edge-list readers.

The readers are thin on purpose: Spark's own scans do the work and keep
predicate pushdown and column pruning.  CSV is read with an all-string schema
(no inference pass over the data); JSON infers its types unless a schema is
given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from graphloom.functions.keys import parse_int_key


def landing_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of landing tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",",
        header: bool = False, multi_line: bool = False) -> DataFrame:
    """CSV as all-string columns; without a header columns are ``_c0, _c1, ...``.

    ``multi_line`` allows line breaks inside quoted fields; each file is then read by
    one task, while other files are split.

    An empty unquoted field reads as null and a quoted empty field as ``""``.
    When ``columns`` is not given the header (or the first line) fixes the
    column count, read from one line only.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
    )
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType(), True) for c in columns]))
    return reader.csv(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def custom_lines(lines: DataFrame, parse: Callable[[Column], Column],
                 where: Callable[[Column], Column] | None = None) -> DataFrame:
    """Drop empty lines, parse each with ``parse`` into a struct, keep rows passing ``where``.

    ``parse`` maps the ``line`` column to a struct column (built from Spark
    expressions), and ``where`` maps that struct to a boolean column, so the
    caller's rules stay inside whole-stage codegen.
    """
    kept = lines.where(F.col("line") != "")
    parsed = kept.select(parse(F.col("line")).alias("_row"))
    if where is not None:
        parsed = parsed.where(where(F.col("_row")))
    return parsed.select("_row.*")


def edge_table(df: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """Algorithm edges ``src, dst, weight`` from named columns of any source.

    Endpoints are parsed as signed 64-bit integers (rows that do not convert are
    dropped); the weight is read as a double, null (or no weight column) as 1.0,
    and rows with another weight that does not convert are dropped too.
    """
    def endpoint(name: str) -> Column:
        c = F.col(name)
        if df.schema[name].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint"):
            return c.cast("long")
        return parse_int_key(c.cast("string"))

    w = F.lit(1.0) if weight is None else F.coalesce(F.col(weight).cast("string"), F.lit("1.0")).try_cast("double")
    out = df.select(endpoint(src).alias("src"), endpoint(dst).alias("dst"), w.alias("weight"))
    return out.where("src is not null and dst is not null and weight is not null")


def edge_list_csv(spark: SparkSession, path: str, src: str, dst: str, weight: str | None = None,
                  sep: str = ",", header: bool = True) -> DataFrame:
    """Algorithm edges from a CSV edge list, columns chosen by name."""
    return edge_table(csv(spark, path, sep=sep, header=header), src, dst, weight)


def edge_list_json(spark: SparkSession, path: str, src: str, dst: str,
                   weight: str | None = None) -> DataFrame:
    """Algorithm edges from JSON lines with inferred types, columns chosen by name."""
    df = json_lines(spark, path)
    if weight is not None and weight not in df.columns:
        weight = None
    return edge_table(df, src, dst, weight)


def edge_list_text(lines: DataFrame, sep: str = "\t", weight_col: int = -1) -> DataFrame:
    """Algorithm edges from separator-split lines (column ``line``).

    Empty lines and lines starting with ``#`` are skipped.  Fields 0 and 1 are
    the endpoints (signed 64-bit after trimming blanks); the weight is field
    ``weight_col`` as a double, or 1.0 when ``weight_col`` is -1.  A line with
    fewer than two fields, a field that does not convert, or no weight field is
    dropped; extra fields are ignored.
    """
    import re

    kept = lines.where((F.col("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), re.escape(sep), -1)
    src = parse_int_key(F.trim(F.get(parts, 0)))
    dst = parse_int_key(F.trim(F.get(parts, 1)))
    if weight_col < 0:
        weight = F.lit(1.0)
        has_weight = F.lit(True)
    else:
        field = F.trim(F.get(parts, weight_col))
        weight = F.when(field.rlike(r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"),
                        field.try_cast("double"))
        has_weight = weight.isNotNull()
    out = kept.select(
        src.alias("src"), dst.alias("dst"), weight.alias("weight"),
        F.size(parts).alias("_n"), has_weight.alias("_w"),
    )
    return out.where(
        (F.col("_n") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("_w")
    ).drop("_n", "_w")
