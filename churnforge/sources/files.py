"""File sinks and scans: CSV with a header, JSON lines, and column checks.

Array columns go to CSV as JSON text (e.g. ``[12,3,4,5]``) and come back
through ``from_json`` against the declared schema. Doubles are written with
full round-trip precision by Spark's writers, so reading a file back with the
declared schema reproduces the written rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that stand for a missing value in raw CSV exports.
MISSING_TOKENS = ["NA", "NaN", "null", "N/A", ""]


class DataSchemaError(ValueError):
    """Raised when a table lacks expected columns."""


def column_differences(df: DataFrame, expected: list[str]) -> tuple[list[str], list[str]]:
    """(missing, extra) column names, each sorted; order of columns is ignored."""
    have = set(df.columns)
    return sorted(set(expected) - have), sorted(have - set(expected))


def require_columns(df: DataFrame, expected: list[str]) -> None:
    missing, _ = column_differences(df, expected)
    if missing:
        raise DataSchemaError(f"missing columns: {missing}")


def read_csv_with_tokens(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files as text columns, map missing tokens to NULL, cast to ``schema``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = []
    for f in schema.fields:
        v = F.trim(F.col(f.name))
        cols.append(F.when(v.isin(MISSING_TOKENS) | v.isNull(), None).otherwise(v).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV; arrays and structs are written as JSON text."""
    out = df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                      if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
                      for f in df.schema.fields])
    out.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by ``write_csv`` back with the declared schema."""
    text = T.StructType([T.StructField(f.name, T.StringType()
                                       if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
                                       else f.dataType) for f in schema.fields])
    df = spark.read.option("header", True).schema(text).csv(path)
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
                       for f in schema.fields])


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def differences(a: DataFrame, b: DataFrame) -> int:
    """Rows in one frame and not the other, counting repeats (0 when equal as multisets)."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()
