"""Column names and null rules of the subscriber table.

The study's data columns are V1..V20 and the label Y. Doubles use NaN as a
second spelling of "missing"; every operator turns NaN into NULL on entry so
that counts, distinct values, comparisons and grouping treat both alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 data columns of a subscriber record, in export order.
DATA_COLS: list[str] = [f"V{i}" for i in range(1, 21)] + ["Y"]
LABEL = "Y"
ID_COL = "V4"
# Batch metadata carried by the snapshot table next to the data columns.
BATCH_COLS: list[str] = ["extract_id", "extract_date", "received_at"]
# Columns parsed as doubles in the raw export; all others are integers.
DOUBLE_COLS: list[str] = ["V8", "V10", "V11", "V13", "V14", "V16", "V17", "V19"]


def nan_to_null(c: Column | str) -> Column:
    """NULL where the double is NaN, else the value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in every floating column (or in ``cols``)."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not names:
        return df
    return df.withColumns({n: nan_to_null(n) for n in names if n in df.columns})


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when the denominator is 0 or missing (ANSI safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles is HALF_UP)."""
    return F.round(c, digits)


def spark_type_name(dt: T.DataType) -> str:
    """SQL name of a column type as reported in profiles (bigint, double, ...)."""
    return dt.simpleString().replace("timestamp_ntz", "timestamp")
