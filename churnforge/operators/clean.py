"""Record identity, deduplication and the modelling base table.

A record is the 21 data columns. Two rows are the same record when every data
column is equal, NULL equal to NULL (Spark's grouping semantics). Rows that
become equal only after columns are dropped stay separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS
from churnforge.sources.tables import RoleSpec


def distinct_records(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per distinct record over ``cols`` (default: the 21 data columns).

    One hash aggregation: map-side partial dedup, then one shuffle on the
    record's hash. NaN must already be NULL (see ``with_nan_as_null``).
    """
    cols = cols or DATA_COLS
    return df.select(*cols).dropDuplicates()


def row_id_column(cols: list[str] | None = None) -> F.Column:
    """Stable record identity: SHA-256 of the record's values as JSON.

    It depends only on the values, so reruns, partition counts and row order
    never change it, and distinct records get distinct ids.
    """
    cols = cols or DATA_COLS
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def with_row_id(df: DataFrame, cols: list[str] | None = None, name: str = "row_id") -> DataFrame:
    return df.withColumn(name, row_id_column(cols))


def model_base(records: DataFrame, roles: RoleSpec, keep_label: bool = True) -> DataFrame:
    """Distinct records with a row_id, minus the identifier and redundant columns."""
    present = [c for c in DATA_COLS if c in records.columns]
    drop = roles.dropped_columns(present)
    out = with_row_id(records, present)
    out = out.drop(*drop)
    if not keep_label:
        out = out.drop(roles.label)
    return out


def drop_redundant(df: DataFrame, roles: RoleSpec) -> DataFrame:
    """Drop the identifier and the declared redundant columns that are present."""
    return df.drop(*roles.dropped_columns(df.columns))


def features_target(df: DataFrame, label: str, id_col: str = "row_id") -> DataFrame:
    """Predictors and label side by side: (row_id, predictors..., label); raises if the label is absent."""
    if label not in df.columns:
        raise KeyError(f"label column {label!r} is absent")
    predictors = [c for c in df.columns if c not in (label, id_col)]
    return df.select(*([id_col] if id_col in df.columns else []), *predictors, label)
