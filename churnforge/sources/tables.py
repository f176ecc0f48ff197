"""Parquet table access for the churn study's tables.

Tables live as ``<folder>/<name>.parquet``. Reads go through
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS, with_nan_as_null


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of the study."""
    return spark.read.parquet(table_path(folder, name))


def read_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw subscriber snapshots with NaN turned into NULL."""
    return with_nan_as_null(read_table(spark, folder, "subscriber_snapshots"))


@dataclass(frozen=True)
class RoleSpec:
    """Declared role of each column: id, nominal, binary, discrete, continuous or target.

    ``redundant`` maps a column to the column it duplicates (a charge column to
    its minutes column). The spec is metadata, one entry per column, so it is
    held on the driver.
    """

    roles: dict[str, str]
    positions: dict[str, int]
    redundant: dict[str, str] = field(default_factory=dict)

    def ordered(self, present: list[str] | None = None) -> list[str]:
        cols = sorted(self.roles, key=lambda c: self.positions[c])
        return [c for c in cols if present is None or c in present]

    def model_base_columns(self, present: list[str]) -> list[str]:
        """Columns kept for modelling: not id, not target, not redundant."""
        return [
            c for c in self.ordered(present)
            if self.roles[c] not in ("id", "target") and c not in self.redundant
        ]

    def group(self, role: str, present: list[str]) -> list[str]:
        return [c for c in self.model_base_columns(present) if self.roles[c] == role]

    def dropped_columns(self, present: list[str]) -> list[str]:
        """Identifier columns and declared redundant columns that are present."""
        ids = [c for c in self.ordered(present) if self.roles[c] == "id"]
        red = [c for c in self.ordered(present) if c in self.redundant]
        return ids + red

    @property
    def label(self) -> str:
        return next(c for c, r in self.roles.items() if r == "target")


def read_roles(spark: SparkSession, folder: str) -> RoleSpec:
    """Load the role spec (one row per column, so it is collected)."""
    rows = read_table(spark, folder, "column_roles").select(
        "column_name", "position", "role", "redundant_with"
    ).collect()
    return RoleSpec(
        roles={r.column_name: r.role for r in rows},
        positions={r.column_name: int(r.position) for r in rows},
        redundant={r.column_name: r.redundant_with for r in rows if r.redundant_with},
    )


def default_roles() -> RoleSpec:
    """The study's declared roles, for callers without a role table."""
    roles = {
        "V1": "nominal", "V2": "discrete", "V3": "nominal", "V4": "id", "V5": "binary",
        "V6": "binary", "V7": "discrete", "V8": "continuous", "V9": "discrete",
        "V10": "continuous", "V11": "continuous", "V12": "discrete", "V13": "continuous",
        "V14": "continuous", "V15": "discrete", "V16": "continuous", "V17": "continuous",
        "V18": "discrete", "V19": "continuous", "V20": "discrete", "Y": "target",
    }
    return RoleSpec(
        roles=roles,
        positions={c: i + 1 for i, c in enumerate(DATA_COLS)},
        redundant={"V10": "V8", "V13": "V11", "V16": "V14", "V19": "V17"},
    )


def read_catalog_names(spark: SparkSession, folder: str) -> list[str]:
    """Candidate names from the feature catalogue (a fixed handful of rows)."""
    return [r.candidate for r in read_table(spark, folder, "feature_catalog").select("candidate").collect()]


def subscriber_records(spark: SparkSession, folder: str) -> DataFrame:
    """Data columns only (V1..V20, Y), NaN as NULL, repeats kept."""
    return read_subscribers(spark, folder).select(*DATA_COLS)


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)
