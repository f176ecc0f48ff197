"""Raw CSV export lines: header checks and typed parsing with quarantine.

The export arrives as text lines ``(file_name, line_no, line)``; line 1 of
each file is its header. Parsing is expressed with Spark's string and array
functions only: one small per-file header table (one row per file) is joined
to the lines, each line is split once, and every field is addressed through
its column's position in that file's header. Lines that do not parse are kept
in a quarantine table with the reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS, DOUBLE_COLS

# Tokens that stand for a missing value in the export (compared after trimming, case-sensitive).
NULL_TOKENS = ["NA", "NaN", "null", "N/A", ""]
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _fields(line: Column) -> Column:
    """Split on commas and trim each field (one regex split, no per-field lambda)."""
    return F.split(F.regexp_replace(_strip_cr(line), r"^\s+|\s+$", ""), r"\s*,\s*", -1)


def header_names(lines: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1), trimmed."""
    return lines.where(F.col("line_no") == 1).select("file_name", _fields(F.col("line")).alias("header"))


def header_problems(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """file_name, column, status ('missing' or 'extra') for headers that differ from ``expected``."""
    expected = expected or DATA_COLS
    exp = F.array(*[F.lit(c) for c in expected])
    h = header_names(lines).select("file_name", F.array_distinct("header").alias("names"))
    missing = h.select("file_name", F.explode(F.array_except(exp, F.col("names"))).alias("column"),
                       F.lit("missing").alias("status"))
    extra = h.select("file_name", F.explode(F.array_except(F.col("names"), exp)).alias("column"),
                     F.lit("extra").alias("status"))
    return missing.unionByName(extra)


def valid_headers(lines: DataFrame, expected: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid files with their header, invalid files with a reason)."""
    expected = expected or DATA_COLS
    exp = F.array(*[F.lit(c) for c in expected])
    h = header_names(lines)
    ok = (F.size("header") == len(expected)) & (F.size(F.array_distinct("header")) == len(expected)) & (
        F.size(F.array_except(F.col("header"), exp)) == 0)
    return h.where(ok), h.where(~ok).select("file_name", F.lit("invalid header").alias("reason"))


def parse_lines(lines: DataFrame, expected: list[str] | None = None,
                doubles: list[str] | None = None, label: str = "Y") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse export lines into typed records.

    Returns (accepted, rejected, invalid_files):
    * accepted: file_name, line_no and the typed columns (doubles for
      ``doubles``, bigint otherwise); repeated records stay;
    * rejected: file_name, line_no, reason for lines of valid files that fail;
    * invalid_files: file_name, reason for files whose header is not valid.
    Empty lines (after trimming) and lines of invalid files are skipped.
    """
    expected = expected or DATA_COLS
    doubles = set(doubles if doubles is not None else DOUBLE_COLS)
    good, bad_files = valid_headers(lines, expected)
    body = lines.where(F.col("line_no") > 1).where(F.trim(_strip_cr(F.col("line"))) != "")
    # The header table has one row per file; Spark broadcasts it when its measured size allows.
    joined = body.join(good, "file_name", "inner").select(
        "file_name", "line_no", _fields(F.col("line")).alias("f"), "header")
    raw = {c: F.try_element_at(F.col("f"), F.array_position(F.col("header"), F.lit(c)).cast("int")) for c in expected}
    nulls = F.array(*[F.lit(t) for t in NULL_TOKENS])
    vals = {c: F.when(F.array_contains(nulls, raw[c]), F.lit(None).cast("string")).otherwise(raw[c]) for c in expected}
    staged = joined.select("file_name", "line_no", F.size("f").alias("_n"),
                           *[vals[c].alias(f"_s_{c}") for c in expected])
    bad_int = F.lit(False)
    bad_dec = F.lit(False)
    typed = {}
    for c in expected:
        s = F.col(f"_s_{c}")
        if c in doubles:
            bad_dec = bad_dec | (s.isNotNull() & ~s.rlike(DECIMAL_PATTERN))
            typed[c] = s.try_cast("double")
        else:
            bad_int = bad_int | (s.isNotNull() & (~s.rlike(INT_PATTERN) | s.try_cast("bigint").isNull()))
            typed[c] = s.try_cast("bigint")
    y = F.col(f"_s_{label}")
    reason = (F.when(F.col("_n") != len(expected), F.lit("field count"))
              .when(bad_int, F.lit("bad integer"))
              .when(bad_dec, F.lit("bad decimal"))
              .when(~F.coalesce(y.try_cast("bigint").isin(0, 1), F.lit(False)), F.lit("bad label")))
    checked = staged.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[typed[c].alias(c) for c in expected])
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return accepted, rejected, bad_files


def write_ingest(lines: DataFrame, path: str, expected: list[str] | None = None) -> None:
    """Parse once and write accepted rows, quarantined lines and invalid files under ``path`` (a new folder).

    Accepted and rejected lines go out in one write, partitioned by status,
    so the lines are parsed a single time.
    """
    accepted, rejected, invalid = parse_lines(lines, expected)
    cols = accepted.columns
    both = accepted.withColumn("reason", F.lit(None).cast("string")).withColumn("status", F.lit("accepted")) \
        .unionByName(rejected.withColumn("status", F.lit("quarantine")), allowMissingColumns=True)
    both.select(*cols, "reason", "status").write.mode("errorifexists").partitionBy("status").parquet(f"{path}/lines")
    invalid.write.mode("errorifexists").parquet(f"{path}/invalid_files")


def read_ingest(spark, path: str, status: str = "accepted") -> DataFrame:
    """Accepted rows (without reason) or quarantined lines (file_name, line_no, reason) of a written ingest."""
    df = spark.read.parquet(f"{path}/lines").where(F.col("status") == status).drop("status")
    if status == "accepted":
        return df.drop("reason")
    return df.select("file_name", "line_no", "reason")
