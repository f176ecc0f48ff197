"""How the distribution of the model's inputs moves from month to month.

A record belongs to the month in which it was first exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS
from churnforge.operators.ranking import bucketed_cumsum
from churnforge.plans.profile_reports import SUBSCRIBERS_SQL
from churnforge.sources.tables import read_subscribers

NOMINAL = ["V1", "V3"]
NUMERIC = ["V2", "V5", "V6", "V7", "V8", "V9", "V11", "V12", "V14", "V15", "V17", "V18", "V20"]


def monthly_records(snapshots: DataFrame) -> DataFrame:
    """Distinct records with the first day of the month of their earliest export."""
    first = snapshots.groupBy(*DATA_COLS).agg(F.min("extract_date").alias("first_seen"))
    return first.withColumn("month", F.trunc("first_seen", "month"))


def input_drift(records: DataFrame, nominal: list[str], numeric: list[str]) -> DataFrame:
    """(month, column, n, missing_share, distance) for each month after the first.

    The distance from the first month is the total variation for nominal columns and the
    largest gap between the cumulative distributions for numeric ones; null where either
    month has no value. Records are reduced to counts of (month, column, value) once; all
    later steps work on those. Only the list of months is broadcast.
    """
    columns = nominal + numeric
    wide = records.select("month", *(F.col(c).cast("double").alias(c) for c in columns))
    counts = wide.unpivot(["month"], columns, "column", "value").groupBy("month", "column", "value").agg(F.count("*").alias("rows"))
    totals = counts.groupBy("month", "column").agg(F.sum("rows").alias("n"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("present"))
    start = records.agg(F.min("month").alias("start"))
    marked = counts.where("value is not null").join(F.broadcast(start))
    months = records.select("month").distinct().join(F.broadcast(start)).where("month > start").select("month")
    base = marked.where("month = start").select("column", "value", F.lit(0).cast("long").alias("rows"), F.col("rows").alias("base"))
    own = marked.where("month > start").select("month", "column", "value", "rows", F.lit(0).cast("long").alias("base"))
    both = own.unionByName(base.join(F.broadcast(months))).groupBy("month", "column", "value").agg(F.sum("rows").alias("rows"), F.sum("base").alias("base"))
    running = bucketed_cumsum(both, ["month", "column"], F.floor("value"), [F.col("value")], ["rows", "base"])

    first = totals.join(F.broadcast(start)).where("month = start").select("column", F.col("present").alias("base_present"))
    sized = totals.join(F.broadcast(start)).where("month > start").drop("start").join(F.broadcast(first), "column")
    gap = lambda rows, base: F.abs(F.try_divide(rows, "present") - F.try_divide(base, "base_present"))
    distances = running.join(F.broadcast(sized), ["month", "column"]).groupBy("month", "column").agg(
        F.when(F.col("column").isin(nominal), F.sum(gap("rows", "base")) / 2).otherwise(F.max(gap("cum_rows", "cum_base"))).alias("distance"))
    return sized.join(distances, ["month", "column"], "left").select("month", "column", "n", (1 - F.col("present") / F.col("n")).alias("missing_share"), "distance")


def input_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every model input from its distribution in the first month, for monitoring."""
    return input_drift(monthly_records(read_subscribers(spark, folder)), NOMINAL, NUMERIC)


INPUT_DRIFT_BY_MONTH_SQL = f"""
WITH r AS (SELECT {", ".join(DATA_COLS)}, date_trunc('month', min(extract_date))::DATE AS month FROM ({SUBSCRIBERS_SQL}) GROUP BY ALL),
l AS ({" UNION ALL ".join(f"SELECT month, '{c}' AS col, {c}::DOUBLE AS v FROM r" for c in NOMINAL + NUMERIC)}),
t AS (SELECT month, col, count(*) AS n, count(v) AS present FROM l GROUP BY ALL),
s AS (SELECT t.month, t.col, t.n, t.present, b.month AS start, b.present AS base FROM t JOIN t b ON b.col = t.col AND b.month = (SELECT min(month) FROM r) WHERE t.month > b.month),
c AS (SELECT month, col, v, count(*) AS k FROM l WHERE v IS NOT NULL GROUP BY ALL),
x AS (SELECT s.month, s.col, v, sum(CASE WHEN c.month = s.month THEN k / present ELSE 0 END) - sum(CASE WHEN c.month = start THEN k / base ELSE 0 END) AS d
      FROM s JOIN c ON c.col = s.col AND c.month IN (s.month, s.start) GROUP BY ALL),
y AS (SELECT *, sum(d) OVER (PARTITION BY month, col ORDER BY v) AS cum FROM x),
z AS (SELECT month, col, CASE WHEN col IN ('V1', 'V3') THEN sum(abs(d)) / 2 ELSE max(abs(cum)) END AS distance FROM y GROUP BY month, col)
SELECT s.month, s.col AS "column", s.n, 1 - s.present / s.n AS missing_share, CASE WHEN present > 0 AND base > 0 THEN distance END AS distance
FROM s LEFT JOIN z ON z.month = s.month AND z.col = s.col
"""
