"""Audit, profiling and cleaning reports over the raw subscriber table.

Every report reads ``subscriber_snapshots`` (and ``column_roles`` where roles
matter), treats NaN as missing, and compares records with NULL equal to NULL.
The ``*_SQL`` constants state the same results in SQL over the tables
registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.functions.columns import BATCH_COLS, DATA_COLS, DOUBLE_COLS, ID_COL, LABEL
from churnforge.operators import profile as P
from churnforge.operators.clean import distinct_records
from churnforge.sources.tables import read_roles, read_subscribers, read_table

# SQL view of the snapshots with NaN turned into NULL, used by the reference SQL below.
SUBSCRIBERS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLS else c
    for c in DATA_COLS + BATCH_COLS
) + " FROM subscriber_snapshots"
_KEY = ", ".join(DATA_COLS)


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record over the 21 data columns; batch metadata dropped."""
    return distinct_records(read_subscribers(spark, folder))


DEDUPLICATE_SQL = f"SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})"


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and share, distinct present values and type of every column."""
    df = read_subscribers(spark, folder)
    return P.missing_profile(df)


def approx_distinct_profile(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact missing counts with approximate distinct counts (HyperLogLog++), for very large tables."""
    return P.approx_missing_profile(read_subscribers(spark, folder), rsd=rsd)


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values (missing counted as one) and their ratio to rows, per data column."""
    return P.cardinality(read_subscribers(spark, folder), DATA_COLS)


def numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per data column."""
    return P.describe(read_subscribers(spark, folder), DATA_COLS)


_UNPIVOT = f"""
long AS (UNPIVOT (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in DATA_COLS)} FROM sub)
         ON {_KEY} INTO NAME "column" VALUE v)
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}), {_UNPIVOT}
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY "column"
"""

CARDINALITY_PROFILE_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
n AS (SELECT count(*) AS n FROM sub), {_UNPIVOT},
u AS (SELECT "column", count(DISTINCT v) AS d, count(v) AS c FROM long GROUP BY "column")
SELECT "column", (d + CASE WHEN c < n THEN 1 ELSE 0 END)::BIGINT AS n_unique,
       round((d + CASE WHEN c < n THEN 1 ELSE 0 END) / n, 4) AS unique_ratio
FROM u CROSS JOIN n
"""

MISSING_SUMMARY_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
n AS (SELECT count(*) AS n FROM sub),
long AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sub) ON COLUMNS(*) INTO NAME "column" VALUE v),
ty AS (UNPIVOT (SELECT typeof(COLUMNS(*)) FROM sub LIMIT 1) ON COLUMNS(*) INTO NAME "column" VALUE t),
u AS (SELECT "column", count(DISTINCT v) AS d, count(v) AS c FROM long GROUP BY "column")
SELECT u."column", (n - c)::BIGINT AS missing_count, round(100.0 * (n - c) / n, 4) AS missing_pct,
       d::BIGINT AS n_unique,
       CASE WHEN t LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(t) END AS dtype
FROM u CROSS JOIN n JOIN ty USING ("column")
"""


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and percentages over raw rows and over distinct records."""
    df = read_subscribers(spark, folder)
    raw = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count")).withColumn("stage", F.lit("raw"))
    dist = distinct_records(df).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "stage", F.lit("distinct"))
    both = raw.unionByName(dist)
    total = F.sum("count").over(Window.partitionBy("stage"))
    return both.select("stage", F.col(LABEL).alias("label"), "count",
                       F.round(F.lit(100.0) * F.col("count") / total, 2).alias("percentage"))


TARGET_DISTRIBUTION_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
c AS (SELECT 'raw' AS stage, Y AS label, count(*) AS count FROM sub GROUP BY Y
      UNION ALL SELECT 'distinct', Y, count(*) FROM (SELECT DISTINCT {_KEY} FROM sub) GROUP BY Y)
SELECT stage, label, count, round(100.0 * count / sum(count) OVER (PARTITION BY stage), 2) AS percentage FROM c
"""


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies over the data columns, without the identifier, and over whole rows."""
    df = read_subscribers(spark, folder)
    no_id = [c for c in DATA_COLS if c != ID_COL]
    raw = df.agg(F.count(F.lit(1)).alias("raw_rows"))
    rec = distinct_records(df).agg(F.count(F.lit(1)).alias("distinct_records"))
    wo = df.select(*no_id).dropDuplicates().agg(F.count(F.lit(1)).alias("_d_noid"))
    ex = df.dropDuplicates().agg(F.count(F.lit(1)).alias("_d_all"))
    one = raw.crossJoin(rec).crossJoin(wo).crossJoin(ex)
    return one.select(
        "raw_rows", "distinct_records",
        (F.col("raw_rows") - F.col("distinct_records")).alias("dup_records"),
        (F.col("raw_rows") - F.col("_d_noid")).alias("dup_without_id"),
        (F.col("raw_rows") - F.col("_d_all")).alias("dup_exact"))


DUPLICATE_AUDIT_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
c AS (SELECT (SELECT count(*) FROM sub) AS raw_rows,
             (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM sub)) AS d1,
             (SELECT count(*) FROM (SELECT DISTINCT {', '.join(c for c in DATA_COLS if c != ID_COL)} FROM sub)) AS d2,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM sub)) AS d3)
SELECT raw_rows, d1 AS distinct_records, raw_rows - d1 AS dup_records, raw_rows - d2 AS dup_without_id,
       raw_rows - d3 AS dup_exact FROM c
"""


def _declared_pairs(spark: SparkSession, folder: str, present: list[str]) -> list[tuple[str, str]]:
    roles = read_roles(spark, folder)
    pairs = [(kept, dropped) for dropped, kept in roles.redundant.items()
             if kept in present and dropped in present]
    return sorted(pairs, key=lambda p: roles.positions.get(p[1], 0))


def pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each declared minutes-charge pair over raw rows where both are present."""
    df = read_subscribers(spark, folder)
    return P.pair_correlations(df, _declared_pairs(spark, folder, df.columns))


_PAIR_CTE = """
pairs AS (SELECT redundant_with AS kept, column_name AS dropped FROM column_roles WHERE redundant_with IS NOT NULL),
long AS (UNPIVOT (SELECT rid, {cols} FROM src) ON {key} INTO NAME "column" VALUE v),
pv AS (SELECT p.kept, p.dropped, a.v AS x, b.v AS y FROM pairs p
       JOIN long a ON a."column" = p.kept JOIN long b ON b."column" = p.dropped AND b.rid = a.rid),
pc AS (SELECT kept || '-' || dropped AS pair, kept, dropped, regr_count(y, x)::BIGINT AS n,
              CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) * regr_syy(y, x) > 0
                   THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
       FROM pv GROUP BY kept, dropped)
""".format(cols=", ".join(f"{c}::DOUBLE AS {c}" for c in DATA_COLS), key=_KEY)

PAIR_CORRELATION_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, * FROM ({SUBSCRIBERS_SQL})), {_PAIR_CTE}
SELECT pair, kept, dropped, n, corr FROM pc
"""


def redundancy_prune(spark: SparkSession, folder: str, threshold: float = 0.999) -> DataFrame:
    """Per declared pair, whether the charge column is redundant on distinct records."""
    df = distinct_records(read_subscribers(spark, folder))
    r = P.pair_correlations(df, _declared_pairs(spark, folder, df.columns))
    return r.select("pair", "corr", F.lit(threshold).alias("threshold"),
                    F.coalesce(F.abs(F.col("corr")) > threshold, F.lit(False)).alias("drop"), "kept", "dropped")


def apply_redundancy_drops(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the columns whose pair was judged redundant (decision rows are one per pair)."""
    dropped = [r.dropped for r in decisions.where("drop").select("dropped").collect()]
    return records.drop(*dropped)


REDUNDANCY_PRUNE_SQL = f"""
WITH src AS (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL}))),
{_PAIR_CTE}
SELECT pair, corr, 0.999 AS threshold, coalesce(abs(corr) > 0.999, false) AS "drop", kept, dropped FROM pc
"""


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns at each cleaning step: raw, deduplicated, model base."""
    df = read_subscribers(spark, folder)
    roles = read_roles(spark, folder)
    present = [c for c in DATA_COLS if c in df.columns]
    dropped = sorted(roles.dropped_columns(present))
    raw_n = df.agg(F.count(F.lit(1)).alias("raw"))
    dist_n = distinct_records(df, present).agg(F.count(F.lit(1)).alias("dist"))
    both = raw_n.crossJoin(dist_n)
    empty = F.array().cast("array<string>")
    rows = both.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("step"), F.lit(1).cast("long").alias("step_no"), F.col("raw").alias("n_rows"),
                 F.lit(len(present)).cast("long").alias("n_columns"), F.lit(0).cast("long").alias("rows_removed"),
                 empty.alias("dropped")),
        F.struct(F.lit("deduplicated").alias("step"), F.lit(2).cast("long").alias("step_no"),
                 F.col("dist").alias("n_rows"), F.lit(len(present)).cast("long").alias("n_columns"),
                 (F.col("raw") - F.col("dist")).cast("long").alias("rows_removed"), empty.alias("dropped")),
        F.struct(F.lit("model_base").alias("step"), F.lit(3).cast("long").alias("step_no"),
                 F.col("dist").alias("n_rows"), F.lit(len(present) - len(dropped)).cast("long").alias("n_columns"),
                 F.lit(0).cast("long").alias("rows_removed"),
                 F.array(*[F.lit(c) for c in dropped]).cast("array<string>").alias("dropped")),
    )))
    return rows


def column_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Model-base columns of each role, in table order, from the role spec."""
    roles = read_roles(spark, folder)
    present = read_table(spark, folder, "subscriber_snapshots").columns
    data = [(r, roles.group(r, present)) for r in ("nominal", "binary", "discrete", "continuous")]
    return spark.createDataFrame(data, "role string, columns array<string>")


COLUMN_GROUPS_SQL = """
SELECT r.role, coalesce((SELECT list(column_name ORDER BY position) FROM column_roles c
                         WHERE c.role = r.role AND c.redundant_with IS NULL), []::VARCHAR[]) AS columns
FROM (VALUES ('nominal'), ('binary'), ('discrete'), ('continuous')) r(role)
"""


def identifier_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Line numbers (V4) shared by two or more distinct records, with their raw row counts."""
    df = read_subscribers(spark, folder)
    per_record = df.groupBy(*DATA_COLS).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = per_record.groupBy(ID_COL).agg(F.count(F.lit(1)).alias("n_records"), F.sum("_rows").alias("n_rows"))
    return per_id.where(F.col("n_records") >= 2).select(ID_COL, "n_records", F.col("n_rows").cast("long"))


IDENTIFIER_COLLISIONS_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
r AS (SELECT {_KEY}, count(*) AS c FROM sub GROUP BY ALL)
SELECT V4, count(*) AS n_records, sum(c)::BIGINT AS n_rows FROM r GROUP BY V4 HAVING count(*) >= 2
"""


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate of distinct records by region, international plan and voicemail plan."""
    d = distinct_records(read_subscribers(spark, folder))
    g = d.groupBy("V1", "V5", "V6").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("churners"))
    return g.select(F.col("V1").alias("region"), F.col("V5").alias("intl_plan"), F.col("V6").alias("voicemail_plan"),
                    "n", "churners", (F.col("churners") / F.col("n")).alias("churn_rate"))


CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL}))
SELECT V1 AS region, V5 AS intl_plan, V6 AS voicemail_plan, count(*) AS n,
       count(*) FILTER (WHERE Y = 1) AS churners, churners / n AS churn_rate
FROM d GROUP BY V1, V5, V6
"""


def support_calls_churn_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate and lift of distinct records by number of help-desk calls."""
    d = distinct_records(read_subscribers(spark, folder))
    g = d.groupBy("V20").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("churners"))
    overall = F.sum("churners").over(Window.partitionBy()) / F.sum("n").over(Window.partitionBy())
    rate = F.col("churners") / F.col("n")
    # The grouped table has one row per distinct call count, so the global window is tiny.
    return g.select(F.col("V20").alias("support_calls"), "n", "churners", rate.alias("churn_rate"),
                    F.try_divide(rate, overall).alias("lift"))


SUPPORT_CALLS_CHURN_CURVE_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
g AS (SELECT V20, count(*) AS n, count(*) FILTER (WHERE Y = 1) AS churners FROM d GROUP BY V20)
SELECT V20 AS support_calls, n, churners, churners / n AS churn_rate,
       (churners / n) / (sum(churners) OVER () / sum(n) OVER ()) AS lift FROM g
"""


def duplicate_label_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per label: distinct records, raw rows, surplus copies and mean copies per record."""
    df = read_subscribers(spark, folder)
    per_record = df.groupBy(*DATA_COLS).agg(F.count(F.lit(1)).alias("_rows"))
    g = per_record.groupBy(LABEL).agg(F.count(F.lit(1)).alias("records"), F.sum("_rows").alias("raw_rows"))
    return g.select(F.col(LABEL).alias("label"), "records", F.col("raw_rows").cast("long"),
                    (F.col("raw_rows") - F.col("records")).cast("long").alias("surplus"),
                    (F.col("raw_rows") / F.col("records")).alias("mean_copies"))


DUPLICATE_LABEL_SKEW_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
r AS (SELECT {_KEY}, count(*) AS c FROM sub GROUP BY ALL)
SELECT Y AS label, count(*) AS records, sum(c)::BIGINT AS raw_rows, (sum(c) - count(*))::BIGINT AS surplus,
       sum(c) / count(*) AS mean_copies FROM r GROUP BY Y
"""


def late_extract_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date: rows, rows landing after their business day, and the largest delay in hours."""
    df = read_table(spark, folder, "subscriber_snapshots").select("extract_date", "received_at")
    day_start = F.unix_date("extract_date").cast("long") * 86_400_000_000  # UTC, whatever the session's zone
    delay_us = F.unix_micros(F.col("received_at")) - day_start
    late = delay_us >= F.lit(86_400_000_000)
    g = df.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"), F.max(delay_us).alias("_mx"))
    return g.select("extract_date", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                    (F.col("_mx") / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


LATE_EXTRACT_REPORT_SQL = """
SELECT extract_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(extract_date::TIMESTAMP) >= 86400000000) AS n_late,
       n_late / n_rows AS late_share,
       max(epoch_us(received_at) - epoch_us(extract_date::TIMESTAMP)) / 3600000000.0 AS max_delay_hours
FROM subscriber_snapshots GROUP BY extract_date
"""

CLEANING_REPORT_SQL = f"""
WITH sub AS ({SUBSCRIBERS_SQL}),
n AS (SELECT (SELECT count(*) FROM sub) AS raw, (SELECT count(*) FROM (SELECT DISTINCT {_KEY} FROM sub)) AS dist),
dr AS (SELECT list(column_name ORDER BY column_name) AS cols, count(*) AS k FROM column_roles
       WHERE role = 'id' OR redundant_with IS NOT NULL)
SELECT 'raw' AS step, 1::BIGINT AS step_no, raw AS n_rows, 21::BIGINT AS n_columns, 0::BIGINT AS rows_removed,
       []::VARCHAR[] AS dropped FROM n
UNION ALL SELECT 'deduplicated', 2, dist, 21, raw - dist, []::VARCHAR[] FROM n
UNION ALL SELECT 'model_base', 3, dist, 21 - k, 0, cols FROM n, dr
"""
