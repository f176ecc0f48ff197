"""Holdout, folds, candidate features and fitted encodings of distinct records.

All of these start from the distinct subscriber records (NaN as NULL, NULL
equal to NULL) and give each a ``row_id`` that depends only on its values.
The holdout and folds are hash-ordered per class (see operators.split), so
they are repeatable and independent of partitioning and input order.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS, LABEL
from churnforge.functions.features import apply_candidates, candidate_expressions
from churnforge.operators.clean import distinct_records, with_row_id
from churnforge.operators.preprocess import Encoding, fit_encoding
from churnforge.operators.split import (TEST, TRAIN, class_quotas, count_classes, stratified_kfold,
                                        stratified_split)
from churnforge.plans.profile_reports import SUBSCRIBERS_SQL
from churnforge.session import ensure_checkpoint_dir, scratch_dir
from churnforge.sources.tables import RoleSpec, read_catalog_names, read_roles, read_subscribers, read_table

SEED = 42
TEST_SIZE = "0.2"
N_FOLDS = 5
_KEY = ", ".join(DATA_COLS)


def records_with_id(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records (21 columns) plus row_id, checkpointed.

    Splits need several passes (class counts, bucket totals, ranks); the
    checkpoint to the shared checkpoint folder makes them read the distinct
    records instead of deduplicating the raw table again each time.
    """
    ensure_checkpoint_dir(spark)
    return with_row_id(distinct_records(read_subscribers(spark, folder))).checkpoint(eager=True)


def split_records(spark: SparkSession, folder: str, seed: int = SEED, test_size=TEST_SIZE) -> DataFrame:
    """Distinct records with row_id and split."""
    return stratified_split(records_with_id(spark, folder), LABEL, test_size, seed)


def folded_records(spark: SparkSession, folder: str, seed: int = SEED, test_size=TEST_SIZE,
                   k: int = N_FOLDS) -> DataFrame:
    """Distinct records with row_id, split and fold (NULL for test rows)."""
    recs = records_with_id(spark, folder)
    counts = count_classes(recs, LABEL)
    quotas = class_quotas(counts, test_size)
    split = stratified_split(recs, LABEL, test_size, seed, class_counts=counts)
    train_counts = {c: counts[c] - quotas[c] for c in counts}
    train = stratified_kfold(split.where(F.col("split") == TRAIN), LABEL, k, seed, class_counts=train_counts)
    test = split.where(F.col("split") == TEST).withColumn("fold", F.lit(None).cast("long"))
    return train.unionByName(test)


def stratified_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 columns of each distinct record and its side of the 80/20 holdout."""
    return split_records(spark, folder).select(*DATA_COLS, "split")


def stratified_kfold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training records (train_val side) with their fold 0-4."""
    recs = records_with_id(spark, folder)
    counts = count_classes(recs, LABEL)
    quotas = class_quotas(counts, TEST_SIZE)
    split = stratified_split(recs, LABEL, TEST_SIZE, SEED, class_counts=counts)
    train_counts = {c: counts[c] - quotas[c] for c in counts}
    train = split.where(F.col("split") == TRAIN)
    return stratified_kfold(train, LABEL, N_FOLDS, SEED, class_counts=train_counts).select(*DATA_COLS, "fold")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, churners and churn rate on each side of the holdout."""
    s = split_records(spark, folder)
    g = s.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(LABEL) == 1).alias("n_positive"))
    return g.withColumn("positive_rate", F.col("n_positive") / F.col("n_rows"))


# Class quotas by largest remainder, stated in SQL: floor(0.2 * n_c) plus one for the
# classes with the largest fractional parts until ceil(0.2 * n) test rows are reached.
_QUOTA_CTE = f"""
d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
cc AS (SELECT Y, count(*) AS n_c FROM d GROUP BY Y),
q0 AS (SELECT Y, n_c, floor(n_c / 5) AS base, n_c / 5 - floor(n_c / 5) AS rem,
              ceil((SELECT count(*) FROM d) / 5) AS n_test FROM cc),
q1 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, Y) AS pos,
              n_test - sum(base) OVER () AS leftover FROM q0),
q AS (SELECT Y, n_c, (base + CASE WHEN pos <= leftover THEN 1 ELSE 0 END)::BIGINT AS quota FROM q1)
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_QUOTA_CTE}
SELECT 'train_val' AS split, sum(n_c - quota)::BIGINT AS n_rows, sum(CASE WHEN Y = 1 THEN n_c - quota ELSE 0 END)::BIGINT
       AS n_positive, n_positive / n_rows AS positive_rate FROM q
UNION ALL
SELECT 'test', sum(quota)::BIGINT, sum(CASE WHEN Y = 1 THEN quota ELSE 0 END)::BIGINT,
       sum(CASE WHEN Y = 1 THEN quota ELSE 0 END) / sum(quota) FROM q
"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights n / (k * n_c) for the training side of the holdout."""
    train = split_records(spark, folder).where(F.col("split") == TRAIN)
    return balanced_weights(train, LABEL)


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """label, count, weight = n / (classes * count); one tiny aggregate."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    whole = Window.partitionBy()
    # The grouped table has one row per class, so the global window is tiny.
    return g.select(F.col(label).alias("label"), "count",
                    (F.sum("count").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("count"))).alias("weight"))


CLASS_WEIGHTS_SQL = f"""
WITH {_QUOTA_CTE}
SELECT Y AS label, (n_c - quota)::BIGINT AS count,
       sum(n_c - quota) OVER () / (count(*) OVER () * (n_c - quota)) AS weight FROM q
"""


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record with the catalogue's candidate features appended."""
    names = read_catalog_names(spark, folder)
    order = [n for n in candidate_expressions() if n in names] + [n for n in names if n not in candidate_expressions()]
    return apply_candidates(distinct_records(read_subscribers(spark, folder)), order)


CANDIDATE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
t AS (SELECT *, (V8 + V11 + V14 + V17)::DOUBLE AS total_minutes, (V9 + V12 + V15 + V18)::BIGINT AS total_calls FROM d)
SELECT *, CASE WHEN total_calls > 0 AND total_minutes IS NOT NULL THEN total_minutes / total_calls END
            AS minutes_per_call,
       CASE WHEN total_minutes > 0 THEN V17 / total_minutes ELSE 0.0 END AS international_share_minutes,
       ln(1 + CASE WHEN V2 < 0 THEN 0 ELSE V2 END) AS log1p_v2,
       ln(1 + CASE WHEN total_minutes < 0 THEN 0 ELSE total_minutes END) AS log1p_total_minutes,
       V20 AS customer_service_intensity
FROM t
"""

METRIC_COLS = ["acc_base_mean", "acc_ext_mean", "recall_base_mean", "recall_ext_mean", "precision_base_mean",
               "precision_ext_mean", "prauc_base_mean", "prauc_ext_mean", "primary_std_base", "primary_std_ext"]


def evaluation_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue candidate crossed with both objectives, metric columns unset."""
    cands = read_table(spark, folder, "feature_catalog").select("candidate")
    objectives = spark.createDataFrame([("accuracy",), ("recall",)], "objective string")
    return cands.crossJoin(F.broadcast(objectives)).select(
        "candidate", "objective", *[F.lit(None).cast("double").alias(c) for c in METRIC_COLS])


EVALUATION_GRID_SQL = "SELECT candidate, o.objective, " + ", ".join(
    f"NULL::DOUBLE AS {c}" for c in METRIC_COLS) + \
    " FROM feature_catalog CROSS JOIN (VALUES ('accuracy'), ('recall')) o(objective)"

# ------------------------------------------------------------------ encodings

def role_groups(roles: RoleSpec, present: list[str]) -> tuple[list[str], list[str]]:
    """Nominal columns, and binary + discrete + continuous columns, each in position order."""
    nominal = roles.group("nominal", present)
    numeric = roles.group("binary", present) + roles.group("discrete", present) + roles.group("continuous", present)
    return nominal, numeric


def _full_encoding(spark: SparkSession, folder: str, scaled: bool) -> tuple[DataFrame, Encoding]:
    roles = read_roles(spark, folder)
    recs = distinct_records(read_subscribers(spark, folder)).cache()
    nominal, numeric = role_groups(roles, recs.columns)
    return recs, fit_encoding(recs, nominal, numeric, scaled=scaled)


def imputation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value per model-base column: mode for nominal columns, exact median for the others."""
    _, enc = _full_encoding(spark, folder, scaled=False)
    rows = [(c, "most_frequent", enc.modes[c]) for c in enc.nominal] + \
           [(c, "median", enc.medians[c]) for c in enc.numeric]
    return spark.createDataFrame(rows, "column string, strategy string, fill double")


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per nominal column and level seen in fitting, with its indicator's name."""
    _, enc = _full_encoding(spark, folder, scaled=False)
    rows = [(c, float(v), i, f"nominal__{c}_{int(v) if float(v).is_integer() else v}")
            for c in enc.kept_nominal for i, v in enumerate(enc.levels[c])]
    return spark.createDataFrame(rows, "column string, level double, position long, feature string")


def scaling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population std and scale of each numeric column after median imputation."""
    _, enc = _full_encoding(spark, folder, scaled=True)
    rows = [(c, enc.means.get(c), enc.stds.get(c), enc.scale_of(c) if c in enc.means else None) for c in enc.numeric]
    return spark.createDataFrame(rows, "column string, mean double, std double, scale double")


def linear_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record with its linear-model vector (one-hot nominals, standardised numerics)."""
    recs, enc = _full_encoding(spark, folder, scaled=True)
    return enc.transform(recs)


def tree_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record with its tree-model vector (one-hot nominals, imputed raw numerics)."""
    recs, enc = _full_encoding(spark, folder, scaled=False)
    return enc.transform(recs)


def open_columns(roles: RoleSpec, present: list[str], candidates: list[str]) -> tuple[list[str], list[str]]:
    """Nominal columns, and every other kept non-label column in table order, candidates last."""
    base = roles.model_base_columns(present)
    nominal = [c for c in base if roles.roles[c] == "nominal"]
    numeric = [c for c in base if roles.roles[c] != "nominal"] + sorted(candidates)
    return nominal, numeric


def open_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records encoded with all candidates appended, every non-nominal column numeric."""
    roles = read_roles(spark, folder)
    names = read_catalog_names(spark, folder)
    recs = distinct_records(read_subscribers(spark, folder))
    ext = apply_candidates(recs, names, order="name").cache()
    nominal, numeric = open_columns(roles, recs.columns, names)
    enc = fit_encoding(ext, nominal, numeric, scaled=True)
    return enc.transform(ext).select(*DATA_COLS, "features")


IMPUTATION_VALUES_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
long AS (UNPIVOT (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in DATA_COLS)} FROM d)
         ON {_KEY} INTO NAME "column" VALUE v),
r AS (SELECT column_name, role FROM column_roles
      WHERE role NOT IN ('id', 'target') AND redundant_with IS NULL),
modes AS (SELECT "column", v FROM (SELECT "column", v, count(*) AS c FROM long GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY c DESC, v) = 1),
meds AS (SELECT "column", quantile_cont(v, 0.5) AS m FROM long GROUP BY "column")
SELECT r.column_name AS "column", CASE WHEN r.role = 'nominal' THEN 'most_frequent' ELSE 'median' END AS strategy,
       CASE WHEN r.role = 'nominal' THEN modes.v ELSE meds.m END AS fill
FROM r LEFT JOIN modes ON modes."column" = r.column_name LEFT JOIN meds ON meds."column" = r.column_name
"""

SCALING_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
long AS (UNPIVOT (SELECT row_number() OVER () AS rid, {', '.join(f'{c}::DOUBLE AS {c}' for c in DATA_COLS)} FROM d)
         ON {_KEY} INTO NAME "column" VALUE v),
r AS (SELECT column_name FROM column_roles
      WHERE role IN ('binary', 'discrete', 'continuous') AND redundant_with IS NULL),
meds AS (SELECT "column", quantile_cont(v, 0.5) AS m FROM long GROUP BY "column"),
ids AS (SELECT row_number() OVER () AS rid FROM d),
filled AS (SELECT r.column_name AS "column", coalesce(l.v, meds.m) AS x
           FROM r CROSS JOIN ids LEFT JOIN long l ON l."column" = r.column_name AND l.rid = ids.rid
           JOIN meds ON meds."column" = r.column_name)
SELECT "column", avg(x) AS mean, stddev_pop(x) AS std, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END
       AS scale FROM filled GROUP BY "column"
"""

ONE_HOT_LEVELS_SQL = f"""
WITH d AS (SELECT DISTINCT {_KEY} FROM ({SUBSCRIBERS_SQL})),
long AS (UNPIVOT (SELECT row_number() OVER () AS rid, {', '.join(f'{c}::DOUBLE AS {c}' for c in DATA_COLS)} FROM d)
         ON {_KEY} INTO NAME "column" VALUE v),
r AS (SELECT column_name FROM column_roles WHERE role = 'nominal' AND redundant_with IS NULL),
modes AS (SELECT "column", v FROM (SELECT "column", v, count(*) AS c FROM long GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY c DESC, v) = 1),
ids AS (SELECT row_number() OVER () AS rid FROM d),
filled AS (SELECT DISTINCT r.column_name AS "column", coalesce(l.v, modes.v) AS level
           FROM r CROSS JOIN ids LEFT JOIN long l ON l."column" = r.column_name AND l.rid = ids.rid
           JOIN modes ON modes."column" = r.column_name)
SELECT "column", level, (row_number() OVER (PARTITION BY "column" ORDER BY level) - 1)::BIGINT AS position,
       'nominal__' || "column" || '_' || level::BIGINT::VARCHAR AS feature FROM filled
"""

# ------------------------------------------------------------------ writing

def model_base_table(spark: SparkSession, folder: str, seed: int = SEED, test_size=TEST_SIZE) -> DataFrame:
    """Distinct records without the identifier and charge columns, with row_id and split."""
    roles = read_roles(spark, folder)
    s = split_records(spark, folder, seed, test_size)
    keep = [c for c in DATA_COLS if c not in roles.dropped_columns(DATA_COLS)]
    return s.select("row_id", "split", *keep)


def write_model_base(df: DataFrame, path: str, seed: int, test_size, label: str = LABEL) -> dict:
    """Write the table partitioned by split, plus a JSON file of split settings.

    Returns the settings. The table is written once to a new folder; reading
    it back gives the same rows.
    """
    df.write.mode("errorifexists").partitionBy("split").parquet(f"{path}/table")
    counts = df.sparkSession.read.parquet(f"{path}/table").groupBy("split", label).count().collect()
    settings = {
        "seed": seed, "test_size": str(test_size),
        "rows": {f"{r['split']}:{r[label]}": int(r["count"]) for r in counts},
    }
    df.sparkSession.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string") \
        .coalesce(1).write.mode("errorifexists").text(f"{path}/settings")
    return settings


def model_base_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the modelling table partitioned by split and return it as read back."""
    out = out or scratch_dir(spark, f"model_base-{uuid.uuid4().hex[:12]}")
    write_model_base(model_base_table(spark, folder), out, SEED, TEST_SIZE)
    back = spark.read.parquet(f"{out}/table")
    roles = read_roles(spark, folder)
    keep = [c for c in DATA_COLS if c not in roles.dropped_columns(DATA_COLS)]
    return back.select("row_id", "split", *keep)
