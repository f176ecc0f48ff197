"""Reports over logged model scores (``model_scores``).

Each function takes a session and the folder holding the tables and returns
a DataFrame. Scores are deduplicated (a logged row delivered twice counts
once) and rows without a score are left out of every metric. Runs are the
unit of grouping; after one partial-aggregation pass over the raw rows every
later step works on per-run aggregates.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnforge.operators import metrics as M
from churnforge.operators.ranking import bucketed_cumsum
from churnforge.operators.thresholds import best_by_accuracy, best_by_recall, guardrail_violations
from churnforge.session import ensure_checkpoint_dir
from churnforge.sources.tables import read_table

RUN = ["run_id", "split"]
SWEEP_COLS = ["threshold", "accuracy", "recall", "precision", "f1", "roc_auc", "pr_auc", "tn_fp_fn_tp"]
MIN_PRECISION = 0.28
MIN_PRAUC = 0.35


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.scored(read_table(spark, folder, "model_scores"))


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(run_id, split, score, p, q): the one pass over the logged rows every report starts from.

    The table has one row per distinct score of a run and split, so it is
    small next to the rows; it is checkpointed to the shared checkpoint folder
    so that the several reports derived from it do not rescan the rows.
    """
    ensure_checkpoint_dir(spark)
    return M.score_counts(scored_rows(spark, folder), RUN).checkpoint(eager=True)


# ---------------------------------------------------------------- classify

def score_and_classify(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Yes/no prediction per logged row: score >= threshold; NULL score stays undecided."""
    df = read_table(spark, folder, "model_scores").dropDuplicates(M.SCORE_KEY)
    return df.select(
        "run_id", "split", "row_key", "label", "score",
        F.when(F.col("score").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("score") >= F.lit(threshold)).alias("predicted"),
    )


SCORE_AND_CLASSIFY_SQL = """
SELECT DISTINCT run_id, split, row_key, label, score,
       CASE WHEN score IS NULL THEN NULL ELSE score >= 0.5 END AS predicted
FROM (SELECT DISTINCT * FROM model_scores)
"""

# ------------------------------------------------------------ ranking metrics

def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC-AUC per run and split, tied scores counting half."""
    return M.ranking_metrics(run_counts(spark, folder), RUN, counted=True).select(*RUN, "n", "n_positive", "roc_auc")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise average precision per run and split."""
    return M.ranking_metrics(run_counts(spark, folder), RUN, counted=True).select(*RUN, "n", "n_positive", "pr_auc")


_RANKED_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL),
g AS (SELECT run_id, split, score,
             count(*) FILTER (WHERE label = 1)::DOUBLE AS p,
             count(*) FILTER (WHERE label <> 1)::DOUBLE AS q
      FROM s GROUP BY run_id, split, score),
c AS (SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp FROM g
      WINDOW w AS (PARTITION BY run_id, split ORDER BY score DESC)),
r AS (SELECT run_id, split, sum(p + q)::BIGINT AS n, sum(p)::BIGINT AS n_positive,
             CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(q * (tp - p / 2)) / (sum(p) * sum(q)) END AS roc_auc,
             CASE WHEN sum(p) > 0 THEN sum(p * tp / (tp + fp)) / sum(p) ELSE 0.0 END AS pr_auc
      FROM c GROUP BY run_id, split)
"""

ROC_AUC_SQL = _RANKED_SQL + "SELECT run_id, split, n, n_positive, roc_auc FROM r"
AVERAGE_PRECISION_SQL = _RANKED_SQL + "SELECT run_id, split, n, n_positive, pr_auc FROM r"

# ------------------------------------------------------------ point metrics

def threshold_metrics(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Confusion matrix, point metrics and both ranking metrics per run and split."""
    counts = run_counts(spark, folder)
    point = M.counts_at_threshold(counts, RUN, threshold)
    rank = M.ranking_metrics(counts, RUN, counted=True).select(*RUN, "roc_auc", "pr_auc")
    return point.join(rank, RUN).select(
        *RUN, F.lit(float(threshold)).alias("threshold"), "n",
        "accuracy", "recall", "precision", "f1", "roc_auc", "pr_auc", "tn_fp_fn_tp",
    )


def _point_sql(threshold_expr: str) -> str:
    return f"""
count(*) FILTER (WHERE NOT (score >= {threshold_expr}) AND label <> 1) AS tn,
count(*) FILTER (WHERE score >= {threshold_expr} AND label <> 1) AS fp,
count(*) FILTER (WHERE NOT (score >= {threshold_expr}) AND label = 1) AS fn,
count(*) FILTER (WHERE score >= {threshold_expr} AND label = 1) AS tp"""


_METRICS_SELECT = """
coalesce((tp + tn)::DOUBLE / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall,
coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1"""

THRESHOLD_METRICS_SQL = _RANKED_SQL + f""",
pt AS (SELECT run_id, split, count(*) AS n, {_point_sql('0.5')} FROM s GROUP BY run_id, split)
SELECT pt.run_id, pt.split, 0.5::DOUBLE AS threshold, pt.n, {_METRICS_SELECT},
       r.roc_auc, r.pr_auc, [tn, fp, fn, tp]::BIGINT[] AS tn_fp_fn_tp
FROM pt JOIN r USING (run_id, split)
"""

# ------------------------------------------------------------ sweeps

def oof_sweep(counts: DataFrame) -> DataFrame:
    """Sweep of each run's train_val rows over both grids, with the run's ranking metrics.

    ``counts`` is ``run_counts``: (run_id, split, score, p, q).
    """
    counts = counts.where(F.col("split") == "train_val").drop("split")
    sweep = M.threshold_sweep(counts, ["run_id"], counted=True)
    rank = M.ranking_metrics(counts, ["run_id"], counted=True).select("run_id", "roc_auc", "pr_auc")
    return sweep.join(rank, "run_id")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Point metrics of out-of-fold scores at every threshold of both grids."""
    return oof_sweep(run_counts(spark, folder)).select("run_id", "grid", *SWEEP_COLS)


_GRID_SQL = """
grid AS (SELECT 'accuracy' AS grid, (m / 100.0)::DOUBLE AS threshold FROM range(10, 91) t(m)
         UNION ALL SELECT 'recall', (m / 100.0)::DOUBLE FROM range(5, 71) t(m)),
tr AS (SELECT * FROM s WHERE split = 'train_val'),
rt AS (SELECT * FROM r WHERE split = 'train_val'),
sw AS (SELECT tr.run_id, grid.grid, grid.threshold, {point}
       FROM tr CROSS JOIN grid GROUP BY tr.run_id, grid.grid, grid.threshold),
sweep AS (SELECT sw.run_id, sw.grid, sw.threshold, {metrics}, rt.roc_auc, rt.pr_auc,
                 [tn, fp, fn, tp]::BIGINT[] AS tn_fp_fn_tp, tp, tn
          FROM sw JOIN rt USING (run_id))
""".format(point=_point_sql("grid.threshold"), metrics=_METRICS_SELECT)

THRESHOLD_SWEEP_SQL = _RANKED_SQL + "," + _GRID_SQL + """
SELECT run_id, grid, threshold, accuracy, recall, precision, f1, roc_auc, pr_auc, tn_fp_fn_tp FROM sweep
"""


def best_threshold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the accuracy-grid threshold with the highest out-of-fold accuracy."""
    sweep = oof_sweep(run_counts(spark, folder)).where(F.col("grid") == "accuracy")
    return best_by_accuracy(sweep, ["run_id"]).select("run_id", *SWEEP_COLS)


BEST_THRESHOLD_ACCURACY_SQL = _RANKED_SQL + "," + _GRID_SQL + """
SELECT run_id, threshold, accuracy, recall, precision, f1, roc_auc, pr_auc, tn_fp_fn_tp
FROM sweep WHERE grid = 'accuracy'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp + tn DESC, threshold) = 1
"""


def best_threshold_recall(spark: SparkSession, folder: str, min_precision: float = MIN_PRECISION,
                          min_prauc: float = MIN_PRAUC) -> DataFrame:
    """Per run, the recall-grid threshold with the highest recall meeting the floors."""
    sweep = oof_sweep(run_counts(spark, folder)).where(F.col("grid") == "recall")
    return best_by_recall(sweep, ["run_id"], min_precision, min_prauc).select(
        "run_id", *SWEEP_COLS, "guardrails_met")


BEST_THRESHOLD_RECALL_SQL = _RANKED_SQL + "," + _GRID_SQL + """,
f AS (SELECT *, precision >= 0.28 AND pr_auc >= 0.35 AS feasible FROM sweep WHERE grid = 'recall'),
g2 AS (SELECT *, bool_or(feasible) OVER (PARTITION BY run_id) AS guardrails_met FROM f)
SELECT run_id, threshold, accuracy, recall, precision, f1, roc_auc, pr_auc, tn_fp_fn_tp, guardrails_met
FROM g2
QUALIFY row_number() OVER (PARTITION BY run_id
        ORDER BY (feasible OR NOT guardrails_met) DESC, tp DESC, threshold) = 1
"""

# ------------------------------------------------------------ held-out checks

def _test_metrics_at(counts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Test rows of each run scored at that run's chosen threshold (from per-score counts)."""
    test = counts.where(F.col("split") == "test").drop("split")
    at = test.join(chosen.select("run_id", "threshold"), "run_id")
    point = M.counts_at_threshold(at, ["run_id", "threshold"], F.col("threshold"))
    rank = M.ranking_metrics(test, ["run_id"], counted=True).select("run_id", "roc_auc", "pr_auc")
    return point.join(rank, "run_id")


def guardrail_check(spark: SparkSession, folder: str, min_precision: float = MIN_PRECISION,
                    min_prauc: float = MIN_PRAUC) -> DataFrame:
    """Held-out precision and average precision at the recall-chosen threshold, against the floors."""
    counts = run_counts(spark, folder)
    sweep = oof_sweep(counts).where(F.col("grid") == "recall")
    chosen = best_by_recall(sweep, ["run_id"], min_precision, min_prauc)
    test = _test_metrics_at(counts, chosen)
    v = guardrail_violations(F.col("precision"), F.col("pr_auc"), min_precision, min_prauc)
    return test.select("run_id", "threshold", "precision", "pr_auc", v.alias("violations")).withColumn(
        "valid", F.size("violations") == 0)


_TEST_SQL = """,
te AS (SELECT s.*, c.threshold AS thr FROM s JOIN chosen c USING (run_id) WHERE s.split = 'test'),
tp_ AS (SELECT run_id, any_value(thr) AS threshold, count(*) AS n_test, {point} FROM te GROUP BY run_id),
tm AS (SELECT tp_.*, {metrics}, rr.roc_auc, rr.pr_auc, [tn, fp, fn, tp]::BIGINT[] AS tn_fp_fn_tp
       FROM tp_ JOIN (SELECT * FROM r WHERE split = 'test') rr USING (run_id))
""".format(point=_point_sql("thr"), metrics=_METRICS_SELECT)

GUARDRAIL_CHECK_SQL = _RANKED_SQL + "," + _GRID_SQL + """,
f AS (SELECT *, precision >= 0.28 AND pr_auc >= 0.35 AS feasible FROM sweep WHERE grid = 'recall'),
g2 AS (SELECT *, bool_or(feasible) OVER (PARTITION BY run_id) AS gm FROM f),
chosen AS (SELECT run_id, threshold FROM g2 QUALIFY row_number() OVER (PARTITION BY run_id
           ORDER BY (feasible OR NOT gm) DESC, tp DESC, threshold) = 1)
""" + _TEST_SQL + """
SELECT run_id, threshold, precision, pr_auc,
       list_concat(CASE WHEN precision < 0.28 THEN ['precision'] ELSE []::VARCHAR[] END,
                   CASE WHEN pr_auc < 0.35 THEN ['pr_auc'] ELSE []::VARCHAR[] END) AS violations,
       precision >= 0.28 AND pr_auc >= 0.35 AS valid
FROM tm
"""


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's test rows scored once at its out-of-fold accuracy threshold, labelled with the model."""
    counts = run_counts(spark, folder)
    sweep = oof_sweep(counts).where(F.col("grid") == "accuracy")
    chosen = best_by_accuracy(sweep, ["run_id"])
    models = read_table(spark, folder, "model_scores").groupBy("run_id").agg(F.min("model").alias("model"))
    test = _test_metrics_at(counts, chosen).join(models, "run_id")
    return test.select("run_id", "model", "threshold", F.col("n").alias("n_test"),
                       "accuracy", "recall", "precision", "f1", "roc_auc", "pr_auc", "tn_fp_fn_tp")


HOLDOUT_EVALUATION_SQL = _RANKED_SQL + "," + _GRID_SQL + """,
chosen AS (SELECT run_id, threshold FROM sweep WHERE grid = 'accuracy'
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY tp + tn DESC, threshold) = 1)
""" + _TEST_SQL + """,
mdl AS (SELECT run_id, min(model) AS model FROM s GROUP BY run_id)
SELECT run_id, model, threshold, n_test, accuracy, recall, precision, f1, roc_auc, pr_auc, tn_fp_fn_tp
FROM tm JOIN mdl USING (run_id)
"""


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per model family: runs and mean held-out metrics, ordered by model."""
    h = holdout_evaluation(spark, folder)
    return h.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[F.avg(c).alias(c) for c in ("threshold", "accuracy", "recall", "precision", "f1", "roc_auc", "pr_auc")],
    ).orderBy("model")


MODEL_COMPARISON_SQL = "WITH h AS (" + HOLDOUT_EVALUATION_SQL.strip() + """)
SELECT model, count(*) AS n_runs, avg(threshold) AS threshold, avg(accuracy) AS accuracy, avg(recall) AS recall,
       avg(precision) AS precision, avg(f1) AS f1, avg(roc_auc) AS roc_auc, avg(pr_auc) AS pr_auc
FROM h GROUP BY model ORDER BY model
"""

# ------------------------------------------------------------ distributions

def _decile_bin():
    return F.when(F.col("score") >= 1, F.lit(9)).otherwise(F.floor(F.col("score") * 10)).cast("long")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted score against observed churn rate per run, split and score decile."""
    counts = run_counts(spark, folder)
    g = counts.groupBy(*RUN, _decile_bin().alias("bin")).agg(
        F.sum(F.col("p") + F.col("q")).cast("long").alias("n"),
        F.sum(F.col("score") * (F.col("p") + F.col("q"))).alias("_s"), F.sum("p").alias("_p"))
    return g.select(*RUN, "bin", "n", (F.col("_s") / F.col("n")).alias("mean_score"),
                    (F.col("_p") / F.col("n")).alias("observed_rate")).withColumn(
        "gap", F.col("observed_rate") - F.col("mean_score"))


SCORE_CALIBRATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
SELECT run_id, split, CASE WHEN score >= 1 THEN 9 ELSE floor(score * 10) END::BIGINT AS bin,
       count(*) AS n, avg(score) AS mean_score, avg((label = 1)::DOUBLE) AS observed_rate,
       avg((label = 1)::DOUBLE) - avg(score) AS gap
FROM s GROUP BY ALL
"""


def score_drift_psi(spark: SparkSession, folder: str, floor: float = 1e-6) -> DataFrame:
    """Population stability index between each run's out-of-fold and held-out scores."""
    sc = run_counts(spark, folder).withColumn("_n", F.col("p") + F.col("q"))
    is_train, is_test = F.col("split") == "train_val", F.col("split") == "test"
    counts = sc.groupBy("run_id").agg(
        F.sum(F.when(is_train, F.col("_n")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(is_test, F.col("_n")).otherwise(0)).cast("long").alias("n_test"))
    counts = counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    per_bin = sc.groupBy("run_id", _decile_bin().alias("bin")).agg(
        F.sum(F.when(is_train, F.col("_n")).otherwise(0)).alias("e_n"),
        F.sum(F.when(is_test, F.col("_n")).otherwise(0)).alias("a_n"))
    bins = spark.range(0, 10).withColumnRenamed("id", "bin")
    dense = counts.crossJoin(F.broadcast(bins)).join(per_bin, ["run_id", "bin"], "left").fillna(0, ["e_n", "a_n"])
    e = F.greatest(F.col("e_n") / F.col("n_train"), F.lit(floor))
    a = F.greatest(F.col("a_n") / F.col("n_test"), F.lit(floor))
    return dense.groupBy("run_id", "n_train", "n_test").agg(F.sum((a - e) * F.log(a / e)).alias("psi"))


SCORE_DRIFT_PSI_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL),
b AS (SELECT *, CASE WHEN score >= 1 THEN 9 ELSE floor(score * 10) END::BIGINT AS bin FROM s),
c AS (SELECT run_id, count(*) FILTER (WHERE split = 'train_val') AS n_train,
             count(*) FILTER (WHERE split = 'test') AS n_test FROM s GROUP BY run_id
      HAVING n_train > 0 AND n_test > 0),
bins AS (SELECT range AS bin FROM range(0, 10)),
pb AS (SELECT run_id, bin, count(*) FILTER (WHERE split = 'train_val') AS e_n,
              count(*) FILTER (WHERE split = 'test') AS a_n FROM b GROUP BY run_id, bin),
d AS (SELECT c.run_id, c.n_train, c.n_test, bins.bin,
             greatest(coalesce(pb.e_n, 0)::DOUBLE / c.n_train, 1e-6) AS e,
             greatest(coalesce(pb.a_n, 0)::DOUBLE / c.n_test, 1e-6) AS a
      FROM c CROSS JOIN bins LEFT JOIN pb ON pb.run_id = c.run_id AND pb.bin = bins.bin)
SELECT run_id, n_train, n_test, sum((a - e) * ln(a / e)) AS psi FROM d GROUP BY run_id, n_train, n_test
"""


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate score deciles per model and split (rank error at most n / accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = scored_rows(spark, folder)
    g = rows.groupBy("model", "split").agg(F.percentile_approx("score", qs, accuracy).alias("v"))
    return g.select("model", "split", F.posexplode("v").alias("i", "value")).select(
        "model", "split", ((F.col("i") + 1) / F.lit(10.0)).alias("q"), "value")


def binned_roc_auc(spark: SparkSession, folder: str, bins: int = 10000) -> DataFrame:
    """ROC-AUC from scores binned to a fixed grid; pairs in one bin count half.

    The error is at most the share of positive-negative pairs that fall in a
    common bin, so a fine grid keeps it far below 0.005 for probability scores.
    """
    rows = scored_rows(spark, folder)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins)).cast("long")
    g = rows.groupBy(*RUN, b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("q"))
    # At most bins + 1 rows per run and split: a small window.
    w = Window.partitionBy(*RUN).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = g.withColumn("tp", F.sum("p").over(w))
    agg = c.groupBy(*RUN).agg(
        F.sum(F.col("p") + F.col("q")).alias("n"), F.sum("p").alias("_pos"), F.sum("q").alias("_neg"),
        F.sum(F.col("q") * (F.col("tp") - F.col("p") / 2.0)).alias("_s"))
    return agg.select(*RUN, F.col("n").cast("long").alias("n"),
                      F.when((F.col("_pos") > 0) & (F.col("_neg") > 0),
                             F.col("_s") / (F.col("_pos") * F.col("_neg")))
                      .alias("roc_auc_approx"))


def top_risk_rows(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Per run, the k held-out rows with the highest churn probability.

    The row_number filter lets Spark insert a partial per-group limit before
    the shuffle, so even a run holding most rows sends only k rows per task.
    """
    rows = scored_rows(spark, folder).where(F.col("split") == "test")
    w = Window.partitionBy("run_id").orderBy(F.col("score").desc(), F.col("row_key").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k).select(
        "run_id", "rank", "row_key", "score", "label")


TOP_RISK_ROWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND split = 'test')
SELECT run_id, rank, row_key, score, label FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, row_key) AS rank FROM s)
WHERE rank <= 100
"""


def leakage_audit(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Three checks per run: disjoint splits, scores in [0, 1], well-formed folds.

    Violations are reported as rows; with ``strict`` a violation raises.
    """
    df = read_table(spark, folder, "model_scores").dropDuplicates(M.SCORE_KEY)
    per_key = df.groupBy("run_id", "row_key").agg(
        (F.count_if(F.col("split") == "train_val") > 0).alias("in_train"),
        (F.count_if(F.col("split") == "test") > 0).alias("in_test"))
    shared = per_key.groupBy("run_id").agg(F.count_if(F.col("in_train") & F.col("in_test")).alias("disjoint_ids"))
    bad_fold = (((F.col("split") == "train_val") & (F.col("fold").isNull() | ~F.col("fold").between(0, 4)))
                | ((F.col("split") == "test") & F.col("fold").isNotNull()))
    other = df.groupBy("run_id").agg(
        F.count_if(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 1))).alias("scores_in_range"),
        F.count_if(bad_fold).alias("folds_valid"))
    wide = shared.join(other, "run_id")
    out = wide.select("run_id", F.expr(
        "stack(3, 'disjoint_ids', disjoint_ids, 'scores_in_range', scores_in_range, 'folds_valid', folds_valid)"
    ).alias("check", "violations")).select(
        "run_id", "check", (F.col("violations") == 0).alias("passed"), F.col("violations").cast("long"))
    if strict:
        failed = out.where(~F.col("passed")).limit(1).collect()
        if failed:
            raise ValueError(f"leakage check failed: {failed[0].asDict()}")
    return out


LEAKAGE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores),
k AS (SELECT run_id, row_key, bool_or(split = 'train_val') AS tr, bool_or(split = 'test') AS te
      FROM d GROUP BY run_id, row_key),
a AS (SELECT run_id, count(*) FILTER (WHERE tr AND te) AS v FROM k GROUP BY run_id),
b AS (SELECT run_id,
             count(*) FILTER (WHERE score IS NOT NULL AND (score < 0 OR score > 1)) AS r,
             count(*) FILTER (WHERE (split = 'train_val' AND (fold IS NULL OR fold < 0 OR fold > 4))
                                 OR (split = 'test' AND fold IS NOT NULL)) AS f
      FROM d GROUP BY run_id)
SELECT run_id, 'disjoint_ids' AS "check", v = 0 AS passed, v::BIGINT AS violations FROM a
UNION ALL SELECT run_id, 'scores_in_range', r = 0, r::BIGINT FROM b
UNION ALL SELECT run_id, 'folds_valid', f = 0, f::BIGINT FROM b
"""


def lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative gains and lift of each run's held-out rows, by score decile (highest scores first).

    Rows are taken in descending score order; a group of tied scores belongs
    to the decile in which its last row falls, ceil(10 * rows so far / rows).
    Per run and decile: rows, churners, churn rate, lift against the run's
    overall rate, and the cumulative share of all churners captured.
    """
    counts = run_counts(spark, folder).where(F.col("split") == "test").drop("split")
    bucket = F.lit(M.RANK_BUCKETS - 1) - F.least(
        F.greatest(F.floor(F.col("score") * M.RANK_BUCKETS), F.lit(0)), F.lit(M.RANK_BUCKETS - 1))
    cum = bucketed_cumsum(counts.withColumn("n", F.col("p") + F.col("q")), ["run_id"], bucket,
                          [F.col("score").desc()], ["n"])
    tot = counts.groupBy("run_id").agg(F.sum(F.col("p") + F.col("q")).alias("_n"), F.sum("p").alias("_p"))
    dec = cum.join(tot, "run_id").withColumn("decile", F.ceil(F.lit(10) * F.col("cum_n") / F.col("_n")).cast("long"))
    g = dec.groupBy("run_id", "decile").agg(F.sum("n").cast("long").alias("n"), F.sum("p").cast("long").alias("churners"),
                                            F.first("_n").alias("_n"), F.first("_p").alias("_p"))
    w = Window.partitionBy("run_id").orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("churners") / F.col("n")
    # At most ten rows per run: the window is tiny.
    return g.select("run_id", "decile", "n", "churners", rate.alias("churn_rate"),
                    F.try_divide(rate, F.col("_p") / F.col("_n")).alias("lift"),
                    F.try_divide(F.sum("churners").over(w), F.col("_p")).alias("cum_capture"))


LIFT_BY_DECILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND split = 'test'),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS p, count(*) AS n FROM s GROUP BY run_id, score),
c AS (SELECT *, sum(n) OVER (PARTITION BY run_id ORDER BY score DESC) AS cum_n,
             sum(n) OVER (PARTITION BY run_id) AS tot_n, sum(p) OVER (PARTITION BY run_id) AS tot_p FROM g),
d AS (SELECT run_id, ceil(10 * cum_n / tot_n)::BIGINT AS decile, sum(n)::BIGINT AS n, sum(p)::BIGINT AS churners,
             any_value(tot_n) AS tot_n, any_value(tot_p) AS tot_p FROM c GROUP BY ALL)
SELECT run_id, decile, n, churners, churners / n AS churn_rate,
       CASE WHEN tot_p > 0 THEN (churners / n) / (tot_p / tot_n) END AS lift,
       CASE WHEN tot_p > 0 THEN sum(churners) OVER (PARTITION BY run_id ORDER BY decile) / tot_p END AS cum_capture
FROM d
"""
