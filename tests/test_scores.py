"""Score-table metrics: hand-sized cases with exact answers, and the reference SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from churnforge.operators import metrics as M
from churnforge.plans import score_reports as S
from oracle import assert_same


def _scored(spark, labels, scores):
    return spark.createDataFrame([(0, i, y, s) for i, (y, s) in enumerate(zip(labels, scores))],
                                 "g long, k long, label long, score double")


def test_tied_scores_rank_metrics(spark):
    df = _scored(spark, [1, 0, 1, 0, 1], [.8, .8, .5, .5, .2])
    r = M.ranking_metrics(df, ["g"]).first()
    assert r.roc_auc == pytest.approx(1 / 3)
    assert r.pr_auc == pytest.approx(8 / 15)
    m = M.metrics_at_threshold(df, ["g"], 0.5).first()
    assert list(m.tn_fp_fn_tp) == [0, 2, 1, 2]


def test_nothing_predicted_positive(spark):
    df = _scored(spark, [1, 0, 1, 0, 1], [.8, .8, .5, .5, .2])
    m = M.metrics_at_threshold(df, ["g"], 0.9).first()
    assert list(m.tn_fp_fn_tp) == [2, 0, 3, 0]
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_single_class_gives_null_auc_and_zero_ap(spark):
    r = M.ranking_metrics(_scored(spark, [0, 0, 0], [.1, .2, .3]), ["g"]).first()
    assert r.roc_auc is None and r.pr_auc == 0.0


def _grid_sweep(spark, labels, scores, grid):
    df = _scored(spark, labels, scores)
    lo, hi = min(grid), max(grid)
    sweep = M.threshold_sweep(df, ["g"], {"g": (lo, hi)}).where(F.col("threshold").isin([m / 100 for m in grid]))
    rank = M.ranking_metrics(df, ["g"]).select("g", "roc_auc", "pr_auc")
    return sweep.join(rank, "g")


def test_grid_uses_the_stored_doubles(spark):
    # 0.29 * 100 is 28.999..., so flooring would put it below the 0.29 threshold.
    df = _scored(spark, [1, 0], [0.29, 0.28])
    sweep = M.threshold_sweep(df, ["g"], {"g": (28, 30)}).collect()
    tp = {round(r.threshold, 2): r.tp for r in sweep}
    assert tp == {0.28: 1, 0.29: 1, 0.3: 0}


@pytest.mark.parametrize("name", ["roc_auc", "average_precision", "threshold_metrics", "threshold_sweep",
                                  "best_threshold_accuracy", "best_threshold_recall", "guardrail_check",
                                  "holdout_evaluation", "model_comparison", "score_calibration", "score_drift_psi",
                                  "top_risk_rows", "leakage_audit", "score_and_classify", "lift_by_decile"])
def test_against_reference_sql(spark, sf01, name):
    assert_same(getattr(S, name)(spark, sf01), getattr(S, name.upper() + "_SQL"), sf01)


def test_odd_tables(spark, odd_dir):
    assert_same(S.best_threshold_recall(spark, odd_dir), S.BEST_THRESHOLD_RECALL_SQL, odd_dir)
    assert_same(S.leakage_audit(spark, odd_dir), S.LEAKAGE_AUDIT_SQL, odd_dir)


def test_approximations_within_bounds(spark, sf01):
    exact = {(r.run_id, r.split): r.roc_auc for r in S.roc_auc(spark, sf01).collect()}
    for r in S.binned_roc_auc(spark, sf01).collect():
        assert abs(r.roc_auc_approx - exact[(r.run_id, r.split)]) <= 0.005
    q = S.approx_score_quantiles(spark, sf01).collect()
    assert len(q) == 9 * len({(r.model, r.split) for r in q})


def test_psi_non_negative(spark, sf01):
    assert all(r.psi >= 0 for r in S.score_drift_psi(spark, sf01).collect())


def test_rows_without_a_usable_score_are_left_out(spark):
    rows = [(1, "test", i, score) for i, score in enumerate([0.5, None, float("nan"), 0.5])] + [(1, "test", 0, 0.5)]
    found = M.scored(spark.createDataFrame(rows, "run_id long, split string, row_key long, score double"))
    assert sorted(r.row_key for r in found.collect()) == [0, 3]
