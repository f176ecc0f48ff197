"""Model fitting on rows built here with a planted signal, checked against brute force or properties."""

import numpy as np
import pytest
from churnforge.operators.metrics import ranking_metrics
from churnforge.plans import model_reports
from churnforge.plans.model_reports import _vectorised, rfe_path, top_importances, tree_estimator


def _planted(spark, n=1500, d=4, seed=3, parts=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    logit = 2.0 * x[:, 0] - 1.5 * x[:, 1] + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(f"r{i}", [float(v) for v in x[i]], float(y[i]), int(i % 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id string, features array<double>, label double, fold long")
    return df.repartition(parts), x, y


def _newton_single_machine(x, y, C):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.ones_like(w)
    reg[-1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        g = C * xb.T @ (p - y) + reg * w
        h = C * (xb * (p * (1 - p))[:, None]).T @ xb + np.diag(reg)
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_elimination_equals_refits_from_scratch_in_few_passes(spark, monkeypatch):
    df, x, y = _planted(spark, d=7)
    fits = []
    fit = model_reports.fit_blocks
    monkeypatch.setattr(model_reports, "fit_blocks", lambda *args, **options: fits.append(fit(*args, **options)) or fits[-1])
    keep = list(range(7))
    while len(keep) > 2:
        keep.pop(int(np.argmin(np.abs(_newton_single_machine(x[:, keep], y, 1.0)[:-1]))))
    assert rfe_path(df.persist(), [f"c{i}" for i in range(7)], 2) == keep
    assert len(fits) == 5 and all(model.iterations <= 2 for model in fits[1:])


def test_trees_keep_leaves_of_unequal_share(spark):
    rows = [([float(g)], float(i < (10 if g == 0 else 40))) for g in (0, 1) for i in range(100)]
    df = _vectorised(spark.createDataFrame(rows, "features array<double>, label double"))
    scores = {round(r.score, 9) for r in tree_estimator().fit(df).transform(df).collect()}
    assert scores == {0.1, 0.4}


def test_importances_rank_unused_columns_last_where_they_count():
    rated, names = [0.0, 0.3, 0.0, 0.7], ["d", "c", "b", "a"]
    assert [n for _, n, _ in top_importances(rated, names, 3)] == ["a", "c"]
    assert [n for _, n, _ in top_importances(rated, names, 3, zeros=True)] == ["a", "c", "b"]
