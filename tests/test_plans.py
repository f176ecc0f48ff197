"""Physical-plan checks: relational reports stay in the JVM and no rank or metric plan funnels rows into one partition."""

import pytest

from churnforge.operators.clean import features_target
from churnforge.plans import profile_reports as P
from churnforge.plans import score_reports as S
from churnforge.plans import split_reports as SP

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [P.deduplicate, P.missing_summary, P.numeric_describe, P.duplicate_audit,
                                SP.stratified_split_query, SP.candidate_features, SP.linear_design_matrix,
                                S.roc_auc, S.threshold_sweep, S.holdout_evaluation, S.top_risk_rows])
def test_no_python_in_relational_plans(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("fn", [P.deduplicate, P.numeric_describe, SP.stratified_split_query,
                                SP.stratified_kfold_query, S.roc_auc, S.top_risk_rows])
def test_no_single_partition_exchange(spark, sf01, fn):
    assert "SinglePartition" not in _plan(fn(spark, sf01))


def test_scan_reads_only_needed_columns(spark, sf01):
    from churnforge.operators.metrics import score_counts
    plan = _plan(score_counts(S.scored_rows(spark, sf01), ["run_id", "split"]))
    assert "ReadSchema" in plan and "scored_at" not in plan and "model:" not in plan


def test_features_target(spark):
    df = spark.createDataFrame([("a", 1, 2.0, 1)], "row_id string, V1 long, V8 double, Y long")
    assert features_target(df, "Y").columns == ["row_id", "V1", "V8", "Y"]
    with pytest.raises(KeyError):
        features_target(df.drop("Y"), "Y")
