"""Profiling and cleaning reports against the reference SQL, plus null-handling cases."""

import pytest

from churnforge.operators.clean import distinct_records, with_row_id
from churnforge.plans import profile_reports as P
from oracle import assert_same

NAMES = ["deduplicate", "missing_summary", "cardinality_profile", "numeric_describe", "target_distribution",
         "duplicate_audit", "pair_correlation", "redundancy_prune", "cleaning_report", "column_groups",
         "identifier_collisions", "churn_rate_by_segment", "support_calls_churn_curve", "duplicate_label_skew",
         "late_extract_report"]


@pytest.mark.parametrize("name", NAMES)
def test_against_reference_sql(spark, sf01, name):
    assert_same(getattr(P, name)(spark, sf01), getattr(P, name.upper() + "_SQL"), sf01)


@pytest.mark.parametrize("name", ["deduplicate", "missing_summary", "duplicate_audit", "numeric_describe"])
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), getattr(P, name.upper() + "_SQL"), odd_dir)


def test_duplicates_with_null_and_other_id(spark):
    rows = [(1, None, 5), (1, None, 5), (2, None, 5)]
    df = spark.createDataFrame(rows, "V4 long, V3 long, V2 long")
    d = distinct_records(df, ["V4", "V3", "V2"])
    assert d.count() == 2
    ids = {r.row_id for r in with_row_id(d, ["V4", "V3", "V2"]).collect()}
    assert len(ids) == 2


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r.column: r.n_unique for r in P.missing_summary(spark, sf01).collect()}
    for r in P.approx_distinct_profile(spark, sf01).collect():
        assert abs(r.n_unique_approx - exact[r.column]) <= 0.05 * max(exact[r.column], 1)
