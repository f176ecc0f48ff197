"""Holdout and folds: exact quotas, hash reproducibility, independence from layout."""

import pytest
from pyspark.sql import functions as F

from churnforge.operators.ranking import with_least_hashes
from churnforge.operators.split import class_quotas, stratified_kfold, stratified_split
from churnforge.plans import split_reports as S
from oracle import assert_same


def test_quotas():
    assert class_quotas({0: 2832, 1: 706}, "0.2") == {0: 567, 1: 141}
    assert class_quotas({0: 80, 1: 20}, "0.2") == {0: 16, 1: 4}


def test_hash_matches_known_digest(spark):
    got = spark.range(1).select(F.md5(F.lit("42:split:1")).alias("h")).first().h
    assert got == "167c39852a1c6b5f5d84f21435eef7fb"


def _toy(spark, n0, n1, parts):
    rows = [(f"id{i}", 0) for i in range(n0)] + [(f"id{n0 + i}", 1) for i in range(n1)]
    return spark.createDataFrame(rows, "row_id string, label long").repartition(parts)


def test_split_and_fold_sizes(spark):
    df = _toy(spark, 2832, 706, 7)
    s = stratified_split(df, "label", "0.2", 42)
    counts = {(r.label, r.split): r["count"] for r in s.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == 567 and counts[(1, "test")] == 141
    train = s.where("split = 'train_val'")
    f = stratified_kfold(train, "label", 5, 42)
    sizes = {(r.label, r.fold): r["count"] for r in f.groupBy("label", "fold").count().collect()}
    assert sorted({sizes[(0, k)] for k in range(5)}) == [453]
    assert sorted({sizes[(1, k)] for k in range(5)}) == [113]


def test_membership_independent_of_layout(spark):
    a = stratified_split(_toy(spark, 500, 120, 3), "label", "0.2", 42).where("split = 'test'")
    b = stratified_split(_toy(spark, 500, 120, 11).orderBy(F.rand(7)), "label", "0.2", 42).where("split = 'test'")
    assert a.select("row_id").exceptAll(b.select("row_id")).count() == 0


def test_seed_changes_membership(spark):
    a = stratified_split(_toy(spark, 300, 100, 2), "label", "0.2", 42).where("split = 'test'")
    b = stratified_split(_toy(spark, 300, 100, 2), "label", "0.2", 7).where("split = 'test'")
    assert a.select("row_id").exceptAll(b.select("row_id")).count() > 0


@pytest.mark.parametrize("name", ["split_summary", "class_weights", "candidate_features", "evaluation_grid",
                                  "imputation_values", "one_hot_levels", "scaling_stats"])
def test_against_reference_sql(spark, sf01, name):
    assert_same(getattr(S, name)(spark, sf01), getattr(S, name.upper() + "_SQL"), sf01)


def test_split_query_laws(spark, sf01):
    s = S.stratified_split_query(spark, sf01)
    summary = {r.split: r.n_rows for r in S.split_summary(spark, sf01).collect()}
    got = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert got == summary
    folds = S.stratified_kfold_query(spark, sf01)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == summary["train_val"]


def test_design_matrix_laws(spark, sf01):
    m = S.tree_design_matrix(spark, sf01)
    levels = S.one_hot_levels(spark, sf01).groupBy("column").count().collect()
    n_v1 = next(r["count"] for r in levels if r.column == "V1")
    n_v3 = next(r["count"] for r in levels if r.column == "V3")
    bad = m.where(
        (F.aggregate(F.slice("features", 1, n_v1), F.lit(0.0), lambda a, x: a + x) != 1)
        | (F.aggregate(F.slice("features", n_v1 + 1, n_v3), F.lit(0.0), lambda a, x: a + x) != 1)).count()
    assert bad == 0
    lin = S.linear_design_matrix(spark, sf01).select(F.size("features").alias("n")).distinct().collect()
    assert len(lin) == 1


def test_model_base_write_round_trip(spark, sf01):
    df = S.model_base_write(spark, sf01)
    assert df.select("row_id").distinct().count() == df.count()
    assert "V4" not in df.columns and "V10" not in df.columns


def test_few_rows_are_left_to_sort_for_the_least_hashes(spark):
    df = spark.range(0, 40_000, 1, 8).withColumn("h", F.xxhash64("id")).persist()
    left = with_least_hashes(df, F.col("h"), 500)
    assert 500 <= left.count() < 600
    assert left.orderBy("h").limit(500).collect() == df.orderBy("h").limit(500).collect()
    assert with_least_hashes(df, F.col("h"), 50_000).count() == 40_000
