"""Candidate features and fitted encodings on small rows built here (odd values included)."""

import math

import pytest
from churnforge.operators.preprocess import fit_encoding

BANDS = "V2 long, V8 double, V9 long, V11 double, V12 long, V14 double, V15 long, V17 double, V18 long, V20 long"


def test_imputation_scaling_and_unseen_level(spark):
    train = spark.createDataFrame([(2.0, 1.0, 1.0, 5.0), (2.0, 2.0, 3.0, 5.0), (1.0, 4.0, None, 5.0),
                                   (1.0, 10.0, None, 5.0)], "n double, x double, y double, c double")
    enc = fit_encoding(train, ["n"], ["x", "y", "c"], scaled=True)
    assert enc.modes["n"] == 1.0
    assert enc.medians["x"] == pytest.approx(3.0)
    assert enc.scale_of("c") == 1.0
    test = spark.createDataFrame([(7.0, 3.0, 1.0, 5.0)], "n double, x double, y double, c double")
    f = enc.transform(test).first().features
    assert f[:2] == [0.0, 0.0]          # level 7 was never seen in fitting
    assert f[-1] == 0.0                 # constant column scales by 1
    y_scaled = enc.transform(train).select("features").collect()
    ys = [row.features[3] for row in y_scaled]
    # y is filled with its median 2.0, so its values are 1, 3, 2, 2: mean 2, population std sqrt(0.5).
    assert ys[0] == pytest.approx(-1 / math.sqrt(0.5)) and ys[2] == pytest.approx(0.0)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (1.0,), (1.0,)], "n double")
    assert fit_encoding(df, ["n"], [], scaled=False).modes["n"] == 1.0


def test_all_missing_column_is_dropped(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, z double")
    enc = fit_encoding(df, [], ["x", "z"], scaled=True)
    assert enc.feature_names() == ["numeric__x"]
