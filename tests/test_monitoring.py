"""Input drift and calibrated scores: reference SQL, a brute-force curve and the laws of both."""

import datetime

import pytest
from pyspark.sql import functions as F

from churnforge.plans import calibration, drift_reports
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_drift_against_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(drift_reports.input_drift_by_month(spark, folder), drift_reports.INPUT_DRIFT_BY_MONTH_SQL, folder)


def test_drift_of_moved_missing_and_equal_columns(spark):
    jan, feb = datetime.date(2026, 1, 1), datetime.date(2026, 2, 1)
    rows = [(jan, 1, 1.0, 5.0), (jan, 2, 2.0, None), (feb, 3, 1.0, None), (feb, 3, 2.0, None)]
    records = spark.createDataFrame(rows, "month date, kind long, same double, gone double")
    found = {r.column: (r.n, r.missing_share, r.distance) for r in drift_reports.input_drift(records, ["kind"], ["same", "gone"]).collect()}
    assert found == {"kind": (2, 0.0, 1.0), "same": (2, 0.0, 0.0), "gone": (2, 1.0, None)}


def _isotonic(points):
    """Best rising fit of (score, n, positive): the largest over starts of the least mean up to any end."""
    mean = lambda a, b: sum(p[2] for p in points[a : b + 1]) / sum(p[1] for p in points[a : b + 1])
    return [max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))]


def test_curve_equals_brute_force(spark):
    points = [(i / 40, 1 + i % 3, (i * 7 % 5) * (1 + i % 3) // 4) for i in range(41)]
    counts = spark.createDataFrame([(1, s, p, n - p) for s, n, p in points], "run_id long, score double, p long, q long")
    pools = calibration.calibration_curves(counts).first().pools
    got = [next(x.share for x in pools if x.low <= s <= x.high) for s, _, _ in points]
    assert got == pytest.approx(_isotonic(points))


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_calibration_keeps_rows_and_order(spark, request, which):
    folder = request.getfixturevalue(which)
    found = calibration.calibrated_scores(spark, folder).persist()
    rows = calibration.scored_rows(spark, folder)
    learned = rows.where("split = 'train_val'").select("run_id").distinct()
    assert found.count() == rows.where("split = 'test'").join(learned, "run_id", "left_semi").count()
    assert found.where("calibrated is null or not calibrated between 0 and 1").count() == 0
    by_score = found.groupBy("run_id", "score").agg(F.min("calibrated").alias("low"), F.max("calibrated").alias("high"))
    before = F.expr("lag(high) over (partition by run_id order by score)")
    assert by_score.withColumn("before", before).where("low < before or low < high").count() == 0
