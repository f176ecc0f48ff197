"""Edges of cleaning and scaling: session time zones and constant columns."""

from churnforge.operators.preprocess import Encoding
from churnforge.plans import profile_reports


def test_constant_column_has_scale_one():
    encoding = Encoding([], ["x", "y"], {}, {}, {"x": 0.1, "y": 2.0}, {"x": 0.1, "y": 2.0}, {"x": 1.4e-17, "y": 0.5})
    assert encoding.scale_of("x") == 1.0 and encoding.scale_of("y") == 0.5


def test_late_rows_do_not_depend_on_the_session_time_zone(spark, sf001):
    late = lambda: sorted((str(r.extract_date), r.n_late) for r in profile_reports.late_extract_report(spark, sf001).collect())
    before, zone = late(), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert late() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
