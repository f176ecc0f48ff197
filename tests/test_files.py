"""File round trips and the incremental merge."""

import pathlib
import tempfile

from pyspark.sql import functions as F

from churnforge.plans import file_reports as FR
from churnforge.sources.files import differences, read_csv, read_json, write_csv, write_json
from oracle import assert_same


def test_csv_json_round_trip_keeps_doubles_and_arrays(spark):
    base = tempfile.mkdtemp(prefix="files-test-")
    df = spark.createDataFrame([(1, 0.1 + 0.2, [12, 3, 4, 5]), (2, 1e-17, [0, 0, 0, 0]), (3, None, None)],
                               "k long, x double, m array<long>")
    write_csv(df, f"{base}/csv")
    write_json(df, f"{base}/json")
    assert differences(df, read_csv(spark, f"{base}/csv", df.schema)) == 0
    assert differences(df, read_json(spark, f"{base}/json", df.schema)) == 0


def test_merge_survives_stops_and_reruns(spark, sf01):
    target = tempfile.mkdtemp(prefix="merge-test-")
    snaps = spark.read.parquet(f"{sf01}/subscriber_snapshots.parquet")
    early = snaps.where(F.col("extract_id") < 10000100)
    FR.merge_batches(spark, target, early)
    # A write that stopped before its commit: files without a success marker.
    FR.merge_batches(spark, f"{target}/other", snaps)
    stopped = next(pathlib.Path(f"{target}/other").glob("batch=*"))
    (stopped / "_SUCCESS").unlink()
    stopped.rename(f"{target}/batch=stopped")
    out = FR.incremental_snapshot_merge(spark, sf01, target=target)
    assert_same(out, FR.INCREMENTAL_SNAPSHOT_MERGE_SQL, sf01)
    before = FR.current_table(spark, target)
    FR.merge_batches(spark, target, early)
    assert differences(before, FR.current_table(spark, target)) == 0


def test_merge_deals_rows_out_before_it_groups_them(spark, monkeypatch):
    monkeypatch.setattr(FR, "GROUP_ROWS", 100)
    counted = FR._grouped(spark.range(3000).select((F.col("id") % 1500).alias("k")), "k").count()
    assert counted.rdd.getNumPartitions() == 31
    assert counted.where("count = 2").count() == 1500
