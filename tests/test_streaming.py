"""Streaming jobs on small landing folders built here: same result as batch, and restarts repeat nothing."""

import datetime as dt
import tempfile


from churnforge.streaming import jobs

COLS = ", ".join([f"V{i} {'double' if i in (8, 10, 11, 13, 14, 16, 17, 19) else 'long'}" for i in range(1, 21)])
SCHEMA = COLS + ", Y long, extract_id long, extract_date date, received_at timestamp"


def _row(v1, y, extract, day, hour):
    vals = [v1] + [1] * 6 + [1.0, 1, 1.0, 1.0, 1, 1.0, 1.0, 1, 1.0, 1.0, 1, 1.0, 1]
    return tuple(vals) + (y, extract, dt.date(2026, 1, day), dt.datetime(2026, 1, day, hour))


def test_dedup_keeps_first_arrival_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    batches = [[_row(1, 0, 10, 1, 1), _row(2, 1, 10, 1, 2)],
               [_row(1, 0, 11, 2, 3), _row(3, 0, 11, 2, 4)],
               [_row(2, 1, 12, 3, 5)]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    out = jobs.snapshot_dedup(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    got = {r.V1: (r.first_extract_id, r.first_received_at.day) for r in out.collect()}
    assert got == {1: (10, 1), 2: (10, 1), 3: (11, 2)}
    again = jobs.snapshot_dedup(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    assert again.count() == 3


def test_score_monitor_counts_late_copies_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    schema = "run_id long, model string, row_key long, split string, fold long, label long, score double, scored_at timestamp"
    t = dt.datetime(2026, 3, 1, 10)
    first = [(1, "RF", 1, "test", None, 1, 0.9, t), (1, "RF", 2, "test", None, 0, 0.7, t), (1, "RF", 3, "test", None, 0, None, t)]
    late = [(1, "RF", 1, "test", None, 1, 0.9, t)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{base}/landing/part=a")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{base}/landing/part=b")
    out = jobs.score_monitor(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt", files_per_trigger=1).first()
    assert (out.n, out.predicted_positive, out.actual_positive, out.accuracy) == (2, 2, 1, 0.5)


def test_dedup_picks_up_only_new_files_after_a_stop(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    first = [_row(1, 0, 10, 1, 1), _row(2, 1, 10, 1, 2)]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part=0")
    assert jobs.snapshot_dedup(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt").count() == 2
    # A later file repeats record 1 and brings record 4; the stream resumes from its checkpoint.
    later = [_row(1, 0, 11, 2, 3), _row(4, 1, 11, 2, 4)]
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part=1")
    out = jobs.snapshot_dedup(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    got = {r.V1: r.first_extract_id for r in out.collect()}
    assert got == {1: 10, 2: 10, 4: 11}


def test_export_ingest_skips_files_already_ingested(spark):
    from churnforge.functions.columns import DATA_COLS
    base = tempfile.mkdtemp(prefix="stream-test-")
    header = ",".join(DATA_COLS)
    good = "49,113,647,3007297272,0,1,11,237.8,109,40.43,246.9,107,20.99,225.2,112,10.13,9.9,4,2.67,1,1"
    schema = "file_name string, line_no long, line string"
    spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, good)], schema).coalesce(1) \
        .write.parquet(f"{base}/landing/part=0")
    assert jobs.export_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt").count() == 1
    # The same file delivered again, next to a new one.
    spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, good), ("b.csv", 1, header), ("b.csv", 2, good)],
                          schema).coalesce(1).write.parquet(f"{base}/landing/part=1")
    out = jobs.export_ingest(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    assert sorted((r.file_name, r.line_no) for r in out.collect()) == [("a.csv", 2), ("b.csv", 2)]


def test_dedup_does_not_read_earlier_records_again(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-test-")
    for i, rows in enumerate([[_row(1, 0, 10, 1, 1), _row(1, 0, 9, 1, 1)], [_row(1, 0, 11, 2, 3), _row(2, 1, 11, 2, 4)]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    read, limits = jobs.read_epochs, []
    monkeypatch.setattr(jobs, "read_epochs", lambda *args, before=None: limits.append(before) or read(*args, before=before))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    out = jobs.snapshot_dedup(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    assert {r.V1: r.first_extract_id for r in out.collect()} == {1: 9, 2: 11}
    assert limits == [None]  # the result only
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_profile_compares_late_rows_with_their_own_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    first = [_row(1, 0, 10, 1, 1), _row(2, 1, 10, 1, 2), _row(5, 1, 9, 1, 2)]
    later = [_row(1, 0, 11, 2, 3), _row(3, 0, 11, 2, 4), _row(1, 0, 10, 1, 1), _row(4, 0, 10, 1, 1)]
    for i, rows in enumerate([first, later]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    out = jobs.extract_profile(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt", files_per_trigger=1)
    assert {r.extract_id: (r.n_rows, r.n_records) for r in out.collect()} == {9: (1, 1), 10: (4, 3), 11: (2, 2)}
    pairs = spark.createDataFrame([(9, "a"), (10, "a"), (10, "b"), (12, "a")], "extract_id long, row_id string")
    compared = jobs.of_same_extracts(pairs, spark.createDataFrame(later, SCHEMA))
    assert sorted(map(tuple, compared.collect())) == [(10, "a"), (10, "b")]
