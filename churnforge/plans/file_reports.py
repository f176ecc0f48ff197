"""File round trips and the incremental merge of export batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS
from churnforge.operators.clean import row_id_column
from churnforge.plans.score_reports import SWEEP_COLS, oof_sweep, run_counts
from churnforge.session import scratch_dir
from churnforge.sources.files import differences, read_csv, read_json, write_csv, write_json
from churnforge.sources.tables import read_subscribers


def sweep_file_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each run's threshold sweep as header CSV and as JSON lines; read both back and compare."""
    sweep = oof_sweep(run_counts(spark, folder)).select("run_id", "grid", *SWEEP_COLS)
    out = out or scratch_dir(spark, f"sweep_export-{uuid.uuid4().hex[:12]}")
    written = sweep.persist()
    write_csv(written, f"{out}/csv")
    write_json(written, f"{out}/json")
    schema = written.schema
    from_csv = read_csv(spark, f"{out}/csv", schema)
    from_json = read_json(spark, f"{out}/json", schema)
    bad = differences(written, from_csv) + differences(written, from_json)
    if bad:
        raise ValueError(f"sweep files differ from the written rows in {bad} rows")
    return from_csv


# ---------------------------------------------------------------- incremental merge

#: Most rows, or so, that one task of a merge groups.
GROUP_ROWS = 500_000
MERGE_STATS = ["first_extract_id", "last_extract_id", "first_received_at", "last_received_at", "n_copies"]


def _batches(spark: SparkSession, target: str) -> DataFrame | None:
    """All committed batches of the target table; None if there is none yet.

    Only folders with a success marker count: what a stopped write left behind is not read.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [str(s.getPath().getParent().toString()) for s in found]
    return spark.read.parquet(*folders) if folders else None


def _grouped(rows: DataFrame, *keys: str) -> GroupedData:
    """Groups dealt out before they are summed up, at most about GROUP_ROWS rows to a task.

    Hardly any rows of one input file belong together, so summing up each file first would hold nearly all of it in memory.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // GROUP_ROWS)
    return rows.repartition(parts, *keys).groupBy(*keys)


def merge_batches(spark: SparkSession, target: str, rows: DataFrame) -> None:
    """Add snapshot rows to the target table, each extract_id as a batch of its own.

    A batch is stored as one row for each record it holds, with the record's sightings.
    Rows and ledger are the same files, committed at once: batches whose extract_id is
    there already are left out, so rerunning one, or restarting after a stop, changes
    nothing. A merge costs as much as its new rows, whatever the size of the table.
    """
    done = _batches(spark, target)
    if done is not None:
        ids = done.select(F.col("extract_id").alias("merged_id")).distinct()
        rows = rows.join(ids, F.col("extract_id").eqNullSafe(F.col("merged_id")), "left_anti")
    _grouped(rows.withColumn("row_id", row_id_column()), "extract_id", "row_id").agg(
        *[F.any_value(c).alias(c) for c in DATA_COLS],
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_copies")).write.parquet(f"{target}/batch={uuid.uuid4().hex}")


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """One row for each distinct record of all merged batches, with its first and last sighting."""
    return _grouped(_batches(spark, target), "row_id").agg(
        *[F.any_value(c).alias(c) for c in DATA_COLS],
        F.min("extract_id").alias("first_extract_id"), F.max("extract_id").alias("last_extract_id"),
        F.min("first_received_at").alias("first_received_at"), F.max("last_received_at").alias("last_received_at"),
        F.sum("n_copies").alias("n_copies"))


def incremental_snapshot_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all export batches that a persistent table of distinct records does not hold yet."""
    target = target or scratch_dir(spark, f"snapshot_merge-{uuid.uuid4().hex[:12]}")
    merge_batches(spark, target, read_subscribers(spark, folder).select(*DATA_COLS, "extract_id", "received_at"))
    return current_table(spark, target).select(*DATA_COLS, *MERGE_STATS)


INCREMENTAL_SNAPSHOT_MERGE_SQL = """
WITH sub AS (SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("V8", "V10", "V11", "V13", "V14", "V16", "V17", "V19")
) + """) FROM subscriber_snapshots)
SELECT """ + ", ".join(DATA_COLS) + """, min(extract_id) AS first_extract_id, max(extract_id) AS last_extract_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS n_copies
FROM sub GROUP BY ALL
"""
