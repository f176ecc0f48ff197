"""Structured Streaming jobs over landing folders of parquet files.

Each job reads its landing folder with ``readStream`` (a bounded number of
files per micro-batch), processes every micro-batch in ``foreachBatch`` with
the same operators as the batch jobs, and keeps its progress in a checkpoint
folder. Outputs are written per epoch (see ``epochs``), so a stop at any
point followed by a restart neither loses nor repeats rows; the final result
is read back from the written epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnforge.functions.columns import DATA_COLS, DOUBLE_COLS, with_nan_as_null
from churnforge.operators.clean import row_id_column
from churnforge.sources.exports import parse_lines
from churnforge.streaming.epochs import read_epochs, run_available, state_on_disk, write_epoch


def _source(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    schema = spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


# ---------------------------------------------------------------- snapshot dedup

def snapshot_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """Emit each distinct record once, with its first arrival, as the snapshots stream in.

    Files arrive in received_at order. Within a micro-batch the earliest
    received_at (smallest extract_id on ties) wins; a record seen in an
    earlier micro-batch is never emitted again, so late copies are neither
    dropped nor repeated. The records seen so far are the stream's state: a
    micro-batch moves and looks up its own records only, however many came before.
    """
    records = f"{out}/records"
    types = {f.name: f.dataType for f in spark.read.parquet(landing).schema.fields}
    schema = T.StructType([T.StructField("row_id", T.StringType())]
                          + [T.StructField(c, types[c]) for c in DATA_COLS]
                          + [T.StructField("first_received_at", T.TimestampType()),
                             T.StructField("first_extract_id", T.LongType())])
    # The current time is the same for a whole micro-batch, also when it is replayed.
    rows = with_nan_as_null(_source(spark, landing, files_per_trigger)).withColumn("_batch", F.current_timestamp())
    seen = rows.groupBy(*DATA_COLS).agg(F.min(F.struct("received_at", "extract_id")).alias("_first"),
                                        F.min("_batch").alias("_since"), F.max("_batch").alias("_batch"))

    def batch(df: DataFrame, epoch: int) -> None:
        new = df.where(F.col("_since") == F.col("_batch"))
        write_epoch(new.select(row_id_column().alias("row_id"), *DATA_COLS, F.col("_first.received_at").alias("first_received_at"),
                               F.col("_first.extract_id").alias("first_extract_id")), records, epoch)

    with state_on_disk(spark):
        run_available(seen.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint))
    return read_epochs(spark, records, schema).select(*DATA_COLS, "first_received_at", "first_extract_id")


# ---------------------------------------------------------------- extract profile

GAP_COLS = ["V3", "V10", "V14", "V15", "V19"]


def of_same_extracts(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs whose export batch occurs in rows."""
    return pairs.join(F.broadcast(rows.select("extract_id").distinct()), "extract_id", "left_semi")


def extract_profile(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    files_per_trigger: int = 4) -> DataFrame:
    """Per export batch: rows, distinct records, churn share and nulls in the gap columns.

    Late rows update their own batch: partial counts are added per epoch and
    distinct (batch, record) pairs are kept once across epochs. Only earlier pairs
    of the batches that a micro-batch has rows of are compared with it.
    """
    partial_schema = T.StructType(
        [T.StructField("extract_id", T.LongType()), T.StructField("extract_date", T.DateType()),
         T.StructField("n_rows", T.LongType()), T.StructField("n_churn", T.LongType())]
        + [T.StructField(f"null_{c}", T.LongType()) for c in GAP_COLS])
    pair_schema = T.StructType([T.StructField("extract_id", T.LongType()), T.StructField("row_id", T.StringType())])

    def batch(df: DataFrame, epoch: int) -> None:
        rows = with_nan_as_null(df)
        partial = rows.groupBy("extract_id", "extract_date").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Y") == 1).alias("n_churn"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in GAP_COLS])
        write_epoch(partial, f"{out}/partials", epoch)
        pairs = rows.select("extract_id", row_id_column().alias("row_id")).distinct()
        seen = of_same_extracts(read_epochs(df.sparkSession, f"{out}/pairs", pair_schema, before=epoch), rows)
        write_epoch(pairs.join(seen, ["extract_id", "row_id"], "left_anti"), f"{out}/pairs", epoch)

    run_available(_source(spark, landing, files_per_trigger).writeStream.foreachBatch(batch)
                  .option("checkpointLocation", checkpoint))
    parts = read_epochs(spark, f"{out}/partials", partial_schema).groupBy("extract_id").agg(
        F.min("extract_date").alias("extract_date"), F.sum("n_rows").alias("n_rows"),
        F.sum("n_churn").alias("n_churn"), *[F.sum(f"null_{c}").alias(f"null_{c}") for c in GAP_COLS])
    recs = read_epochs(spark, f"{out}/pairs", pair_schema).groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_records"))
    return parts.join(recs, "extract_id", "left").select(
        "extract_id", "extract_date", F.col("n_rows").cast("long"), F.coalesce("n_records", F.lit(0)).alias("n_records"),
        (F.col("n_churn") / F.col("n_rows")).alias("churn_share"),
        *[F.col(f"null_{c}").cast("long") for c in GAP_COLS])


# ---------------------------------------------------------------- score monitor

def score_monitor(spark: SparkSession, landing: str, out: str, checkpoint: str, threshold: float = 0.5,
                  files_per_trigger: int = 4) -> DataFrame:
    """Per model and UTC day of scored_at: rows, predicted and actual churners, accuracy.

    A logged row counts once even when its copy arrives in a later
    micro-batch: keys (run_id, split, row_key) already counted are skipped.
    """
    key_schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("split", T.StringType()),
                               T.StructField("row_key", T.LongType())])
    part_schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("day", T.DateType()),
                                T.StructField("n", T.LongType()), T.StructField("pred", T.LongType()),
                                T.StructField("actual", T.LongType()), T.StructField("correct", T.LongType())])
    keys = ["run_id", "split", "row_key"]

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.where(F.col("score").isNotNull()).dropDuplicates(keys)
        seen = read_epochs(df.sparkSession, f"{out}/keys", key_schema, before=epoch)
        new = rows.join(seen, keys, "left_anti").persist()
        write_epoch(new.select(*keys), f"{out}/keys", epoch)
        pred = F.col("score") >= threshold
        actual = F.col("label") == 1
        part = new.groupBy("model", F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int")).alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(pred).alias("pred"), F.count_if(actual).alias("actual"),
            F.count_if(pred == actual).alias("correct"))
        write_epoch(part, f"{out}/partials", epoch)
        new.unpersist()

    run_available(_source(spark, landing, files_per_trigger).writeStream.foreachBatch(batch)
                  .option("checkpointLocation", checkpoint))
    g = read_epochs(spark, f"{out}/partials", part_schema).groupBy("model", "day").agg(
        F.sum("n").alias("n"), F.sum("pred").alias("predicted_positive"), F.sum("actual").alias("actual_positive"),
        F.sum("correct").alias("_c"))
    return g.select("model", "day", F.col("n").cast("long"), F.col("predicted_positive").cast("long"),
                    F.col("actual_positive").cast("long"), (F.col("_c") / F.col("n")).alias("accuracy"))


# ---------------------------------------------------------------- export ingest

def export_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  files_per_trigger: int = 1) -> DataFrame:
    """Parse export files as they land; a file already ingested is skipped after a restart.

    Every landing file holds whole export files, so each export file is parsed
    with its own header inside one micro-batch.
    """
    acc_schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                              + [T.StructField(c, T.DoubleType() if c in DOUBLE_COLS else T.LongType())
                                 for c in DATA_COLS])
    file_schema = T.StructType([T.StructField("file_name", T.StringType())])

    def batch(df: DataFrame, epoch: int) -> None:
        seen = read_epochs(df.sparkSession, f"{out}/ingested_files", file_schema, before=epoch)
        fresh = df.join(seen, "file_name", "left_anti").persist()
        accepted, rejected, invalid = parse_lines(fresh)
        write_epoch(accepted, f"{out}/accepted", epoch)
        write_epoch(rejected, f"{out}/quarantine", epoch)
        write_epoch(invalid, f"{out}/invalid_files", epoch)
        write_epoch(fresh.select("file_name").distinct(), f"{out}/ingested_files", epoch)
        fresh.unpersist()

    run_available(_source(spark, landing, files_per_trigger).writeStream.foreachBatch(batch)
                  .option("checkpointLocation", checkpoint))
    return read_epochs(spark, f"{out}/accepted", acc_schema)
