"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays an unfinished micro-batch after a restart with
the same epoch id and the same input. Each epoch therefore writes to its own
folder ``<base>/epoch=<id>/run=<attempt>``; an epoch that already has a
committed attempt (a ``_SUCCESS`` marker) is skipped. A stop during the commit can
leave files of an attempt without its marker, so readers open marked attempts only,
one for each epoch. They see every committed epoch, optionally only those before a given one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def epoch_committed(spark: SparkSession, base: str, epoch: int) -> bool:
    return bool(_glob(spark, f"{base}/epoch={epoch}/run=*/_SUCCESS"))


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Write this epoch's rows once; a replayed epoch that already committed is left alone."""
    if epoch_committed(df.sparkSession, base, epoch):
        return
    df.write.mode("errorifexists").parquet(f"{base}/epoch={epoch}/run={uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed epochs (or those before ``before``), with the data's own schema."""
    committed = {}
    for marker in sorted(_glob(spark, f"{base}/epoch=*/run=*/_SUCCESS")):
        attempt = marker.removesuffix("/_SUCCESS")
        committed.setdefault(attempt.rsplit("/", 1)[0], attempt)
    if not committed:
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType()),
                                               T.StructField("run", T.StringType())])
    df = spark.read.schema(full).option("basePath", base).parquet(*committed.values())
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df.select(*schema.fieldNames())


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


#: State in RocksDB, of which each micro-batch stores its changes only.
STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state on the executors' disks instead of in their memory."""
    before = {key: spark.conf.get(key, None) for key in STATE}
    for key, value in STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
