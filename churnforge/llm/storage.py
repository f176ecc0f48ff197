"""Intermediate tables and model files in the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnforge.session import scratch_dir, ship_package


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, below the folder that all executors share."""
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet and read them again: later steps start from the files,
    so a lost executor costs no more than its own tasks, and their size is known."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mounted_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that Python workers open themselves.

    The shared folder must be mounted on every machine; raises ValueError where
    it is an object store or another place without a file path.
    """
    path = fresh_path(spark, name)
    if "://" in path:
        raise ValueError(f"memory-mapped files need a mounted spark.checkpoint.dir, not {path}")
    os.makedirs(path)
    return path


def with_package(df: DataFrame) -> DataFrame:
    """The same rows, once the package's code can be imported in Python workers."""
    ship_package(df.sparkSession)
    return df
