"""Session helpers.

The library never creates a session on its own; callers pass one in. These
helpers exist for command-line use and tests: they build a local session with
the settings the operators assume (UTC, ANSI mode, AQE on) and resolve the
checkpoint folder from ``spark.checkpoint.dir`` without overriding a value the
cluster already set.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "churnforge") -> SparkSession:
    """A local session for tests and command-line runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "12g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is read, never replaced. A local run without it gets a fresh
    temporary folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
        if not current and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = current or tempfile.mkdtemp(prefix="churnforge-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for a job's intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, name)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Operators that run NumPy code inside tasks reference functions of this
    package; executors receive it as a zip through ``addPyFile``, the usual
    way of shipping job code to a cluster.
    """
    if spark.conf.get("churnforge.shipped", "false") == "true":
        return
    import importlib.util
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("churnforge")
    if spec is None:
        return
    base = ensure_checkpoint_dir(spark)
    if "://" in base and not base.startswith("file:"):
        # A remote checkpoint folder: build the archive locally; addPyFile copies it to executors.
        work = tempfile.mkdtemp(prefix="churnforge-pkg-")
    else:
        work = os.path.join(base[len("file:"):] if base.startswith("file:") else base, f"pkg-{os.getpid()}")
        os.makedirs(work, exist_ok=True)
    archive = shutil.make_archive(os.path.join(work, "churnforge"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="churnforge")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("churnforge.shipped", "true")
