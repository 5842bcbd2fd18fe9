"""Spark session setup and shared storage for checkpoints and intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from roadrisk.folders import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Typical size of a Parquet row group, the smallest unit a task can read.
_SPLIT_BYTES = 128 << 20
_MAX_FILES_TO_MEASURE = 32

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing monthly partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation makes geometry expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code for stages that workflows, loops and micro-batches run repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("roadrisk").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    If none is configured, a local session falls back to a temporary directory. A cluster must configure one,
    because a node-local directory would be lost if that node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder on storage that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/roadrisk-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is cheap to reuse and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so Spark has accurate size statistics.

    Use this instead of :func:`checkpoint` in iterative algorithms. A checkpoint inherits its source plan's size
    estimate, and every join multiplies estimates, so they grow each iteration until the numbers alone exhaust memory.
    """
    path = new_run_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input read from a few small files, so that expensive processing uses all cores.

    Inputs with many files, or with files large enough for Spark to split across the cores, are left unchanged.
    If ``keys`` are given, the result is always partitioned by them.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 0 < len(files) < parallelism:
        avg_file_bytes = fmean(
            StoragePath(spark, unquote(file)).size()
            for file in files[:_MAX_FILES_TO_MEASURE]
        )
        if avg_file_bytes * len(files) < parallelism * _SPLIT_BYTES:
            return df.repartition(parallelism, *keys)
    return df.repartition(*keys) if keys else df
