"""Session helpers: table locations and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write snapshots, rejects and outboxes below it, so every executor
    sees them and they survive the loss of any one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/ficharia/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def compact(df: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Read a stored table in as few tasks as its size allows.

    Joins and groups over tables of a single task need no shuffle, so small
    batches run in few stages; larger tables keep one task per ``task_bytes``.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.coalesce(min(max(1, -(-size // task_bytes)), 1 << 20))


def materialize(df: DataFrame, job: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` once to a fresh folder in the shared folder and read it back.

    One pass over the input (a reliable ``checkpoint()`` computes it twice
    unless cached) and the result survives the loss of any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
