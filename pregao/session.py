"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pregao", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic partition overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and tables jobs write.

    It is the session's checkpoint folder. Only a local session without one
    gets a fresh private folder, so tests and single-machine runs work; a
    cluster must name a shared folder in spark.checkpoint.dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="pregao-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder until nothing uses them any more."""
    shared_dir(df.sparkSession)
    # Persist first: an eager checkpoint otherwise computes its input twice.
    cached = df.persist()
    kept = cached.checkpoint(eager=True)
    cached.unpersist()
    return kept


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if "://" in base:
        import uuid

        return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{label}-", dir=base)
