"""Spark session helpers and the shared working folder.

Jobs that must cut lineage or write side tables (quarantine, curated tables,
streaming checkpoints, prediction folders) place them under the shared folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
storage every executor can reach; only a local session without it gets a
private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "velocast") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by the jobs.

    Read from ``spark.checkpoint.dir``.  When the session has none and runs in
    local mode, a fresh folder is made and registered as the checkpoint dir.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="velocast-")
    spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's outputs under the shared folder.

    Without ``run_id`` each call gets a new folder, so runs never overwrite
    each other's side tables; pass a fixed ``run_id`` to resume a run.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "velocast", job, run_id)
