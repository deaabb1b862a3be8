"""Session helpers: where jobs keep their intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder for checkpoints and work tables.

    The folder comes from the session's ``spark.checkpoint.dir`` (or the
    checkpoint folder already set on its context).  Only a local session
    without either gets a fresh folder of its own, so
    tests and notebooks work out of the box; a cluster session without it is
    an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="recordflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/recordflow/{name}-{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which
    cuts its lineage: later steps, and tasks rerun after a lost executor,
    start from the written rows."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
