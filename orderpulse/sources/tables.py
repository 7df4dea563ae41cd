"""Table access by name, and the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``<name>.parquet`` inside a folder (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and model files below it, so the folder must be
    visible to every executor (a distributed file system or object store on a cluster).
    A session that names no checkpoint folder falls back to a folder in its SQL warehouse
    (``spark.sql.warehouse.dir``), the other location a cluster configures as shared.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_orderpulse_work"
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/orderpulse/{job}/{uuid.uuid4().hex}"
