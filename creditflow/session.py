"""Session helpers: the shared folder for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """Return the shared folder this library writes tables and checkpoints to.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a private temporary folder, so
    that single-machine runs work out of the box; on a cluster the setting is
    required, because a machine-local folder would not survive losing the
    machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="creditflow-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return local


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the workspace for one written table."""
    return f"{workspace_dir(spark)}/creditflow/{name}/{uuid.uuid4().hex}"
