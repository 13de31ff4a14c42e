"""Session-level settings shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that cut lineage or write outputs put them below this folder. It is
    read from ``spark.checkpoint.dir`` (or the context's checkpoint dir); a
    missing setting is an error, because a machine-local fallback would break
    on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use the shared folder and return it."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")
    return shared_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/sentiflow/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder that stays the same across restarts of ``job`` for ``key``.

    Streaming jobs keep their checkpoint and sink here so that a restart
    resumes where the previous run stopped.
    """
    import hashlib

    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/sentiflow/{job}/{digest}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
