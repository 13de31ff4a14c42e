"""Outputs that a rerun replaces, with no moment at which none is complete.

Each run of a job writes a new version into a folder of its own and publishes it
with a marker file once everything is written. Readers take the version that
was published last, so a run that stops part way changes nothing for them.
Earlier versions are left for the owner of the folder to clear.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from ..config import stable_dir, table_path


def job_dir(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """The folder that holds all versions of a job's output for one input table."""
    return stable_dir(spark, job, table_path(data_dir, table))


def _markers(spark: SparkSession, folder: str) -> list[str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published-*")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getName() for f in files or [])


def latest(spark: SparkSession, folder: str) -> str | None:
    """The folder of the version published last, or None."""
    markers = _markers(spark, folder)
    return f"{folder}/{markers[-1].split('-')[2]}" if markers else None


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, make it the latest version and return it."""
    version = uuid.uuid4().hex
    write(f"{folder}/{version}")
    markers = _markers(spark, folder)
    number = int(markers[-1].split("-")[1]) + 1 if markers else 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published-{number:09d}-{version}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)
    return f"{folder}/{version}"
