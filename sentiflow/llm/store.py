"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.config import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then depend on files that every executor can read, not on the
    lineage or on blocks that one executor holds. The written files also carry
    their true size, from which Spark chooses the join strategy.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_order(df: DataFrame) -> Column:
    """Numbers that sort the rows of a table that Spark wrote as they stood when written; rows of one file have successive ones.

    Scans take files by size, not by name, so the order of the rows read says nothing.
    ``df`` must be the table as read, before any other step.
    """
    name, most = F.col("_metadata.file_name"), int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    task, file = (F.regexp_extract(name, pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    return task * (1 << 40) + file * most + F.col("_metadata.row_index")


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The corpus table in ``data_dir``, with the named columns or all."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return df.select(*columns) if columns else df


def with_fields(df: DataFrame, **added: str) -> T.StructType:
    """The schema of ``df`` with fields appended; an input field of the same name is replaced."""
    kept = [f for f in df.schema.fields if f.name not in added]
    return T.StructType(kept + [T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """Apply ``step``, which adds or replaces columns of these names, and return the columns of ``docs`` as they were."""
    aside = {c: free_name(docs, f"{c}_own") for c in docs.columns if c.lower() in names}
    return step(docs.withColumnsRenamed(aside)).select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a fold that any system can recompute."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


# A side of a join that takes at most this many bytes as JSON is broadcast.
BROADCAST_BYTES = 64 << 20


def if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a written table for broadcasting where the measured size of its rows allows it.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most else df
