"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _adaptive(df: DataFrame) -> bool:
    """True if Spark settles the plan while it runs, which it does for plans with a shuffle."""
    return df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"


def spread_narrow_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    A scan of a few large files (or one big parquet row group) yields only a
    few tasks, and a regex-heavy projection over it would then run on only a
    few cores. Such a narrow input is spread with a round-robin repartition,
    which cannot skew on repeated keys. An input that is already as wide as
    the cluster, the normal case for a large table, is returned untouched, so
    no shuffle is added at scale. Streaming inputs are returned as they are, and
    so are inputs that shuffle their rows already: they are as wide as their
    shuffle, and Spark would run the whole plan just to count its partitions.
    """
    if df.isStreaming or _adaptive(df):
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
