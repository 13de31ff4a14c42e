"""File sinks: tuple text, score CSV and delimited predictions.

Writers are distributed (one file per task) unless a single file is asked
for. ``mode`` follows ``DataFrameWriter.mode``; the default refuses to
write over an existing folder, so overwriting is always the caller's
explicit choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tuples import tuple_line, writable


def with_tuple_line(df: DataFrame, label: str = "label", sentence: str = "sentence") -> DataFrame:
    """Add ``line``: the canonical tuple-literal text (null if unwritable)."""
    return df.withColumn("line", tuple_line(label, sentence))


def unwritable(df: DataFrame, label: str = "label", sentence: str = "sentence") -> DataFrame:
    """Rows whose line cannot be written, with a reason.

    Tests the cheap condition that makes ``line`` null rather than the
    encoded line itself, so the encoder never runs inside the filter.
    """
    ok = F.coalesce(writable(label, sentence), F.lit(False))
    return df.filter(~ok).withColumn(
        "reason",
        F.when(F.col(sentence).isNull(), F.lit("null_sentence")).otherwise(F.lit("bad_label")),
    )


def write_tuple_text(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    label: str = "label",
    sentence: str = "sentence",
) -> None:
    """Write the ``line`` column as text, one tuple literal per line.

    Unwritable rows are skipped by their cheap condition, so the filter is
    pushed below the encoder instead of running it twice.
    """
    df.filter(writable(label, sentence)).select("line").write.mode(mode).text(path)


def write_scores(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists"
) -> None:
    """One ``label,score`` CSV folder per run (``run_id=<id>/``), with a header.

    ``single_file`` gathers each run into one file; it funnels a run through
    one task, so it is off unless asked for.
    """
    out = df.select("run_id", "label", "score")
    if single_file:
        out = out.repartition("run_id")
    out.write.mode(mode).partitionBy("run_id").option("header", True).csv(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = " ", mode: str = "errorifexists"
) -> None:
    """Delimited text with a header naming the columns."""
    df.write.mode(mode).option("header", True).option("sep", sep).csv(path)
