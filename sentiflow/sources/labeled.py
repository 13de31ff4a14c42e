"""Labelled sentences stored as tuple-literal lines (train and test files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.tuples import TUPLE_LINE, decode_literal, strip_trailing_whitespace, tuple_literal
from ..operators.partitioning import spread_narrow_scan
from .tables import read_table


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``label`` and ``sentence`` decoded from ``value``; nulls when rejected.

    The line text is parsed, never evaluated: anything other than a 0/1 label
    and exactly one string literal is rejected. The literal is extracted once
    into its own column, so the line regex runs twice per row, not once per
    use (Catalyst keeps a costly column that is used several times).
    """
    with_lit = spread_narrow_scan(lines).withColumn("_lit", tuple_literal("value"))
    label = F.when(
        F.col("_lit") != "",
        F.regexp_extract(strip_trailing_whitespace("value"), TUPLE_LINE, 1).cast("int"),
    )
    return (
        with_lit.withColumn("label", label)
        .withColumn("sentence", F.when(F.col("label").isNotNull(), decode_literal("_lit")))
        .drop("_lit")
    )


def _accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("label").isNotNull() & F.col("sentence").isNotNull())


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("label").isNull() | F.col("sentence").isNull()).select(
        "file_name", "line_no", "value", F.lit("undecodable").alias("reason")
    )


def labeled_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Accepted lines of ``train_lines`` or ``test_lines``.

    Columns: file_name, line_no, label, sentence.
    """
    decoded = decode_lines(read_table(spark, data_dir, table))
    return _accepted(decoded).select("file_name", "line_no", "label", "sentence")


def rejected_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Quarantine of a tuple-text table: file_name, line_no, value, reason."""
    return _rejected(decode_lines(read_table(spark, data_dir, table)))


def scan_labeled_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of both tables with a ``split`` column ('train'/'test')."""
    parts = [
        labeled_lines(spark, data_dir, f"{split}_lines").withColumn("split", F.lit(split))
        for split in ("train", "test")
    ]
    return parts[0].unionByName(parts[1]).select(
        "split", "file_name", "line_no", "label", "sentence"
    )


def labeled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed labelled-sentence table over train and test, with a row id.

    ``row_id`` packs the file's ordinal among the distinct file names into
    the high 32 bits and the line number into the low 32 bits, so it is
    unique, stable between runs and independent of partitioning. Only the
    small table of distinct file names is ranked; rows are never sorted.
    """
    df = scan_labeled_tuples(spark, data_dir)
    # Names come from the stored lines as they are, so that these are decoded only once.
    names = [read_table(spark, data_dir, f"{split}_lines").select("file_name") for split in ("train", "test")]
    files = names[0].union(names[1]).distinct().withColumn(
        "file_ord", F.row_number().over(Window.orderBy("file_name")).cast("long")
    )
    return df.join(files, "file_name").select(
        (F.shiftleft(F.col("file_ord"), 32) + F.col("line_no")).alias("row_id"),
        "split", "file_name", "line_no", "label", "sentence",
    )
