"""Exported score files (``label,score`` CSV lines landed as text rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# A finite decimal or exponent number (no nan, inf or hex forms).
NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _fields(value) -> F.Column:
    """Comma-split fields, each trimmed of spaces and unwrapped from quotes."""
    def clean(f):
        t = F.trim(f)
        unq = F.when(
            t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
            t.substr(F.lit(2), F.length(t) - F.lit(2)),
        ).otherwise(t)
        return F.trim(unq)

    return F.transform(F.split(value, ",", -1), clean)


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse landed score lines; returns rows with ``label``, ``score``, ``reason``.

    Line 1 of each file is its header. Column positions are looked up by
    name, per file, in the small table of headers, which is then joined back
    to the data lines. ``reason`` is null for a usable line.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        _fields(F.col("value")).alias("header"),
    )
    headers = headers.select(
        "file_name",
        "header",
        F.array_position("header", "label").cast("int").alias("label_pos"),
        F.array_position("header", "score").cast("int").alias("score_pos"),
    )
    data = lines.filter(F.col("line_no") > 1).join(headers, "file_name", "left")
    fields = _fields(F.col("value"))
    label_txt = F.when(F.col("label_pos") > 0, F.try_element_at(fields, F.col("label_pos")))
    score_txt = F.when(F.col("score_pos") > 0, F.try_element_at(fields, F.col("score_pos")))
    label_num = F.when(label_txt.rlike(NUMBER), label_txt.cast("double"))
    score_num = F.when(score_txt.rlike(NUMBER), score_txt.cast("double"))
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when((F.col("label_pos") == 0) | (F.col("score_pos") == 0), F.lit("no_columns"))
        .when(F.trim(F.col("value")) == "", F.lit("empty"))
        .when(fields == F.col("header"), F.lit("header"))
        .when(label_num.isNull() | ~label_num.isin(0.0, 1.0), F.lit("bad_label"))
        .when(score_num.isNull() | F.isnan(score_num), F.lit("bad_score"))
        .when(F.abs(score_num) == F.lit(float("inf")), F.lit("bad_score"))
    )
    return data.select(
        "file_name",
        "line_no",
        "value",
        label_num.cast("int").alias("label"),
        score_num.alias("score"),
        reason.alias("reason"),
    )


def scan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable score lines: file_name, line_no, label (0/1), score."""
    parsed = parse_score_lines(read_table(spark, data_dir, "score_lines"))
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "label", "score"
    )


def rejected_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of score lines: file_name, line_no, value, reason."""
    parsed = parse_score_lines(read_table(spark, data_dir, "score_lines"))
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason"
    )
