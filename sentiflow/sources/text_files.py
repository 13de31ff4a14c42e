"""Plain text and CSV files as numbered lines.

Spark reads a large file in several parts at once and says nothing about where
in the file a line stands. The rows of one part do come in order, so a line's
number is its place in its part plus the lines of all parts before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import new_run_dir
from .scores import parse_score_lines


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of UTF-8 text files: ``file_name, line_no`` (from 1), ``value``.

    A line ends at a line feed, a carriage return or both, which are cut off. A
    byte-order mark at the start of a file is dropped; all else stays, empty
    lines too. Numbers don't depend on how files are divided for reading. The
    lines are stored once below the shared checkpoint folder, because a second
    scan may divide the files otherwise. Files are told apart by their whole
    path, so two of the same name in different folders are each numbered from 1.
    """
    place = ["_file", "_part"]
    # File names come as in a URL, but for the plus sign, which stands for itself there.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    stored = new_run_dir(spark, "text_lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    parts = lines.groupBy(*place).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*place, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(offsets, place).select("file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "value")


def read_score_files(spark: SparkSession, path: str | list[str], rejected_dir: str | None = None) -> DataFrame:
    """Usable lines of score CSV files: ``file_name, line_no, label, score``.

    The first line of each file names its columns, in any order. Lines that are
    not usable are written with a reason to ``rejected_dir``, a new folder by default.
    """
    parsed = parse_score_lines(read_lines(spark, path))
    rejected = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "value", "reason")
    rejected.write.parquet(rejected_dir or new_run_dir(spark, "rejected_score_files"))
    return parsed.where("reason IS NULL").select("file_name", "line_no", "label", "score")
