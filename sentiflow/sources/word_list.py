"""The ordered word list used for inflection lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_non_alpha, trim_whitespace
from .tables import read_table


def scan_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per list line: ``pos`` and the entry trimmed of whitespace.

    Blanks and duplicates stay at their own positions, because position
    decides which entry wins a lookup.
    """
    return read_table(spark, data_dir, "word_list").select(
        "pos", trim_whitespace("entry").alias("entry")
    )


def strip_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry cut to the span from its first letter to its last."""
    return scan_word_list(spark, data_dir).select(
        "pos", strip_non_alpha("entry").alias("stripped")
    )
