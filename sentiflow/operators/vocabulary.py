"""Word counts, vocabulary size and rankings over labelled sentences.

Words are the sentence split on each single space with case and empty
strings kept, so an empty sentence contributes the word ''. Counting uses
partial (map-side) aggregation, so a word that makes up a third of all
occurrences is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import ensure_checkpoint_dir
from ..functions.text import space_words

TOP_K_SHARDS = 64


def explode_words(df: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per word: ``*keep, pos, word`` (pos is 0-based in its sentence)."""
    return df.select(*keep, F.posexplode(space_words("sentence")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_frequency(df: DataFrame) -> DataFrame:
    """Occurrences per distinct word: ``word, count``."""
    words = df.select(F.explode(space_words("sentence")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_size(df: DataFrame) -> DataFrame:
    """Exact number of distinct words, '' included: one row ``vocabulary``."""
    words = df.select(F.explode(space_words("sentence")).alias("word"))
    return words.agg(F.count_distinct("word").alias("vocabulary"))


def approx_vocabulary_size(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary in bounded memory."""
    words = df.select(F.explode(space_words("sentence")).alias("word"))
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("vocabulary_estimate")
    )


def words_by_frequency(df: DataFrame) -> DataFrame:
    """``word, count, rank``: 1-based rank by count desc, then word (code points).

    (count, word) is unique, so a range partition on it splits the
    vocabulary evenly however skewed the counts are; each partition is
    sorted locally and numbered by position, and only the small table of
    per-partition sizes is ranked to give each partition its offset. No task
    ever sorts the whole vocabulary, and no bucket can grow hot. Spark
    compares strings by UTF-8 bytes, which is code-point order. The numbered
    rows are checkpointed, because the sizes and the ranks must come from the
    same partitions, and a plan that runs twice may cut them differently.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.desc("count"), F.asc("word")]
    ranged = word_frequency(df).repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    ).checkpoint()
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row's position in the partition in the lower 33 bits.
    within = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the range shuffle: a proven bound, so broadcast.
    return numbered.join(F.broadcast(offsets), "_part").select(
        "word", "count", (F.col("_offset") + within).cast("long").alias("rank")
    )


def top_words_by_label(df: DataFrame, k: int = 20, shards: int = TOP_K_SHARDS) -> DataFrame:
    """The ``k`` most frequent non-empty words per label: ``label, rank, word, count``.

    Two-level top-k: each (label, hash shard) keeps its own best ``k``, then
    the at most ``shards * k`` survivors per label are ranked. No task ever
    holds a whole label's vocabulary.
    """
    words = df.select("label", F.explode(space_words("sentence")).alias("word")).filter(
        F.col("word") != ""
    )
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("word")]
    local = counts.withColumn("_shard", F.pmod(F.xxhash64("word"), F.lit(shards))).withColumn(
        "_r", F.row_number().over(Window.partitionBy("label", "_shard").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("label", F.col("rank").cast("int"), "word", "count")
