"""Jobs over the word list and word pairs: stripping, inflection tests, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import inflection
from ..sources import labeled, word_list
from ..sources.tables import read_table


def scan_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word list entries in list order, trimmed of surrounding whitespace."""
    return word_list.scan_word_list(spark, data_dir)


def strip_non_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word list entries cut to the span from first to last letter."""
    return word_list.strip_word_list(spark, data_dir)


def is_inflection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word pair: is ``a`` the word ``b`` or ``b`` plus an inflection ending."""
    pairs = read_table(spark, data_dir, "word_pairs")
    return pairs.select("pair_id", text.is_inflection("a", "b").alias("is_inflection"))


def same_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word pair: is either word an inflection of the other."""
    pairs = read_table(spark, data_dir, "word_pairs")
    return pairs.select("pair_id", text.same_word("a", "b").alias("same"))


def inflection_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First word list entry matching each pair's ``a``: pair_id, match."""
    pairs = read_table(spark, data_dir, "word_pairs").select("pair_id", "a")
    entries = read_table(spark, data_dir, "word_list")
    return inflection.lookup(pairs, entries, "pair_id", "a")


def lexicon_hits_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of training words per matched list entry and label.

    Occurrences are counted per (word, label) first, so each distinct word is
    looked up once per label however often it occurs.
    """
    train = labeled.labeled_lines(spark, data_dir, "train_lines")
    words = train.select("label", F.explode(text.space_words("sentence")).alias("word")).filter(
        F.col("word") != ""
    )
    counts = words.groupBy("word", "label").agg(F.count(F.lit(1)).alias("hits"))
    entries = read_table(spark, data_dir, "word_list")
    return inflection.matched_counts(counts, entries, "word", ["label"], "hits")
