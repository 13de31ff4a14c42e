"""Jobs over the raw post feed: each cleaning step, the cleaned corpus and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import cleaning, sampling
from ..operators.partitioning import spread_narrow_scan
from ..sources.tables import read_raw_posts

KEY = ("file_name", "line_no")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed, spread over all cores for the regex-heavy text steps."""
    return spread_narrow_scan(read_raw_posts(spark, data_dir))


def scan_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed exactly as landed: headers, blanks and repeats kept."""
    return read_raw_posts(spark, data_dir).select("file_name", "line_no", "received_at", "value")


def extract_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity digit of every raw line (null when unreadable)."""
    return read_raw_posts(spark, data_dir).select(
        *KEY, text.extract_polarity("value").alias("polarity")
    )


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text of every raw line: comma fields six onward joined by spaces."""
    return _posts(spark, data_dir).select(*KEY, text.extract_text("value").alias("text"))


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity digit and class label (polarity div 4) of every raw line."""
    return cleaning.with_label(read_raw_posts(spark, data_dir)).select(*KEY, "polarity", "label")


def _lowered(spark, data_dir):
    return text.lowercase(text.extract_text("value"))


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text of every raw line with full Unicode lowercasing."""
    return _posts(spark, data_dir).select(*KEY, _lowered(spark, data_dir).alias("lowered"))


def split_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased post text split on runs of Unicode whitespace."""
    return _posts(spark, data_dir).select(
        *KEY, text.split_whitespace(_lowered(spark, data_dir)).alias("tokens")
    )


def drop_links_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with those containing http or @ blanked in place."""
    tokens = text.split_whitespace(_lowered(spark, data_dir))
    return _posts(spark, data_dir).select(
        *KEY, text.drop_links_mentions(tokens).alias("tokens")
    )


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens of every raw line with empty tokens removed."""
    return _posts(spark, data_dir).select(
        *KEY, text.cleaned_tokens(text.extract_text("value")).alias("tokens")
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sentence of every raw line: cleaned tokens joined by single spaces."""
    return _posts(spark, data_dir).select(
        *KEY, text.clean_sentence(text.extract_text("value")).alias("sentence")
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as labelled sentences: file_name, line_no, label, sentence."""
    return cleaning.clean_posts(read_raw_posts(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the cleaner rejects, with 'no_polarity' or 'bad_label'."""
    return cleaning.rejected_posts(read_raw_posts(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered with both labels: post_id, lines, negatives, positives."""
    return cleaning.label_conflicts(read_raw_posts(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines per user handle: user, lines, negatives, positives, empty."""
    return cleaning.user_activity(read_raw_posts(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: lines, late (over an hour), max and mean lag in seconds."""
    return cleaning.arrival_lag(read_raw_posts(spark, data_dir).select("received_at", "value"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed raw lines."""
    return read_raw_posts(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def polarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per polarity digit (null for unreadable lines) with its label."""
    labelled = cleaning.with_label(read_raw_posts(spark, data_dir))
    return labelled.groupBy("polarity", "label").agg(F.count(F.lit(1)).alias("rows")).select(
        "polarity", "label", "rows"
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows per label and how many clean to ''."""
    corpus = cleaning.clean_posts(read_raw_posts(spark, data_dir))
    return corpus.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("sentence") == "", F.lit(1))).alias("empty"),
    )


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The cleaned corpus with ``shuffle_pos``, a permutation fixed by the seed."""
    corpus = clean_corpus(spark, data_dir)
    return sampling.shuffle_rows(corpus, seed).select(
        "file_name", "line_no", "label", "sentence", "shuffle_pos"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Exactly int(0.9 n) shuffled rows are 'train', the rest 'test'; ``exports`` has the job that also writes them."""
    corpus = clean_corpus(spark, data_dir)
    return sampling.train_test_split(corpus, seed).select(
        "file_name", "line_no", "label", "sentence", "split"
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """About 90/10 by an independent per-row draw."""
    return sampling.random_split(clean_corpus(spark, data_dir), seed)
