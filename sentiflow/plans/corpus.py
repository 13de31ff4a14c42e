"""Jobs over the stored labelled sentences: decoding, vocabulary and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import features as feat
from ..operators import tuning, vocabulary
from ..operators.sampling import limit_rows_in_file_order
from ..sources import labeled
from ..sources.tables import read_table

KEY = ("file_name", "line_no")
DEFAULT_IDF_WIDTH = 4096
# The settings row whose train_rows is the default row limit.
DEFAULT_LIMIT_RUN = 17


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled.labeled_lines(spark, data_dir, "train_lines")


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled.labeled_lines(spark, data_dir, "test_lines")


def scan_labeled_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded train and test lines: split, file_name, line_no, label, sentence."""
    return labeled.scan_labeled_tuples(spark, data_dir)


def rejected_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test lines that do not decode: split, file_name, line_no, value, reason."""
    parts = [
        labeled.rejected_lines(spark, data_dir, f"{split}_lines").withColumn("split", F.lit(split))
        for split in ("train", "test")
    ]
    return parts[0].unionByName(parts[1]).select("split", "file_name", "line_no", "value", "reason")


def labeled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted train and test lines as one typed table with a stable ``row_id``."""
    return labeled.labeled_frame(spark, data_dir)


def limit_training_rows(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """First ``n`` accepted training lines in file order (0 keeps all).

    Without ``n`` the limit is the ``train_rows`` of the default settings row.
    """
    if n is None:
        settings = read_table(spark, data_dir, "run_settings")
        n = tuning.load_run(spark, settings, DEFAULT_LIMIT_RUN).train_rows
    return limit_rows_in_file_order(_train(spark, data_dir), n)


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of each training sentence (single-space split, empties kept)."""
    return vocabulary.explode_words(_train(spark, data_dir))


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word across the training sentences."""
    return vocabulary.word_frequency(_train(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct training words, as used to size features."""
    return vocabulary.vocabulary_size(_train(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the training vocabulary in bounded memory."""
    return vocabulary.approx_vocabulary_size(_train(spark, data_dir))


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training words ranked by count, most frequent first, ties by word."""
    return vocabulary.words_by_frequency(_train(spark, data_dir))


def top_words_by_label(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty training words within each label."""
    return vocabulary.top_words_by_label(_train(spark, data_dir), k)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased training sentences split at every single whitespace character."""
    return feat.tokenize(_train(spark, data_dir)).select(*KEY, "words")


def hashing_tf(spark: SparkSession, data_dir: str, width: int = feat.DEFAULT_WIDTH) -> DataFrame:
    """Non-zero hashed term counts per training line: file_name, line_no, idx, tf."""
    return feat.hashed_counts(_train(spark, data_dir), width, KEY)


def idf_weights(spark: SparkSession, data_dir: str, width: int = DEFAULT_IDF_WIDTH) -> DataFrame:
    """Inverse document frequency per hash bucket over the training sentences."""
    return feat.idf_table(_train(spark, data_dir), width)


def tfidf_features(spark: SparkSession, data_dir: str, width: int = DEFAULT_IDF_WIDTH) -> DataFrame:
    """TF-IDF entries for train and test lines; IDF is fitted on train only."""
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    model = feat.fit_tfidf(train, width)
    parts = []
    for split, df in (("train", train), ("test", test)):
        scored = model.transform(df.withColumn("sentence", F.coalesce("sentence", F.lit(""))))
        parts.append(
            feat.sparse_entries(scored.withColumn("split", F.lit(split)), "features", ("split", *KEY))
        )
    return parts[0].unionByName(parts[1])


def training_width(spark: SparkSession, data_dir: str) -> int:
    """int(V * 1.1) with V the exact training vocabulary."""
    v = vocabulary.vocabulary_size(_train(spark, data_dir)).first()[0]
    return int(v * feat.HEADROOM)


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct tokens at the SVM width."""
    train = _train(spark, data_dir)
    width = training_width(spark, data_dir)
    words = feat.tokenize(train).select(F.explode("words").alias("word"))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    bucketed = feat.word_buckets(per_word, width)
    return (
        bucketed.groupBy("idx")
        .agg(F.count(F.lit(1)).alias("words"), F.sum("occurrences").alias("occurrences"))
        .filter(F.col("words") >= 2)
        .select(F.col("idx").cast("int"), "words", F.col("occurrences").cast("long"))
    )


_WIDTHS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("vocabulary", T.LongType()),
        T.StructField("width", T.IntegerType()),
    ]
)


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per settings row: the vocabulary V used and the resulting feature width.

    Vocabularies for all row limits are found in one pass: each word's first
    position in file order is computed once, and V for a limit n counts the
    words first seen at or before n.
    """
    settings = read_table(spark, data_dir, "run_settings")
    specs = [tuning.RunSpec.from_row(r) for r in settings.collect()]
    limits = sorted({s.train_rows for s in specs
                     if s.classifier in feat.CLASSIFIERS
                     and not feat.parse_width_override(s.max_num_features)[0]})
    vocab_at = {}
    if limits:
        from ..operators.ordering import ordered_positions
        from ..functions.text import space_words

        ranked = ordered_positions(_train(spark, data_dir), "file_name", "line_no", "_p")
        first_seen = ranked.select("_p", F.explode(space_words("sentence")).alias("w")).groupBy(
            "w"
        ).agg(F.min("_p").alias("_first"))
        aggs = [
            F.count(F.when((F.lit(n) <= 0) | (F.col("_first") <= F.lit(n)), F.lit(1))).alias(f"n{i}")
            for i, n in enumerate(limits)
        ]
        row = first_seen.agg(*aggs).first()
        vocab_at = {n: int(row[f"n{i}"]) for i, n in enumerate(limits)}
    out = []
    for s in specs:
        given, value = feat.parse_width_override(s.max_num_features)
        if s.classifier not in feat.CLASSIFIERS:
            v = None
        elif given:
            v = value
        else:
            v = vocab_at[s.train_rows]
        w = feat.width_for(s.classifier, v)
        out.append((s.run_id, s.classifier, v if w is not None else None, w))
    return spark.createDataFrame(out, _WIDTHS)
