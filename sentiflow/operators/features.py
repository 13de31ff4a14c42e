"""Tokenizing, feature sizing, hashed term frequencies and TF-IDF.

Features are built with MLlib's ``Tokenizer``, ``HashingTF`` and ``IDF``:
JVM-side, row-local transforms (IDF adds one aggregation to fit). Sparse
vectors are flattened to ``(idx, value)`` rows with ``unwrap_udt`` and
``arrays_zip``, which stay in the JVM too.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 463857
HEADROOM = 1.1
HEADROOM_CLASSIFIERS = ("SVM", "FMC", "NB")
CLASSIFIERS = ("SVM", "FMC", "NB", "MLP")


def tokenizer(input_col: str = "sentence", output_col: str = "words") -> Tokenizer:
    """Lowercase and split at each single whitespace character ([ \\t\\n\\x0b\\f\\r])."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def tokenize(df: DataFrame) -> DataFrame:
    """Add ``words``; a null sentence is treated as ''."""
    safe = df.withColumn("sentence", F.coalesce(F.col("sentence"), F.lit("")))
    return tokenizer().transform(safe)


def hashing_tf(width: int, input_col: str = "words", output_col: str = "features") -> HashingTF:
    """Term counts per MurmurHash3 bucket; colliding words add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=int(width))


def sparse_entries(df: DataFrame, vector_col: str, keep: tuple[str, ...]) -> DataFrame:
    """Flatten a sparse vector column into ``*keep, idx, value`` rows."""
    u = F.unwrap_udt(F.col(vector_col))
    zipped = F.arrays_zip(u.getField("indices").alias("idx"), u.getField("values").alias("value"))
    return df.select(*keep, F.explode(zipped).alias("_e")).select(
        *keep, F.col("_e.idx").cast("int").alias("idx"), F.col("_e.value").alias("value")
    )


def hashed_counts(df: DataFrame, width: int, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, idx, tf`` for every non-zero bucket of each sentence."""
    feats = hashing_tf(width).transform(tokenize(df))
    return sparse_entries(feats, "features", keep).withColumnRenamed("value", "tf")


def word_buckets(words: DataFrame, width: int, word_col: str = "word") -> DataFrame:
    """Add ``idx``: the hashing bucket of each (already tokenized) word."""
    one = words.withColumn("_one", F.array(F.col(word_col)))
    hashed = hashing_tf(width, "_one", "_vec").transform(one)
    return hashed.withColumn(
        "idx", F.element_at(F.unwrap_udt(F.col("_vec")).getField("indices"), 1)
    ).drop("_one", "_vec")


def tfidf_pipeline(width: int) -> Pipeline:
    """Tokenizer -> HashingTF (raw counts) -> IDF, fitted on training rows only."""
    return Pipeline(
        stages=[
            tokenizer(),
            hashing_tf(width, "words", "raw_features"),
            IDF(inputCol="raw_features", outputCol="features"),
        ]
    )


def fit_tfidf(train: DataFrame, width: int) -> PipelineModel:
    """Fit tokenizer, hashed counts and IDF on the training rows only.

    The fitted model is then applied to train and test alike.
    """
    return tfidf_pipeline(width).fit(
        train.withColumn("sentence", F.coalesce(F.col("sentence"), F.lit("")))
    )


def idf_table(train: DataFrame, width: int) -> DataFrame:
    """``idx, df, idf`` for every bucket 0..width-1 over the training rows.

    df counts rows with a non-zero count; idf = ln((m + 1) / (df + 1)) with m
    training rows, so unused buckets get ln(m + 1). Computed as an
    aggregation over the flattened counts; ``m`` is a scalar subquery.
    """
    entries = hashed_counts(train, width, ("file_name", "line_no"))
    dfs = entries.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))
    m = train.select(F.count(F.lit(1))).scalar()
    buckets = train.sparkSession.range(int(width)).select(F.col("id").cast("int").alias("idx"))
    out = buckets.join(dfs, "idx", "left").select(
        "idx", F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df")
    )
    return out.withColumn(
        "idf", F.log((m.cast("double") + 1.0) / (F.col("df").cast("double") + 1.0))
    )


_DIGITS = re.compile(r"^[0-9]+$")


# Vector sizes are 32-bit.
MAX_WIDTH = (1 << 31) - 1


def parse_width_override(text: str | None) -> tuple[bool, int | None]:
    """(is_given, value) for a typed width override.

    Null or '' means not given. A positive whole number in digits (spaces
    trimmed) is a valid value; anything else is given but invalid (None).
    """
    if text is None or text == "":
        return False, None
    t = text.strip(" ")
    if _DIGITS.match(t) and int(t) > 0:
        return True, int(t)
    return True, None


def width_for(classifier: str, vocabulary: int | None) -> int | None:
    """``int(V * 1.1)`` (double arithmetic) for SVM/FMC/NB, V for MLP.

    None for an unknown classifier or a width that no feature vector can have.
    """
    if vocabulary is None or classifier not in CLASSIFIERS:
        return None
    width = int(vocabulary * HEADROOM) if classifier in HEADROOM_CLASSIFIERS else int(vocabulary)
    return width if width <= MAX_WIDTH else None
