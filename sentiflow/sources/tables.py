"""Declared schemas and readers for the landed tables.

Every reader passes an explicit schema, so nothing is inferred and a column
that changes type fails loudly at read time. Parquet readers prune columns
and push filters down to the scan on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import table_path

RAW_POSTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

WORD_LIST = T.StructType(
    [T.StructField("pos", T.LongType()), T.StructField("entry", T.StringType())]
)

WORD_PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("a", T.StringType()),
        T.StructField("b", T.StringType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
    ]
)

RUN_SETTINGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("folds", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_params", T.ArrayType(T.DoubleType())),
        T.StructField("max_num_features", T.StringType()),
        T.StructField("hidden_layers", T.ArrayType(T.IntegerType())),
        T.StructField("seed", T.LongType()),
        T.StructField("step_size", T.DoubleType()),
        T.StructField("block_size", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("parallelism", T.IntegerType()),
    ]
)

SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "train_lines": TEXT_LINES,
    "test_lines": TEXT_LINES,
    "score_lines": TEXT_LINES,
    "word_list": WORD_LIST,
    "word_pairs": WORD_PAIRS,
    "predictions": PREDICTIONS,
    "run_settings": RUN_SETTINGS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw post feed, one row per landed line, exactly as landed."""
    return read_table(spark, data_dir, "raw_posts")
