"""Repeated rows, combined rankings and lines that hold no valid text."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.tuples import decoded_sentence
from sentiflow.operators import sampling, vocabulary
from sentiflow.plans import training


def test_copies_of_a_row_are_split_one_by_one(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 400, F.lit(-1)).otherwise(F.col("id")).alias("x"))
    for seed in range(6):
        split = sampling.random_split(df, seed)
        assert 862 <= split.where("split = 'train'").count() <= 938
        again = sampling.random_split(df.repartition(3), seed)
        assert split.exceptAll(again).count() == 0


def test_combined_rankings_keep_distinct_ranks(spark):
    words = spark.range(60_000).select(F.concat(F.lit("w"), F.col("id")).alias("sentence"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.exchange.reuse", "spark.sql.adaptive.coalescePartitions.minPartitionSize")}
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
        one, two = (vocabulary.words_by_frequency(df).withColumn("of", F.lit(k)) for k, df in enumerate((words, words.limit(50_000))))
        got = one.union(two).groupBy("of").agg(F.count_distinct("rank").alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low"))
        assert {(r.of, r.n, r.top, r.low) for r in got.collect()} == {(0, 60_000, 60_000, 1), (1, 50_000, 50_000, 1)}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)


def test_surrogate_escapes_decode_to_null(spark):
    # Made-up lines with halves of surrogate pairs, alone and together, and one good escape.
    lines = [r"(0, 'a\ud83d')", r"(0, 'a\U0000d83d')", r"(1, 'a\ud83d\ude00')", r"(1, 'a\u00e9')"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert [r[0] for r in df.select(decoded_sentence("value")).collect()] == [None, None, None, "aé"]


def test_one_fold_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="two folds"):
        training.cross_validate(spark, sf0001, run_id=21)
