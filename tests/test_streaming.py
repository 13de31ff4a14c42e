"""Streaming jobs resume exactly and end equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from sentiflow.plans import feed
from sentiflow.streaming import feed as streams


def bag(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_stream_equals_batch_and_restarts(spark, sf0001, scratch):
    out = f"{scratch}/clean"
    first = streams.stream_clean_posts(spark, sf0001, out_dir=out)
    cols = ["file_name", "line_no", "label", "sentence"]
    batch = feed.clean_corpus(spark, sf0001)
    assert bag(first, cols) == bag(batch, cols)
    again = streams.stream_clean_posts(spark, sf0001, out_dir=out)
    assert again.count() == first.count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() == feed.rejected_rows(spark, sf0001).count()


def test_word_count_stream(spark, sf0001, scratch):
    out = f"{scratch}/words"
    got = {r.word: r["count"] for r in streams.stream_word_frequency(spark, sf0001, out_dir=out).collect()}
    corpus = feed.clean_corpus(spark, sf0001)
    words = corpus.select(F.explode(F.split("sentence", " ", -1)).alias("w")).groupBy("w").count()
    assert got == {r.w: r["count"] for r in words.collect()}
    again = {r.word: r["count"] for r in streams.stream_word_frequency(spark, sf0001, out_dir=out).collect()}
    assert again == got


def test_score_stream_equals_batch_scoring(spark, sf0001, scratch):
    from sentiflow.plans import training

    streamed = streams.stream_score_posts(spark, sf0001, out_dir=f"{scratch}/scored")
    batch = training.score_new_posts(spark, sf0001)
    cols = [c for c in batch.columns if c in streamed.columns]
    assert {"file_name", "line_no", "raw0", "raw1", "prediction"} <= set(cols)

    def rounded(df):
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols))
            for r in df.collect()
        )

    assert rounded(streamed) == rounded(batch)


def test_daily_totals_survive_a_stop_and_late_posts(spark, sf0001, scratch, monkeypatch):
    import shutil

    import pytest

    from sentiflow.functions import text
    from sentiflow.operators import cleaning, models
    from sentiflow.sources.tables import read_raw_posts

    feed_dir = f"{scratch}/feed"
    posts = read_raw_posts(spark, sf0001).toPandas().sort_values("received_at")
    schema = read_raw_posts(spark, sf0001).schema

    def arrive(part):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{feed_dir}/raw_posts.parquet")

    shutil.copytree(f"{sf0001}/train_lines.parquet", f"{feed_dir}/train_lines.parquet") if os.path.isdir(f"{sf0001}/train_lines.parquet") else (
        os.makedirs(feed_dir), shutil.copy(f"{sf0001}/train_lines.parquet", feed_dir))
    # The last third arrives first, so that two thirds of the posts are late.
    third = len(posts) // 3
    arrive(posts[2 * third :])
    out = f"{scratch}/daily"
    streams.stream_daily_sentiment(spark, feed_dir, out_dir=out)
    arrive(posts[:third])
    with monkeypatch.context() as patched:
        patched.setattr(streams.uuid, "uuid4", lambda: 1 / 0)  # the batch stops before it is written
        with pytest.raises(Exception):
            streams.stream_daily_sentiment(spark, feed_dir, out_dir=out)
    arrive(posts[third : 2 * third])
    got = streams.stream_daily_sentiment(spark, feed_dir, out_dir=out)

    model = streams._stream_model(spark, feed_dir, f"{out}/_models")
    dated = cleaning.clean_posts(read_raw_posts(spark, sf0001), keep=("value",)).where(text.created_epoch_seconds("value").isNotNull())
    scored = models.score(model, dated.withColumn("day", text.created_date("value")), ("day",))
    want = scored.groupBy("day").agg(F.count("*"), F.sum("prediction").cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.columns == ["day", "posts", "positive"]


def test_feed_of_one_file_keeps_all_cores_busy(spark, sf0001):
    stream = streams.read_post_stream(spark, sf0001)
    cores = spark.sparkContext.defaultParallelism
    assert f"Repartition {cores}, true" in stream._jdf.queryExecution().logical().toString()
