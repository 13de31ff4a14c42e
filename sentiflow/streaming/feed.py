"""Structured Streaming over the raw post feed.

The feed folder is read as a file stream with the declared schema. Each job
keeps its checkpoint and its output below a folder fixed by the job and the
source path (``config.stable_dir``), so stopping and restarting resumes from
the last committed micro-batch: file sinks commit through their metadata
log (exactly once), and the word-count job writes each micro-batch's
updates to its own batch folder, which a replayed batch rewrites rather
than appends to.

Rows are processed in file arrival order (oldest files first). Nothing is
dropped for lateness: there is no event-time window, hence no watermark.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import stable_dir, table_path
from ..functions.text import created_date, created_epoch_seconds, space_words
from ..operators import cleaning, features, models, vocabulary
from ..sources import labeled
from ..sources.tables import RAW_POSTS

MAX_FILES_PER_TRIGGER = 64
# Layout of the word-count update folders: batch_id=<n>/attempt=<id>.
UPDATES_LAYOUT = "batch-attempts"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_post_stream(spark: SparkSession, data_dir: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """The raw post feed as a stream (a folder of files or a single file).

    A feed of few files would keep few cores busy, so its rows are dealt to all.
    """
    path = table_path(data_dir, "raw_posts")
    folder = _is_dir(spark, path)

    def load(reader) -> DataFrame:
        reader = reader.schema(RAW_POSTS)
        return reader.parquet(path) if folder else reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)

    stream = load(spark.readStream.option("maxFilesPerTrigger", max_files))
    cores = spark.sparkContext.defaultParallelism
    return stream if load(spark.read).rdd.getNumPartitions() >= cores else stream.repartition(cores)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, base: str, name: str):
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/_checkpoints/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/{name}")
    )


def stream_clean_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the feed as it arrives; returns the cleaned table written so far.

    Accepted rows are appended to ``clean/`` and rejected ones to
    ``rejected/``, each by its own exactly-once query.
    """
    base = out_dir or stable_dir(spark, "stream_clean_posts", table_path(data_dir, "raw_posts"))
    stream = read_post_stream(spark, data_dir)
    queries = [
        _append(cleaning.clean_posts(stream, keep=("received_at",)), base, "clean"),
        _append(cleaning.rejected_posts(stream, keep=("received_at",)), base, "rejected"),
    ]
    for q in queries:
        _run_to_end(q)
    return spark.read.parquet(f"{base}/clean").select(
        "file_name", "line_no", "received_at", "label", "sentence"
    )


def _finished_attempts(spark: SparkSession, updates: str) -> list[str]:
    """One finished attempt folder per micro-batch (the first, by name)."""
    fs, pattern = _fs(spark, f"{updates}/batch_id=*/attempt=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    per_batch = {}
    for status in found:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        per_batch.setdefault(batch, []).append(attempt.toString())
    return [sorted(paths)[0] for _, paths in sorted(per_batch.items())]


def stream_word_frequency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word counts over the cleaned feed; returns the latest counts.

    The count per word is streaming state (restored from the checkpoint on
    restart). Each micro-batch writes the words it changed, with their new
    totals, to a fresh ``updates/batch_id=<n>/attempt=<id>`` folder; a
    replayed batch that already finished once is skipped, and an attempt
    cut short leaves no ``_SUCCESS`` marker and is never read, so nothing is
    ever deleted. The latest total per word is the largest, because counts
    only grow.
    """
    # The state folder is keyed by the output layout as well as the source,
    # so state written in another layout is never resumed and misread.
    base = out_dir or stable_dir(
        spark, "stream_word_frequency", f"{table_path(data_dir, 'raw_posts')}|{UPDATES_LAYOUT}"
    )
    updates = f"{base}/updates"
    stream = cleaning.clean_posts(read_post_stream(spark, data_dir))
    counts = stream.select(F.explode(space_words("sentence")).alias("word")).groupBy("word").count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fs, done = _fs(spark, f"{updates}/batch_id={batch_id}/attempt=*/_SUCCESS")
        if fs.globStatus(done):
            return
        batch.write.parquet(f"{updates}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/_checkpoints/counts")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    attempts = _finished_attempts(spark, updates)
    if not attempts:
        return spark.createDataFrame([], "word string, count bigint")
    written = spark.read.option("basePath", updates).parquet(*attempts)
    return written.groupBy("word").agg(F.max("count").cast("long").alias("count"))


def _stream_model(spark: SparkSession, data_dir: str, folder: str) -> PipelineModel:
    """The model stored in ``folder``, or a new one fitted on the training lines and stored there.

    A model counts as stored once its marker file exists, so one whose writing
    was cut short is never loaded.
    """
    fs, pattern = _fs(spark, f"{folder}/*/_COMPLETE")
    done = sorted(s.getPath().getParent().toString() for s in fs.globStatus(pattern) or [])
    if done:
        return PipelineModel.load(done[0])
    train = labeled.labeled_lines(spark, data_dir, "train_lines")
    width = int(vocabulary.vocabulary_size(train).first()[0] * features.HEADROOM)
    model = models.fit(train, models.ModelSettings("NB", width, smoothing=1.0))
    path = f"{folder}/{uuid.uuid4().hex}"
    model.save(path)
    fs.createNewFile(_fs(spark, f"{path}/_COMPLETE")[1])
    return model


def stream_score_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score arriving posts with naive Bayes fitted once on the training lines.

    The model is kept beside the stream's checkpoint, so a restarted stream
    goes on with it even if the training lines have changed.
    """
    base = out_dir or stable_dir(spark, "stream_score_posts", table_path(data_dir, "raw_posts"))
    model = _stream_model(spark, data_dir, f"{base}/_models")
    stream = cleaning.clean_posts(read_post_stream(spark, data_dir))
    scored = models.score(model, stream, ("file_name", "line_no", "label", "sentence"))
    _run_to_end(_append(scored, base, "scored"))
    return spark.read.parquet(f"{base}/scored")


def stream_daily_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts and positive posts per day of creation (UTC) so far: day, posts, positive.

    Posts are scored as in ``stream_score_posts``; those without a readable
    creation time are left out. A late post counts on its own day, however late:
    the state is one total per day, so no day is ever closed. Each micro-batch
    writes all totals anew and only the last finished ones are read, so a batch
    that is replayed after a stop counts once.
    """
    base = out_dir or stable_dir(spark, "stream_daily_sentiment", table_path(data_dir, "raw_posts"))
    model = _stream_model(spark, data_dir, f"{base}/_models")
    posts = cleaning.clean_posts(read_post_stream(spark, data_dir), keep=("value",))
    dated = posts.where(created_epoch_seconds("value").isNotNull()).withColumn("day", created_date("value"))
    totals = models.score(model, dated, ("day",)).groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") == 1.0).alias("positive")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Unlike coalesce, this leaves the totals' partitions to as many tasks; one task only writes.
        batch.repartition(1).write.parquet(f"{base}/totals/batch_id={batch_id:09d}/attempt={uuid.uuid4().hex}")

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/_checkpoints/totals")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    written = _finished_attempts(spark, f"{base}/totals")
    if not written:
        return spark.createDataFrame([], "day date, posts bigint, positive bigint")
    return spark.read.parquet(written[-1])
