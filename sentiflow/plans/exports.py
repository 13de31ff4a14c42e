"""Corpus preparation and tuple-text export.

``prepare_corpus`` is the batch job that turns the raw feed into the stored
training data: clean, quarantine, shuffle under a seed, split exactly 90/10
and write all, train and test rows as tuple-literal text. The split table is
written once (cutting the lineage of its shuffle) and sorted once for the three
text outputs. ``read_corpus_files`` loads the text.

Without an output folder, a job keeps its output below the shared checkpoint
folder, where each run replaces the one before (see ``sources.versions``);
``latest_output`` names the current one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..operators import cleaning, sampling
from ..sources import labeled, sinks, versions
from ..sources.tables import read_raw_posts


def latest_output(spark: SparkSession, data_dir: str, job: str) -> str | None:
    """The folder with the last complete output of ``job`` for the feed in ``data_dir``, or None."""
    return versions.latest(spark, versions.job_dir(spark, job, data_dir, "raw_posts"))


def _output(spark, data_dir, job, out_dir, write) -> str:
    """Write to the folder that the caller names, or replace the job's own output; returns the folder."""
    if out_dir is None:
        return versions.publish(spark, versions.job_dir(spark, job, data_dir, "raw_posts"), write)
    write(out_dir)
    return out_dir


def _write_split(posts: DataFrame, out: str, seed: int, mode: str) -> DataFrame:
    """Write the split corpus below ``out`` as a table and as text; returns the table."""
    split = sampling.train_test_split(cleaning.clean_posts(posts), seed, keep_position=True)
    sinks.with_tuple_line(split).write.mode(mode).parquet(f"{out}/corpus")
    written = posts.sparkSession.read.parquet(f"{out}/corpus")
    ordered = written.orderBy("shuffle_pos").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_tuple_text(ordered, f"{out}/all", mode)
        for part in ("train", "test"):
            sinks.write_tuple_text(ordered.filter(F.col("split") == part), f"{out}/{part}", mode)
    finally:
        ordered.unpersist()
    return written


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = sampling.DEFAULT_SEED,
    out_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Exactly int(0.9 n) shuffled rows are 'train', the rest 'test'.

    Writes ``corpus/`` (parquet) and the text folders ``all/``, ``train/`` and
    ``test/`` under ``out_dir``, by default in place of this job's earlier output.
    """
    out = _output(spark, data_dir, "train_test_split", out_dir, lambda to: _write_split(read_raw_posts(spark, data_dir), to, seed, mode))
    return spark.read.parquet(f"{out}/corpus").select("file_name", "line_no", "label", "sentence", "split")


def read_corpus_files(spark: SparkSession, data_dir: str, corpus_dir: str | None = None) -> DataFrame:
    """Load the train and test text that ``prepare_corpus`` wrote in ``corpus_dir``.

    Without a folder, the corpus of the feed in ``data_dir`` is prepared first.
    Columns: row_id, split, label, sentence. Ids number the lines from 1 in an
    order fixed by their content, so they are unique across both splits and the
    same on every read. Lines that do not decode go to a new ``rejected`` table.
    """
    if corpus_dir is None:
        corpus_dir = new_run_dir(spark, "read_corpus_files")
        prepare_corpus(spark, data_dir, out_dir=corpus_dir)
    parts = [spark.read.text(f"{corpus_dir}/{part}").withColumn("split", F.lit(part)) for part in ("train", "test")]
    lines = sampling.shuffle_rows(parts[0].unionByName(parts[1]).select("split", "value"))
    out = new_run_dir(spark, "read_corpus_files")
    # Written once, because both kinds of lines are taken from it.
    labeled.decode_lines(lines.withColumnRenamed("shuffle_pos", "row_id")).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    usable = F.col("label").isNotNull() & F.col("sentence").isNotNull()
    decoded.filter(~usable).select("row_id", "split", "value").write.parquet(f"{out}/rejected")
    return decoded.filter(usable).select("row_id", "split", "label", "sentence")


def prepare_corpus(
    spark: SparkSession,
    data_dir: str,
    seed: int = sampling.DEFAULT_SEED,
    out_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Clean, split and export the feed; returns the written corpus table.

    Writes ``rejected/`` (quarantine), ``corpus/`` (parquet, with split and
    line), ``unwritable/``, and the text folders ``all/``, ``train/`` and
    ``test/`` under ``out_dir``, by default in place of this job's earlier
    output. The same input and seed always give the same outputs, so a stopped
    run is simply rerun. A folder that the caller names must be new unless
    ``mode="overwrite"``.
    """
    def write(out: str) -> None:
        posts = read_raw_posts(spark, data_dir)
        cleaning.rejected_posts(posts).write.mode(mode).parquet(f"{out}/rejected")
        sinks.unwritable(_write_split(posts, out, seed, mode)).write.mode(mode).parquet(f"{out}/unwritable")

    out = _output(spark, data_dir, "prepare_corpus", out_dir, write)
    return spark.read.parquet(f"{out}/corpus").select("file_name", "line_no", "label", "sentence", "split", "line")


def sink_labeled_tuples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Cleaned sentences as tuple-literal lines; writes them as text.

    Writes ``lines/`` (text) and ``unwritable/`` (rows with a reason) under
    ``out_dir``, by default in place of this job's earlier output. A folder that
    the caller names must be new unless ``mode="overwrite"``.
    """
    corpus = sinks.with_tuple_line(cleaning.clean_posts(read_raw_posts(spark, data_dir)))

    def write(out: str) -> None:
        sinks.write_tuple_text(corpus, f"{out}/lines", mode)
        sinks.unwritable(corpus).write.mode(mode).parquet(f"{out}/unwritable")

    _output(spark, data_dir, "sink_labeled_tuples", out_dir, write)
    return corpus.select("file_name", "line_no", "label", "line")
