"""Jobs whose written files feed other jobs: text corpora, tuned scores, stored models."""

import os
import shutil
from collections import Counter

import pytest

from sentiflow.operators import features, metrics
from sentiflow.plans import exports, feed, training
from sentiflow.streaming import feed as streams


def test_corpus_text_reads_back_with_stable_ids(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    table = exports.train_test_split(spark, data_dir, out_dir=f"{scratch}/corpus")
    first = exports.read_corpus_files(spark, data_dir, corpus_dir=f"{scratch}/corpus").collect()
    again = exports.read_corpus_files(spark, data_dir, corpus_dir=f"{scratch}/corpus").collect()
    assert Counter((r.split, r.label, r.sentence) for r in first) == Counter((r.split, r.label, r.sentence) for r in table.collect())
    assert len({r.row_id for r in first}) == len(first) == feed.clean_corpus(spark, data_dir).count()
    assert sorted(first) == sorted(again)


def test_tuned_predictions_score_every_held_out_line(spark, sf0001, scratch):
    rows = training.tuned_predictions(spark, sf0001, run_id=15, out_dir=f"{scratch}/tuned").collect()
    held_out = training.labeled.labeled_lines(spark, sf0001, "test_lines").collect()
    assert Counter((r.file_name, r.line_no, r.label, r.sentence) for r in rows) == Counter(tuple(r) for r in held_out)
    best = training.best_params(spark, sf0001, run_id=15).first()
    assert {r.value for r in rows} == {best.value}
    scores = spark.read.option("header", True).csv(f"{scratch}/tuned/scores")
    assert scores.count() == len(rows) and scores.columns == ["label", "score", "run_id"]
    assert spark.read.parquet(f"{scratch}/tuned/curve").count() > 1


def test_restarted_scoring_keeps_its_first_model(spark, sf0001, scratch):
    data_dir = f"{scratch}/in"
    os.makedirs(f"{data_dir}/raw_posts.parquet")
    posts = spark.read.parquet(f"{sf0001}/raw_posts.parquet")
    shutil.copyfile(f"{sf0001}/train_lines.parquet", f"{data_dir}/train_lines.parquet")
    posts.limit(200).coalesce(1).write.mode("append").parquet(f"{data_dir}/raw_posts.parquet")
    first = streams.stream_score_posts(spark, data_dir, f"{scratch}/out").collect()
    one = {(r.file_name, r.line_no): r.raw0 for r in first}
    shutil.copyfile(f"{sf0001}/test_lines.parquet", f"{data_dir}/train_lines.parquet")
    posts.limit(200).coalesce(1).write.mode("append").parquet(f"{data_dir}/raw_posts.parquet")
    both = streams.stream_score_posts(spark, data_dir, f"{scratch}/out").collect()
    assert len(both) == 2 * len(first) > 0
    assert all(r.raw0 == pytest.approx(one[r.file_name, r.line_no]) for r in both)


def test_classification_report_counts_each_class(spark):
    rows = spark.createDataFrame([(1, 1, 1.0), (1, 1, 0.0), (1, 0, 0.0), (1, 0, 0.0), (2, 0, 0.0)], "run_id bigint, label int, prediction double")
    found = {(r.run_id, r["class"]): tuple(r)[2:] for r in metrics.classification_report(rows).collect()}
    assert found[1, 1] == (2, 1, 1, 1.0, 0.5, pytest.approx(2 / 3))
    assert found[1, 0] == (2, 3, 2, pytest.approx(2 / 3), 1.0, pytest.approx(0.8))
    assert found[2, 1] == (0, 0, 0, None, None, None)


def test_widths_beyond_vector_sizes_are_refused():
    assert features.width_for("SVM", 99_999_999_999) is None
    assert features.width_for("MLP", (1 << 31) - 1) == (1 << 31) - 1
