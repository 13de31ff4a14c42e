"""Written outputs read back: corpus text, score CSVs and delimited predictions."""

import glob
import os
from collections import Counter

from sentiflow.operators.partitioning import spread_narrow_scan
from sentiflow.plans import evaluation, exports, feed
from sentiflow.sources import labeled


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_prepare_corpus_rerun_is_identical_and_round_trips(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    table = exports.prepare_corpus(spark, data_dir, seed=42, out_dir=first)
    exports.prepare_corpus(spark, data_dir, seed=42, out_dir=second)
    for part in ("all", "train", "test"):
        assert _lines(os.path.join(first, part)) == _lines(os.path.join(second, part))

    corpus = Counter((r.label, r.sentence) for r in feed.clean_corpus(spark, data_dir).collect())
    n = sum(corpus.values())
    all_lines, train_lines, test_lines = (_lines(os.path.join(first, p)) for p in ("all", "train", "test"))
    assert len(all_lines) == n
    assert len(train_lines) == int(n * 0.9) and len(test_lines) == n - int(n * 0.9)
    assert Counter(train_lines) + Counter(test_lines) == Counter(all_lines)

    decoded = labeled.decode_lines(
        spark.createDataFrame([("all", i, v) for i, v in enumerate(all_lines)], "file_name string, line_no bigint, value string")
    )
    assert Counter((r.label, r.sentence) for r in decoded.collect()) == corpus
    assert table.filter("split = 'train'").count() == int(n * 0.9)
    rejected = spark.read.parquet(os.path.join(first, "rejected")).count()
    assert rejected == feed.rejected_rows(spark, data_dir).count()


def test_sink_scores_writes_one_csv_folder_per_run(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "scores")
    rows = evaluation.sink_scores(spark, data_dir, out_dir=out)
    back = spark.read.option("header", True).schema("label int, score double, run_id bigint").csv(out)
    expected = Counter((r.run_id, r.label, r.score) for r in rows.collect())
    assert Counter((r.run_id, r.label, r.score) for r in back.collect()) == expected
    for part in glob.glob(os.path.join(out, "run_id=*", "part-*.csv")):
        with open(part, encoding="utf-8") as f:
            assert f.readline().rstrip("\n") == "label,score"


def test_sink_predictions_round_trip(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "predictions")
    rows = evaluation.sink_predictions(spark, data_dir, out_dir=out)
    schema = "run_id bigint, row_no bigint, label int, raw0 double, raw1 double, prob0 double, prob1 double"
    back = spark.read.option("header", True).option("sep", " ").schema(schema).csv(out)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in rows.collect())


def test_sink_labeled_tuples_lines_decode_to_the_cleaned_corpus(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "tuples")
    rows = exports.sink_labeled_tuples(spark, data_dir, out_dir=out).collect()
    written = _lines(os.path.join(out, "lines"))
    assert Counter(written) == Counter(r.line for r in rows)
    decoded = labeled.decode_lines(
        spark.createDataFrame([("t", i, v) for i, v in enumerate(written)], "file_name string, line_no bigint, value string")
    )
    corpus = Counter((r.label, r.sentence) for r in feed.clean_corpus(spark, data_dir).collect())
    assert Counter((r.label, r.sentence) for r in decoded.collect()) == corpus
    assert spark.read.parquet(os.path.join(out, "unwritable")).count() == 0


def test_roc_from_score_file_writes_curve_and_quarantine(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "roc")
    curve = evaluation.roc_from_score_file(spark, data_dir, out_dir=out)
    assert curve.count() == spark.read.parquet(os.path.join(out, "curve")).count() > 0
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    expected = evaluation.rejected_score_lines(spark, data_dir)
    assert Counter(tuple(r) for r in rejected.collect()) == Counter(tuple(r) for r in expected.collect())


def test_corpus_files_are_decoded_once_however_often_the_rows_are_read(spark, data_root):
    rows = exports.read_corpus_files(spark, os.path.join(data_root, "sf0.001"))
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == feed.clean_corpus(spark, os.path.join(data_root, "sf0.001")).count()


def test_spreading_a_shuffled_input_runs_nothing(spark, data_root):
    scan = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_posts.parquet"))
    shuffled = scan.groupBy("value").count()
    spark.sparkContext.setJobGroup("spread", "spread")
    try:
        assert spread_narrow_scan(shuffled, 100) is shuffled
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spread_narrow_scan(scan, 100).rdd.getNumPartitions() == 100
