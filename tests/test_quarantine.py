"""Label conflicts and the quarantines of tuple-text and score-file lines."""

import os
from collections import defaultdict

from sentiflow.operators import cleaning
from sentiflow.plans import corpus, evaluation
from sentiflow.sources.tables import RAW_POSTS, read_table


def _brute_force_conflicts(values):
    per_id = defaultdict(lambda: [0, 0])
    for v in values:
        first = v.split(",")[0]
        if len(first) < 2 or first[1] not in "0123456789":
            continue
        label = int(first[1]) // 4
        if label not in (0, 1):
            continue
        parts = v.split(",")
        if len(parts) < 2:
            continue
        pid = parts[1]
        if len(pid) >= 2 and pid.startswith('"') and pid.endswith('"'):
            pid = pid[1:-1]
        if pid == "":
            continue
        per_id[pid][label] += 1
    return {
        (pid, neg + pos, neg, pos) for pid, (neg, pos) in per_id.items() if neg and pos
    }


def test_label_conflicts_matches_brute_force(spark):
    # Made-up feed lines: one id with both labels (and a repeated copy), one
    # with a single label, polarity 2 counted as label 0, an unreadable line,
    # a bad label, a line without an id field and an unquoted id.
    values = [
        '"0","11","d","q","u","bad day"',
        '"4","11","d","q","u","bad day"',
        '"4","11","d","q","u","bad day"',
        '"0","12","d","q","u","only negative"',
        '"2","13","d","q","u","neutral"',
        '"4","13","d","q","u","happy"',
        '"x","13","d","q","u","unreadable"',
        '"8","14","d","q","u","bad label"',
        '"4","14","d","q","u","fine"',
        '"0"',
        '"0",15,d',
        '"4","15","d"',
        '"4","",""',
        '"0","","x"',
    ]
    rows = [("f", i + 1, None, v) for i, v in enumerate(values)]
    posts = spark.createDataFrame(rows, RAW_POSTS)
    got = {tuple(r) for r in cleaning.label_conflicts(posts).collect()}
    assert got == _brute_force_conflicts(values)
    assert ("11", 3, 1, 2) in got and ("13", 2, 1, 1) in got and ("15", 2, 1, 1) in got


def test_tuple_quarantine_and_accepted_lines_cover_both_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    total = sum(read_table(spark, data_dir, t).count() for t in ("train_lines", "test_lines"))
    accepted = corpus.scan_labeled_tuples(spark, data_dir).count()
    rejected = corpus.rejected_labeled_lines(spark, data_dir)
    assert accepted + rejected.count() == total
    assert rejected.filter("reason is null").count() == 0


def test_score_quarantine_and_usable_lines_cover_all_data_lines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    data_lines = read_table(spark, data_dir, "score_lines").filter("line_no > 1").count()
    usable = evaluation.scan_scores(spark, data_dir).count()
    rejected = evaluation.rejected_score_lines(spark, data_dir).count()
    assert usable + rejected == data_lines


def test_labeled_frame_row_ids_are_unique_and_stable(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    first = {(r.split, r.file_name, r.line_no): r.row_id for r in corpus.labeled_frame(spark, data_dir).collect()}
    assert len(set(first.values())) == len(first)
    assert all(row_id & 0xFFFFFFFF == line_no for (_, _, line_no), row_id in first.items())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {(r.split, r.file_name, r.line_no): r.row_id for r in corpus.labeled_frame(spark, data_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == first
