"""Exact splits, shuffles and folds: sizes, coverage and partition independence."""

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import sampling


def frame(spark, n, parts=4):
    rows = [("f", i, i % 2, f"s{i % 7}") for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, label int, sentence string").repartition(parts)


@pytest.mark.parametrize("n,train", [(0, 0), (1, 0), (10, 9), (399, 359), (1000, 900)])
def test_split_sizes(spark, n, train):
    out = sampling.train_test_split(frame(spark, n))
    got = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert got.get("train", 0) == train and got.get("test", 0) == n - train


def test_shuffle_is_permutation_and_partition_independent(spark):
    a = sampling.shuffle_rows(frame(spark, 500, 3), seed=5)
    b = sampling.shuffle_rows(frame(spark, 500, 11).orderBy(F.desc("line_no")), seed=5)
    pa = sorted((r.line_no, r.shuffle_pos) for r in a.collect())
    pb = sorted((r.line_no, r.shuffle_pos) for r in b.collect())
    assert pa == pb
    assert sorted(p for _, p in pa) == list(range(1, 501))
    c = sampling.shuffle_rows(frame(spark, 500), seed=6)
    assert sorted((r.line_no, r.shuffle_pos) for r in c.collect()) != pa


def test_repeated_rows_take_distinct_positions(spark):
    rows = [("f", 1, 0, "same")] * 5 + [("f", i, 1, "x") for i in range(2, 7)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label int, sentence string")
    out = sampling.shuffle_rows(df, seed=1).collect()
    assert sorted(r.shuffle_pos for r in out) == list(range(1, 11))
    assert len(out) == 10


def test_hot_rows_numbered_in_chunks(spark):
    from sentiflow.operators.ordering import shuffle_positions

    rows = [("f", 1, 0, "hot")] * 7 + [("f", 2, 1, "warm")] * 3 + [("f", i, 1, "x") for i in range(3, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label int, sentence string")
    for chunk in (1, 2, 3, 1 << 20):
        out = shuffle_positions(df, seed=5, copy_chunk=chunk).collect()
        assert sorted(r.shuffle_pos for r in out) == list(range(1, 17))
        assert {r._total for r in out} == {16}
        per_row = {}
        for r in out:
            per_row[r.sentence] = per_row.get(r.sentence, 0) + 1
        assert per_row["hot"] == 7 and per_row["warm"] == 3
        again = shuffle_positions(df.repartition(5), seed=5, copy_chunk=chunk).collect()
        assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out)


def test_random_split_is_repeatable(spark):
    df = frame(spark, 2000)
    a = {r.line_no: r.split for r in sampling.random_split(df, 3).collect()}
    b = {r.line_no: r.split for r in sampling.random_split(df.repartition(7), 3).collect()}
    assert a == b
    n_train = sum(1 for v in a.values() if v == "train")
    assert abs(n_train - 1800) <= 4 * (0.09 * 2000) ** 0.5 + 1


def test_folds_cover_rows(spark):
    out = sampling.assign_folds(frame(spark, 300), k=3, seed=9)
    counts = {r.fold: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2} and sum(counts.values()) == 300


def test_limit_in_file_order(spark):
    rows = [(f"f{i % 3}", i // 3 + 1, 0, "s") for i in range(30)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label int, sentence string")
    kept = sampling.limit_rows_in_file_order(df, 12).collect()
    assert sorted((r.file_name, r.line_no) for r in kept) == sorted(
        sorted((r[0], r[1]) for r in rows)[:12]
    )
    assert sampling.limit_rows_in_file_order(df, 0).count() == 30


def test_split_plan_has_no_unpartitioned_row_window(spark):
    out = sampling.train_test_split(frame(spark, 100))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or "_bucket" in plan
