"""Exact ROC/AUC against the worked example and a brute-force pair count."""

import random

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import metrics

POS = [0.9, 0.8, 0.7, 0.3]
NEG = [0.7, 0.4, 0.2, 0.1]


def example(spark):
    rows = [("r", s, 1) for s in POS] + [("r", s, 0) for s in NEG]
    return spark.createDataFrame(rows, "g string, score double, label int")


def test_auc_example_and_swap(spark):
    df = example(spark)
    pos1 = metrics.score_counts(df, ["g"], F.col("score"), F.col("label") == 1)
    pos0 = metrics.score_counts(df, ["g"], F.col("score"), F.col("label") == 0)
    assert metrics.auc_from_counts(pos1, ["g"]).first()["auc"] == 0.84375
    assert metrics.auc_from_counts(pos0, ["g"]).first()["auc"] == 0.15625


def test_roc_example(spark):
    counts = metrics.score_counts(example(spark), ["g"], F.col("score"), F.col("label") == 1)
    curve = sorted(
        ((r.threshold, r.fpr, r.tpr) for r in metrics.roc_from_counts(counts, ["g"]).collect()),
        reverse=True,
    )
    assert curve == [
        (float("inf"), 0.0, 0.0),
        (0.9, 0.0, 0.25),
        (0.8, 0.0, 0.5),
        (0.7, 0.25, 0.75),
        (0.4, 0.5, 0.75),
        (0.3, 0.5, 1.0),
        (0.1, 1.0, 1.0),
    ]


def brute_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_across_buckets(spark):
    random.seed(3)
    data = {}
    for g in range(3):
        data[g] = [(round(random.random(), 3 if g == 0 else 6), random.random() < 0.4) for _ in range(3000)]
    data[3] = [(0.5, True)] * 10  # one class only
    rows = [(g, s, int(l)) for g, v in data.items() for s, l in v]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    counts = metrics.score_counts(df, ["g"], F.col("score"), F.col("label") == 1)
    got = {r.g: r.auc for r in metrics.auc_from_counts(counts, ["g"]).collect()}
    for g, v in data.items():
        exp = brute_auc([(s, int(l)) for s, l in v])
        assert (got[g] is None and exp is None) or abs(got[g] - exp) < 1e-12
    binned = {r.g: r.auc for r in metrics.binned_auc_from_counts(counts, ["g"]).collect()}
    assert abs(binned[0] - got[0]) < 1e-12  # at most 1,000 distinct scores: exact
    assert abs(binned[1] - got[1]) < 0.01


def test_roc_rates_never_decrease_and_end_at_one(spark):
    random.seed(4)
    rows = [("a", round(random.random(), 2), int(random.random() < 0.5)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    counts = metrics.score_counts(df, ["g"], F.col("score"), F.col("label") == 1)
    curve = sorted((-r.threshold, r.fpr, r.tpr) for r in metrics.roc_from_counts(counts, ["g"]).collect())
    fprs = [c[1] for c in curve]
    tprs = [c[2] for c in curve]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)
    assert curve[0][1:] == (0.0, 0.0) and curve[-1][1:] == (1.0, 1.0)
    # No kept interior point lies on a straight step continuation.
    assert len(curve) <= 102


def test_binned_auc_stays_within_its_error_bound(spark, data_root):
    import os

    from sentiflow.plans import evaluation
    from sentiflow.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.1")
    got = {r.run_id: r.auc for r in evaluation.binned_auc(spark, data_dir).collect()}
    exact = {r.run_id: r.auc for r in evaluation.auc(spark, data_dir).collect()}
    scores = read_table(spark, data_dir, "predictions").select("run_id", "label", F.col("raw_prediction")[1].alias("score")).toPandas()
    coarse = 0
    for run_id, run in scores.groupby("run_id"):
        sizes = run.groupby("score").size().sort_index(ascending=False).to_numpy()
        per_bin = -(-len(sizes) // 1000)
        largest = max(sizes[k : k + per_bin].sum() for k in range(0, len(sizes), per_bin))
        bound = 1e-12 if per_bin == 1 else largest / run.label.value_counts().max()
        assert abs(got[run_id] - exact[run_id]) <= bound
        coarse += per_bin > 1
    assert coarse


def test_bins_are_never_more_than_asked_for(spark):
    # Scores fall as 1, 1, 0, 0, 1 ...: three bins of two scores, then one of one.
    counts = spark.createDataFrame([(float(-i), *pn) for i, pn in enumerate([(1, 0), (1, 0), (0, 1), (0, 1), (1, 0)])], "score double, p long, n long")
    assert metrics.binned_auc_from_counts(counts, [], bins=5).first().auc == pytest.approx(2 / 3)
    # Two bins: scores 1-3 and 4-5, so the points are (0, 0), (1/2, 2/3) and (1, 1).
    assert metrics.binned_auc_from_counts(counts, [], bins=2).first().auc == pytest.approx((2 / 3) / 4 + (2 / 3 + 1) / 4)


def test_running_counts_do_not_depend_on_the_number_of_buckets(spark):
    rows = [("a", (i * 37 % 101) / 101, i % 3 == 0) for i in range(300)] + [("b", 0.5, True)]
    df = spark.createDataFrame(rows, "run string, score double, hit boolean")
    counts = metrics.score_counts(df, ["run"], F.col("score"), F.col("hit"))
    columns = ["run", "score", "cum_p", "cum_n", "idx", "next_p", "next_n", "tot_p", "tot_n", "n_scores"]
    default, one, many = (
        {tuple(r) for r in metrics.running_counts(counts, ["run"], n).select(columns).collect()} for n in (None, 1, 150)
    )
    assert len(one) == 102
    assert default == one
    assert many == one
