"""Word weights and weekly backtests against plain Python, on small posts made up for the tests."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import metrics, weights
from sentiflow.operators.backtest import backtest
from sentiflow.plans import training

WIDTH = 1 << 18


def lines(rng, n, null_every=17):
    words = "good bad fine poor sun rain Sun".split()
    return [(f"f{i % 3}", i // 2, rng.randrange(2), None if i % null_every == 5 else " ".join(rng.choice(words) for _ in range(rng.randrange(0, 7)))) for i in range(n)]


def fit(rows, a=1.0):
    """Prior and weight per word of a naive Bayes margin."""
    counts, n = (Counter(), Counter()), [0, 0]
    for label, sentence in rows:
        n[label] += 1
        counts[label].update((sentence or "").lower().split(" "))
    totals = [sum(c.values()) for c in counts]

    def weight(word):
        return math.log((counts[1][word] + a) / (totals[1] + a * WIDTH)) - math.log((counts[0][word] + a) / (totals[0] + a * WIDTH))

    return math.log(n[1] + a) - math.log(n[0] + a), weight


def test_explanations_equal_plain_sums(spark):
    rng = random.Random(1)
    train, test = lines(rng, 200), lines(rng, 60)
    test[7] = ("f1", 3, 0, "never seen good good")
    test.append(test[7])
    schema = "file_name string, line_no long, label int, sentence string"
    prior, weight = fit([r[2:] for r in train])
    want = []
    for name, line, label, sentence in test:
        counts = Counter((sentence or "").lower().split(" "))
        margin = prior + sum(c * weight(w) for w, c in counts.items())
        want += [(name, line, label, float(margin > 0), w, c, round(c * weight(w), 9)) for w, c in counts.items()]
    got = weights.explain(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema), WIDTH).collect()
    assert sorted((*r[:6], round(r.weight, 9)) for r in got) == sorted(want)


def test_explained_classes_are_those_of_predict(spark, sf0001):
    explained = training.explain_predictions(spark, sf0001)
    assert explained.columns == ["file_name", "line_no", "label", "prediction", "word", "count", "weight"]
    sums = {r[:2]: r[2:] for r in explained.groupBy("file_name", "line_no").agg(F.sum("weight"), F.max("prediction")).collect()}
    offsets = set()
    for r in training.predict(spark, sf0001).collect():
        total, prediction = sums[r.file_name, r.line_no]
        assert prediction == r.prediction
        offsets.add(round(r.raw1 - r.raw0 - total, 6))
    assert max(offsets) - min(offsets) < 1e-5  # the difference of the priors


@pytest.mark.parametrize("share", [1, 50, 10**9])
def test_weights_reach_common_rare_and_unknown_words(spark, share):
    rows = [(i, "the" if i % 2 else f"w{i % 20}") for i in range(400)] + [(900, None), (901, "unknown")]
    uses = Counter(w for _, w in rows)
    table = [(w, float(len(w) + i), n) for i, (w, n) in enumerate(uses.items()) if w not in (None, "unknown")]
    got = weights.with_weights(spark.createDataFrame(rows, "id long, word string"), spark.createDataFrame(table, "word string, weight double, uses long"), ["word"], "id", share)
    known = {w: x for w, x, _ in table}
    assert got.columns == ["id", "word", "weight"]
    assert {r.id: r.weight for r in got.collect()} == {i: known.get(w) for i, w in rows} and got.count() == len(rows)


def plain_backtest(rows):
    weeks, out = defaultdict(list), {}
    for week, label, sentence in rows:
        weeks[week].append((label, sentence))
    for week in sorted(weeks)[1:]:
        earlier = [r for w, held in weeks.items() if w < week for r in held]
        prior, weight = fit(earlier)
        scores = ([], [])
        for label, sentence in weeks[week]:
            scores[label].append(round(prior + sum(map(weight, (sentence or "").lower().split(" "))), 6))
        pairs = [(p > n) + (p == n) / 2 for p in scores[1] for n in scores[0]]
        out[week] = (len(earlier), len(weeks[week]), round(sum(pairs) / len(pairs), 9) if pairs else None)
    return out


def test_backtest_equals_a_fit_per_week(spark):
    rng = random.Random(2)
    rows = [(datetime.date(2024, 1, 1) + datetime.timedelta(weeks=rng.choice([0, 1, 1, 2, 5])), label, sentence) for _, _, label, sentence in lines(rng, 400)]
    rows += [(datetime.date(2024, 3, 4), 1, "good sun")] * 3
    schema = "week date, label int, sentence string"

    def run(some):
        return {r.week: (r.n_train, r.n_test, r.auc if r.auc is None else round(r.auc, 9)) for r in backtest(spark.createDataFrame(some, schema), "week", WIDTH).collect()}

    whole = run(rows)
    assert whole == plain_backtest(rows) and whole[datetime.date(2024, 3, 4)][2] is None
    last = datetime.date(2024, 1, 15)
    assert run([r for r in rows if r[0] <= last]) == {w: v for w, v in whole.items() if w <= last}
    assert run([]) == {}


def test_backtest_neither_sorts_words_nor_sums_them_before_they_meet(spark, monkeypatch):
    rows = [(datetime.date(2024, 1, 1) + datetime.timedelta(weeks=i // 50), label, sentence) for i, (_, _, label, sentence) in enumerate(lines(random.Random(3), 200))]
    seen = []
    monkeypatch.setattr("sentiflow.operators.backtest.score_counts", lambda margins, *rest: seen.append(margins) or metrics.score_counts(margins, *rest))
    backtest(spark.createDataFrame(rows, "week date, label int, sentence string"), "week", WIDTH)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan
    assert "Aggregate" not in plan[plan.index("hashpartitioning(_row"):]


def test_weeks_begin_on_monday(spark, sf0001):
    found = training.weekly_backtest(spark, sf0001).collect()
    assert len(found) > 5 and all(r.week.weekday() == 0 and 0 < r.auc < 1 for r in found)
    assert sum(r.auc for r in found[-6:]) / 6 > 0.65
    assert sorted(r.n_train for r in found) == [r.n_train for r in sorted(found, key=lambda r: r.week)]


def test_naive_bayes_table_equals_plain_counts(spark):
    rows = lines(random.Random(4), 120)
    train = spark.createDataFrame(rows, "file_name string, line_no long, label int, sentence string")
    table = training.naive_bayes_table(train, 64).toPandas()
    counts = [sum(r[2] == k for r in rows) for k in (0, 1)]
    for label, part in table.groupby("label"):
        assert len(part) == 64 and sum(map(math.exp, part.log_likelihood)) == pytest.approx(1)
        assert part.log_prior.unique() == pytest.approx([math.log(counts[label] + 1) - math.log(sum(counts) + 2)])
