"""Classifier outputs obey their laws and are repeatable."""

import math

from pyspark.sql import functions as F

from sentiflow.operators import models
from sentiflow.operators.features import HEADROOM
from sentiflow.operators.vocabulary import vocabulary_size
from sentiflow.sources.labeled import labeled_lines


def data(spark, sf001):
    return labeled_lines(spark, sf001, "train_lines"), labeled_lines(spark, sf001, "test_lines")


def test_svm_and_fm_laws(spark, sf001):
    train, test = data(spark, sf001)
    width = 4096
    svm = models.score(models.fit(train, models.ModelSettings("SVM", width, max_iter=2)), test, ("label",))
    rows = svm.collect()
    assert all(r.raw0 == -r.raw1 and r.prob0 is None and r.prediction == float(r.raw1 > 0) for r in rows)
    fm_s = models.ModelSettings("FMC", width, max_iter=2, seed=42, step_size=0.01)
    fm = models.score(models.fit(train, fm_s), test, ("label",)).collect()
    for r in fm:
        assert abs(r.prob1 - 1 / (1 + math.exp(-r.raw1))) < 1e-12 and abs(r.raw0 + r.raw1) < 1e-12
    fm2 = models.score(models.fit(train, fm_s), test, ("label",)).collect()
    assert [r.raw1 for r in fm] == [r.raw1 for r in fm2]


def test_naive_bayes_probabilities(spark, sf001):
    train, test = data(spark, sf001)
    width = int(vocabulary_size(train).first()[0] * HEADROOM)
    nb = models.score(models.fit(train, models.ModelSettings("NB", width)), test, ("label",)).collect()
    for r in nb:
        m = max(r.raw0, r.raw1)
        z = math.exp(r.raw0 - m) + math.exp(r.raw1 - m)
        assert abs(r.prob1 - math.exp(r.raw1 - m) / z) < 1e-9
        assert r.prediction == float(r.raw1 > r.raw0)


def test_unknown_classifier_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        models.classifier_stage(models.ModelSettings("LR", 10))


def test_svm_and_perceptron_beat_chance_on_held_out_lines(spark, sf001):
    from sentiflow.operators import metrics
    from sentiflow.plans import training

    for job in (training.train_linear_svm, training.train_mlp):
        scored = job(spark, sf001)
        counts = metrics.score_counts(scored, [], F.col("raw1"), F.col("label") == 1)
        auc = metrics.auc_from_counts(counts, []).first()["auc"]
        assert auc > 0.7, (job.__name__, auc)


def test_factorization_machines_have_a_fixed_seed_without_a_setting():
    seeds = {models.classifier_stage(models.ModelSettings("FMC", 8, seed=s)).getSeed() for s in (None, models.DEFAULT_SEED)}
    assert seeds == {models.DEFAULT_SEED}


def test_wide_perceptrons_and_factorization_machines_fit_and_score_sparse_rows(spark):
    from pyspark.ml.linalg import SparseVector

    # As dense vectors, the 400 rows would take 640 MB.
    width = 200_000
    rows = [(i % 2, SparseVector(width, {i % 2: 1.0, 400 * i + 7: 1.0})) for i in range(400)]
    df = spark.createDataFrame(rows, ["label", "features"]).repartition(2)
    for s in (models.ModelSettings("MLP", width), models.ModelSettings("FMC", width, max_iter=2, reg_param=0.0)):
        scored = models.classifier_stage(s).fit(df).transform(df)
        assert scored.where("prediction = label").count() == 400, s.classifier


def test_gradients_match_differences_of_the_loss():
    import numpy as np

    from sentiflow.operators import sparse_models as sm

    random = np.random.default_rng(1)
    rows, idx = np.repeat(np.arange(6), 3), np.concatenate([random.choice(9, 3, replace=False) for _ in range(6)])
    x, label = random.normal(size=18), np.array([0, 1, 1, 0, 1, 0])
    for shape in (sm.Perceptron([9, 2]), sm.Perceptron([9, 4, 3, 2]), sm.FactorizationMachine(9, factors=3, spread=1.0)):
        w = shape.start(random)

        def loss(v):
            return shape.gradient(*sm._split(shape, v), rows, idx, x, label)

        _, by_entry, by_rest = loss(w)
        table = np.zeros((9, shape.columns))
        np.add.at(table, idx, by_entry)
        steps = np.eye(len(w)) * 1e-5
        wanted = [(loss(w + e)[0] - loss(w - e)[0]) / 2e-5 for e in steps]
        assert np.allclose(np.concatenate([table.ravel(), by_rest]), wanted, atol=1e-6)


def test_fewer_fits_run_at_once_when_models_are_large():
    def at_once(width):
        return models.fits_at_once(20, [models.ModelSettings("FMC", width), models.ModelSettings("SVM", 10)])

    assert at_once(10) == 20 and at_once(models.WEIGHTS_AT_ONCE) == 1


def test_descent_keeps_no_second_copy_of_the_weights():
    import numpy as np

    from sentiflow.operators.sparse_models import gradient_descent

    start = np.array([4.0, -2.0])
    found = gradient_descent(lambda w: (0.0, w - 1.0), start, steps=2, step_size=0.5, reg_param=0.1)
    first = np.array([4.0, -2.0]) - 0.5 * (np.array([3.0, -3.0]) + 0.1 * np.array([4.0, -2.0]))
    assert found is start
    assert np.allclose(found, first - 0.5 / 2**0.5 * (first - 1.0 + 0.1 * first))
