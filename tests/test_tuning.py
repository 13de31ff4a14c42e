"""Cross-validation tables agree with each other and pick the best candidate."""

from collections import defaultdict

from sentiflow.operators.tuning import pick_best
from sentiflow.plans import corpus, training


def test_pick_best_takes_the_earliest_of_tied_candidates():
    assert pick_best([(2, 0.7), (0, 0.7), (1, 0.6)]) == 0
    assert pick_best([(0, None), (1, 0.5)]) == 1
    assert pick_best([(0, None)]) is None


def test_cv_metrics_are_fold_means_and_best_params_is_their_argmax(spark, sf0001):
    folds = sorted(training.cross_validate(spark, sf0001, run_id=12).collect())
    assert folds == sorted(training.cross_validate(spark, sf0001, run_id=12).collect())
    per_pos = defaultdict(list)
    for r in folds:
        per_pos[r.grid_pos].append(r.auc)
    assert {len(v) for v in per_pos.values()} == {3}
    metrics = {r.grid_pos: r.avg_auc for r in training.cv_metrics(spark, sf0001, run_id=12).collect()}
    for pos, aucs in per_pos.items():
        assert abs(metrics[pos] - sum(aucs) / len(aucs)) < 1e-12
    best = training.best_params(spark, sf0001, run_id=12).collect()
    assert len(best) == 1
    assert best[0].grid_pos == pick_best(list(metrics.items()))


def test_text_classifier_fit_accepts_and_rejects_runs_by_their_settings(spark, sf0001):
    import os

    import pandas as pd

    settings = pd.read_parquet(os.path.join(sf0001, "run_settings.parquet"))
    widths = {r.run_id: r.width for r in corpus.feature_width(spark, sf0001).collect()}
    got = {r.run_id: r for r in training.text_classifier_fit(spark, sf0001).collect()}
    assert set(got) == set(int(x) for x in settings["run_id"])
    for _, s in settings.iterrows():
        run_id = int(s.run_id)
        if s.classifier not in ("SVM", "FMC", "NB", "MLP"):
            reason = "unknown classifier"
        elif widths[run_id] is None:
            reason = "bad width"
        elif s.classifier != "MLP" and (s.reg_params is None or len(s.reg_params) == 0 or min(s.reg_params) < 0):
            reason = "bad grid"
        else:
            reason = None
        row = got[run_id]
        assert (row.accepted, row.reason) == (reason is None, reason), run_id
        if reason is None:
            assert row.test_auc is not None and 0.0 <= row.test_auc <= 1.0
        else:
            assert row.test_auc is None


def test_perceptron_tuning_scores_its_single_candidate(spark, sf0001):
    folds = training.cross_validate_features(spark, sf0001).collect()
    assert sorted((r.grid_pos, r.fold) for r in folds) == [(0, 0), (0, 1)]
    assert all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in folds)
    out = training.tune_evaluate_mlp(spark, sf0001).collect()
    assert len(out) == 1 and out[0].best and out[0].param == "stepSize"
    assert out[0].test_auc is not None and 0.0 <= out[0].test_auc <= 1.0


def test_tuned_naive_bayes_marks_the_best_candidate(spark, sf0001):
    rows = training.tune_evaluate_nb(spark, sf0001).collect()
    assert sorted(r.grid_pos for r in rows) == [0, 1, 2]
    assert all(r.param == "smoothing" for r in rows)
    best = [r for r in rows if r.best]
    assert len(best) == 1
    assert best[0].grid_pos == pick_best([(r.grid_pos, r.avg_auc) for r in rows])
    assert len({r.test_auc for r in rows}) == 1 and 0.0 <= rows[0].test_auc <= 1.0


def test_widths_share_folds_and_the_best_pair_is_refitted(spark, sf0001):
    from sentiflow.plans import training

    rows = training.tune_feature_width(spark, sf0001, run_id=15, widths=(256, 1 << 14, 256)).collect()
    assert len({(r.width, r.grid_pos) for r in rows}) == len(rows) and {r.width for r in rows} == {256, 1 << 14}
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].avg_auc == max(r.avg_auc for r in rows)
    assert len({r.test_auc for r in rows}) == 1 and rows[0].test_auc > 0.5
    # A width tuned alone gives the same figures, so the folds don't depend on the other widths.
    alone = training.tune_feature_width(spark, sf0001, run_id=15, widths=(256,)).collect()
    assert [round(r.avg_auc, 9) for r in alone] == [round(r.avg_auc, 9) for r in rows if r.width == 256]


def test_search_frees_the_weights_of_every_model_it_has_scored(spark, sf0001, monkeypatch):
    from sentiflow.operators.sparse_models import SparseClassifierModel
    from sentiflow.plans import training

    freed, release = [], SparseClassifierModel.release

    def counted(model):
        freed.append(model._shared is not None)
        release(model)

    monkeypatch.setattr(SparseClassifierModel, "release", counted)
    aucs = training.cross_validate_features(spark, sf0001)
    assert freed == [True] * aucs.count()
