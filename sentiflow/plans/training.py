"""Jobs that train, score, cross-validate and tune the text classifiers."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ensure_checkpoint_dir, new_run_dir
from ..functions import text
from ..operators import features as feat
from ..operators import metrics, models, sampling, tuning, vocabulary, weights
from ..operators.backtest import backtest
from ..operators.cleaning import clean_posts
from ..sources import labeled, sinks
from ..sources.tables import read_raw_posts, read_table
from . import corpus

KEY = ("file_name", "line_no")
SCORED = (*KEY, "label")
DEFAULT_SMOOTHING = 1.0
FM_SEED = 42
# Runs fitted at the same time by text_classifier_fit.
DEFAULT_FIT_PARALLELISM = 4


def _train(spark, data_dir):
    return labeled.labeled_lines(spark, data_dir, "train_lines")


def _test(spark, data_dir):
    return labeled.labeled_lines(spark, data_dir, "test_lines")


def _vocab(df: DataFrame) -> int:
    return int(vocabulary.vocabulary_size(df).first()[0])


def naive_bayes_table(train: DataFrame, width: int, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Closed-form multinomial naive Bayes over hashed counts, per label and bucket.

    log_prior = ln(n_c + a) - ln(n + 2a); log_likelihood = ln(count_cj + a) -
    ln(total_c + a W). One aggregation reads the rows; it also counts them, by
    the first bucket of each, so all totals come from the stored bucket counts.
    The dense (label, bucket) grid is generated, not joined pairwise.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    a, w = float(smoothing), int(width)
    counts = weights.hashed_entries(train, w, ("label",)).groupBy("label", "idx").agg(
        F.sum("tf").alias("count"), F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("rows")
    ).checkpoint()
    # One row per class.
    totals = {r["label"]: r for r in counts.groupBy("label").agg(F.sum("count").alias("total"), F.sum("rows").alias("rows")).collect()}
    n = sum(r["rows"] for r in totals.values())

    def per_label(value):
        return F.when(F.col("label") == 0, F.lit(value(totals.get(0)))).otherwise(F.lit(value(totals.get(1))))

    prior = per_label(lambda r: math.log((r["rows"] if r else 0) + a) - math.log(n + 2 * a))
    total = per_label(lambda r: math.log(((r["total"] if r else None) or 0.0) + a * w))
    grid = spark.range(2 * w).select(
        F.floor(F.col("id") / w).cast("int").alias("label"), (F.col("id") % w).cast("int").alias("idx")
    )
    return grid.join(counts, ["label", "idx"], "left").select(
        "label", "idx", prior.alias("log_prior"), (F.log(F.coalesce("count", F.lit(0.0)) + F.lit(a)) - total).alias("log_likelihood")
    )


def train_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Closed-form multinomial naive Bayes table fitted on hashed training counts."""
    train = _train(spark, data_dir)
    width = int(_vocab(train) * feat.HEADROOM)
    return naive_bayes_table(train, width, smoothing)


def _fit_and_score(train: DataFrame, test: DataFrame, s: models.ModelSettings, keep=SCORED) -> DataFrame:
    model = models.fit(train, s)
    return models.score(model, test, keep)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test lines scored by naive Bayes (smoothing 1) fitted on the train lines."""
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    s = models.ModelSettings("NB", int(_vocab(train) * feat.HEADROOM), smoothing=DEFAULT_SMOOTHING)
    return _fit_and_score(train, test, s)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each word adds to the class of each test line, in the model that ``predict`` uses.

    Positive weights push towards label 1. Columns: file_name, line_no, label,
    prediction, word, count, weight.
    """
    train = _train(spark, data_dir)
    return weights.explain(_test(spark, data_dir), train, int(_vocab(train) * feat.HEADROOM), DEFAULT_SMOOTHING)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week of posts, the AUC of naive Bayes fitted on all earlier weeks.

    Weeks begin on Monday, UTC, and go by creation time. Columns: week (its
    Monday), n_train, n_test, auc.
    """
    posts = clean_posts(read_raw_posts(spark, data_dir), keep=("value",)).where(text.created_epoch_seconds("value").isNotNull())
    monday = F.date_sub(F.next_day(text.created_date("value"), "Mon"), 7)
    return backtest(posts.withColumn("week", monday), "week", smoothing=DEFAULT_SMOOTHING)


def train_linear_svm(
    spark: SparkSession, data_dir: str, width: int | None = None, max_iter: int = 2, reg_param: float = 0.1
) -> DataFrame:
    """Linear SVM (hinge loss, L2) on hashed counts; returns the scored test lines.

    ``width`` is the number of hash buckets, by default 1.1 times the training
    vocabulary. Set it for very large vocabularies: the model keeps one weight
    per bucket on the driver and in every task.
    """
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    s = models.ModelSettings(
        "SVM", width or int(_vocab(train) * feat.HEADROOM), reg_param=reg_param, max_iter=max_iter
    )
    return _fit_and_score(train, test, s)


def train_factorization_machine(
    spark: SparkSession, data_dir: str, width: int | None = None, max_iter: int = 2, reg_param: float = 0.1
) -> DataFrame:
    """Second-order factorization machine on hashed counts; returns the scored test lines.

    ``width`` as in ``train_linear_svm``, with nine weights per bucket.
    """
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    s = models.ModelSettings(
        "FMC", width or int(_vocab(train) * feat.HEADROOM), reg_param=reg_param, max_iter=max_iter, seed=FM_SEED
    )
    return _fit_and_score(train, test, s)


def train_mlp(
    spark: SparkSession, data_dir: str, width: int | None = None, max_iter: int = 10, step_size: float = 0.1
) -> DataFrame:
    """Feed-forward perceptron on TF-IDF features; returns the scored test lines.

    ``width`` is the number of hash buckets, by default the training vocabulary.
    """
    train, test = _train(spark, data_dir), _test(spark, data_dir)
    s = models.ModelSettings(
        "MLP", width or _vocab(train), max_iter=max_iter, seed=123, step_size=step_size, block_size=512, hidden_layers=[6]
    )
    return _fit_and_score(train, test, s)


def _exact_auc(scored: DataFrame) -> float | None:
    counts = metrics.score_counts(scored, [], F.col("raw1"), F.col("label") == 1)
    row = metrics.auc_from_counts(counts, []).first()
    return None if row is None else row["auc"]


def svm_holdout_auc(spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Raw posts to one number: clean, split 90/10, hash, fit a linear SVM, test AUC."""
    ensure_checkpoint_dir(spark)
    corpus = clean_posts(read_raw_posts(spark, data_dir))
    # The split feeds four jobs; a reliable checkpoint cuts its lineage once.
    split = sampling.train_test_split(corpus, seed).checkpoint()
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    sizes = split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    ).first()
    width = int(_vocab(train) * feat.HEADROOM)
    s = models.ModelSettings("SVM", width, reg_param=0.1, max_iter=2)
    auc = _exact_auc(_fit_and_score(train, test, s))
    schema = "n_train bigint, n_test bigint, num_features int, auc double"
    return spark.createDataFrame([(sizes["n_train"], sizes["n_test"], width, auc)], schema)


def score_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned raw posts scored by naive Bayes fitted on the training lines."""
    train = _train(spark, data_dir)
    s = models.ModelSettings("NB", int(_vocab(train) * feat.HEADROOM), smoothing=DEFAULT_SMOOTHING)
    model = models.fit(train, s)
    corpus = clean_posts(read_raw_posts(spark, data_dir))
    return models.score(model, corpus, (*KEY, "label", "sentence"))


def _settings(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "run_settings")


def param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning candidates of every submitted run."""
    return tuning.param_grid(_settings(spark, data_dir))


_FIT = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("test_auc", T.DoubleType()),
    ]
)


def text_classifier_fit(
    spark: SparkSession, data_dir: str, parallelism: int = DEFAULT_FIT_PARALLELISM
) -> DataFrame:
    """Validate every submitted run; fit accepted ones and report test AUC.

    Feature widths of all runs come from one pass over the training lines
    (``corpus.feature_width``); accepted runs are then fitted concurrently, up
    to ``parallelism`` at a time (fewer if models are large), each fit a distributed job.
    """
    settings = _settings(spark, data_dir)
    specs = [tuning.RunSpec.from_row(r) for r in settings.orderBy("run_id").collect()]
    widths = {r["run_id"]: r["width"] for r in corpus.feature_width(spark, data_dir).collect()}
    fitted = [spec.settings(widths[spec.run_id]) for spec in specs if tuning.check_run(spec, widths.get(spec.run_id)) is None]
    train = _train(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    test = _test(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_run(spec: tuning.RunSpec):
        width = widths.get(spec.run_id)
        reason = tuning.check_run(spec, width)
        if reason is not None:
            return (spec.run_id, False, reason, None)
        value = spec.grid()[0][2]
        rows = tuning.training_rows(spec, train)
        auc = _exact_auc(_fit_and_score(rows, test, spec.settings(width, value), ("label",)))
        return (spec.run_id, True, None, auc)

    try:
        with ThreadPoolExecutor(max_workers=models.fits_at_once(parallelism, fitted)) as pool:
            out = list(pool.map(fit_run, specs))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(out, _FIT)


def _tuned(spark, data_dir, run_id, idf_once=False, expected=None):
    spec = tuning.load_run(spark, _settings(spark, data_dir), run_id)
    if spec.classifier not in feat.CLASSIFIERS or (expected and spec.classifier != expected):
        raise ValueError(f"run {run_id}: unknown or unexpected classifier {spec.classifier!r}")
    train = tuning.training_rows(spec, _train(spark, data_dir))
    width = tuning.feature_width(spec, _train(spark, data_dir))
    reason = tuning.check_run(spec, width)
    if reason is not None:
        raise ValueError(f"run {run_id} cannot be tuned: {reason}")
    folds = tuning.cross_validate(spec, train, width, idf_once=idf_once)
    return spec, train, width, folds


def cross_validate(spark: SparkSession, data_dir: str, run_id: int = 11) -> DataFrame:
    """Held-out AUC of every candidate on every fold of one run."""
    spec, _, _, folds = _tuned(spark, data_dir, run_id)
    return folds.select(F.lit(spec.run_id).cast("long").alias("run_id"), "grid_pos", "fold", "auc")


def cross_validate_features(spark: SparkSession, data_dir: str, run_id: int = 16) -> DataFrame:
    """Fold AUCs of the perceptron run with TF-IDF fitted once, outside the folds."""
    spec, _, _, folds = _tuned(spark, data_dir, run_id, idf_once=True)
    return folds.select(F.lit(spec.run_id).cast("long").alias("run_id"), "grid_pos", "fold", "auc")


def _metrics_table(spark, spec, folds) -> DataFrame:
    grid = spark.createDataFrame(spec.grid(), "grid_pos int, param string, value double")
    avg = tuning.cv_metrics(folds)
    return grid.join(avg, "grid_pos", "left").select(
        F.lit(spec.run_id).cast("long").alias("run_id"), "grid_pos", "param", "value", "avg_auc"
    )


def cv_metrics(spark: SparkSession, data_dir: str, run_id: int = 11) -> DataFrame:
    """Mean validation AUC of each candidate of one run, in grid order."""
    spec, _, _, folds = _tuned(spark, data_dir, run_id)
    return _metrics_table(spark, spec, folds).select("run_id", "grid_pos", "value", "avg_auc")


def best_params(spark: SparkSession, data_dir: str, run_id: int = 11) -> DataFrame:
    """The candidate with the highest mean validation AUC (earliest wins a tie)."""
    spec, _, _, folds = _tuned(spark, data_dir, run_id)
    table = _metrics_table(spark, spec, folds)
    return table.orderBy(F.desc_nulls_last("avg_auc"), "grid_pos").limit(1)


def _write_rejected(spark, data_dir, out) -> None:
    for table in ("train_lines", "test_lines"):
        labeled.rejected_lines(spark, data_dir, table).write.parquet(f"{out}/rejected_{table}")


def _best_candidate(table: DataFrame) -> tuple[int, float]:
    """Grid position and value of the best candidate; the first one if none has an AUC."""
    rows = table.collect()
    best = tuning.pick_best([(r["grid_pos"], r["avg_auc"]) for r in rows])
    if best is None:
        best = min(r["grid_pos"] for r in rows)
    return best, next(r["value"] for r in rows if r["grid_pos"] == best)


def tune_feature_width(
    spark: SparkSession, data_dir: str, run_id: int = 11, widths: tuple[int, ...] = (4096, feat.DEFAULT_WIDTH), out_dir: str | None = None
) -> DataFrame:
    """Cross-validate every pair of feature width and candidate of a run, to see how small the features can be.

    The classifier, folds, iterations and values are those of the run, which
    must be an SVM, FMC or NB one. All widths share the same folds of the same
    tokenized lines. The best pair (of equals the earliest width, then the
    earliest candidate) is refitted on all training lines and scored on the test
    lines. Lines that do not decode are written to ``out_dir``, a new folder by
    default. Columns: run_id, width, grid_pos, value, avg_auc, best, test_auc.
    """
    spec = tuning.load_run(spark, _settings(spark, data_dir), run_id)
    widths = tuple(dict.fromkeys(int(w) for w in widths))
    reason = tuning.check_run(spec, min(widths, default=None))
    if reason is not None or spec.classifier not in feat.HEADROOM_CLASSIFIERS:
        raise ValueError(f"run {run_id} cannot be tuned over widths: {reason or spec.classifier}")
    _write_rejected(spark, data_dir, out_dir or new_run_dir(spark, "tune_feature_width"))
    train = _train(spark, data_dir)
    folded = tuning.folded_words(spec, train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = [
            (width, pos, value, auc)
            for width in widths
            for averages in [dict(map(tuple, tuning.cv_metrics(tuning.cross_validate_words(spec, folded, width)).collect()))]
            for pos, _, value in spec.grid()
            for auc in [averages.get(pos)]
        ]
    finally:
        folded.unpersist()
    # Of equally good pairs the first one listed stands.
    best = max(found, key=lambda r: -1.0 if r[3] is None else r[3])
    test_auc = tuning.refit_and_test_auc(spec, train, _test(spark, data_dir), best[0], best[2])
    return spark.createDataFrame(
        [(spec.run_id, *r, r is best, test_auc) for r in found],
        "run_id bigint, width int, grid_pos int, value double, avg_auc double, best boolean, test_auc double",
    )


def tuned_predictions(
    spark: SparkSession, data_dir: str, run_id: int = 13, out_dir: str | None = None
) -> DataFrame:
    """Tune a run, refit its best candidate and score the held-out lines with it.

    Writes ``predictions/``, the score export ``scores/`` (label,score CSV with
    the class-0 score), the export's class-0 ``curve/`` and the rejected lines
    under ``out_dir``, a fresh folder by default. Returns the predictions with
    the candidate's ``value``.
    """
    out = out_dir or new_run_dir(spark, "tuned_predictions")
    _write_rejected(spark, data_dir, out)
    settings = tuning.load_run(spark, _settings(spark, data_dir), run_id)
    spec, train, width, folds = _tuned(spark, data_dir, run_id, idf_once=settings.classifier == "MLP")
    _, value = _best_candidate(_metrics_table(spark, spec, folds))
    scored = _fit_and_score(train, _test(spark, data_dir), spec.settings(width, value), (*SCORED, "sentence"))
    scored.select(
        *SCORED, "sentence", F.lit(value).cast("double").alias("value"), "raw0", "raw1", "prob0", "prob1", "prediction"
    ).write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    sinks.write_scores(
        written.select(F.lit(spec.run_id).alias("run_id"), "label", F.coalesce("prob0", "raw0").alias("score")),
        f"{out}/scores",
    )
    export = spark.read.option("header", True).schema("label int, score double, run_id bigint").csv(f"{out}/scores")
    counts = metrics.score_counts(export, ["run_id"], F.col("score"), F.col("label") == 0)
    metrics.roc_from_counts(counts, ["run_id"]).write.parquet(f"{out}/curve")
    return written


def _tune_evaluate(spark, data_dir, run_id, expected, idf_once=False, out_dir=None) -> DataFrame:
    out = out_dir or new_run_dir(spark, f"tune_evaluate_{expected.lower()}")
    _write_rejected(spark, data_dir, out)
    spec, train, width, folds = _tuned(spark, data_dir, run_id, idf_once, expected)
    table = _metrics_table(spark, spec, folds)
    best, value = _best_candidate(table)
    test_auc = tuning.refit_and_test_auc(spec, train, _test(spark, data_dir), width, value)
    return table.select(
        "*",
        (F.col("grid_pos") == F.lit(best)).alias("best"),
        F.lit(test_auc).cast("double").alias("test_auc"),
    )


def tune_evaluate_svm(spark: SparkSession, data_dir: str, run_id: int = 11) -> DataFrame:
    """Tune the SVM run by cross-validated AUC, refit the best, report held-out AUC."""
    return _tune_evaluate(spark, data_dir, run_id, "SVM")


def tune_evaluate_fm(spark: SparkSession, data_dir: str, run_id: int = 13) -> DataFrame:
    """Tune the factorization machine run, refit the best, report held-out AUC."""
    return _tune_evaluate(spark, data_dir, run_id, "FMC")


def tune_evaluate_nb(spark: SparkSession, data_dir: str, run_id: int = 15) -> DataFrame:
    """Tune naive Bayes smoothing, refit the best, report held-out AUC."""
    return _tune_evaluate(spark, data_dir, run_id, "NB")


def tune_evaluate_mlp(spark: SparkSession, data_dir: str, run_id: int = 16) -> DataFrame:
    """Cross-validate the perceptron on TF-IDF features and report held-out AUC."""
    return _tune_evaluate(spark, data_dir, run_id, "MLP", idf_once=True)
