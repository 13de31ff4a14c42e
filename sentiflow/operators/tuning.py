"""Parameter grids, k-fold cross-validation and refitting the best candidate.

The fold loop runs on the driver like MLlib's ``CrossValidator``: every fit
is a distributed job and candidates run concurrently up to the run's
``parallelism``, or fewer where their models are large. Features that do not
depend on the fold (tokens and hashed counts at a fixed width) are computed once
and persisted for all fits. Each model scores its fold as soon as it is fitted
and is then dropped, so the driver never holds the models of all candidates. The
stored scores are unioned and ranked by one distributed exact-AUC job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ensure_checkpoint_dir
from .features import CLASSIFIERS, hashing_tf, parse_width_override, tokenizer, width_for
from .metrics import auc_from_counts, score_counts
from .models import TUNED_PARAM, ModelSettings, classifier_stage, fits_at_once
from .sampling import assign_folds, limit_rows_in_file_order
from .sparse_models import SparseClassifierModel
from .vocabulary import vocabulary_size

DEFAULT_FOLD_SEED = 42


@dataclass
class RunSpec:
    """One submitted tuning run (a row of the run settings table)."""

    run_id: int
    classifier: str
    folds: int
    max_iter: int | None
    reg_params: list[float] | None
    max_num_features: str | None
    hidden_layers: list[int] | None
    seed: int | None
    step_size: float | None
    block_size: int | None
    train_rows: int
    parallelism: int

    @classmethod
    def from_row(cls, row) -> RunSpec:
        d = row.asDict()
        return cls(
            run_id=int(d["run_id"]),
            classifier=d["classifier"],
            folds=int(d["folds"]),
            max_iter=d["max_iter"],
            reg_params=list(d["reg_params"]) if d["reg_params"] is not None else None,
            max_num_features=d["max_num_features"],
            hidden_layers=list(d["hidden_layers"]) if d["hidden_layers"] is not None else None,
            seed=d["seed"],
            step_size=d["step_size"],
            block_size=d["block_size"],
            train_rows=int(d["train_rows"] or 0),
            parallelism=int(d["parallelism"] or 1),
        )

    def grid(self) -> list[tuple[int, str, float]]:
        """(grid_pos, param, value) candidates; empty for unknown classifiers."""
        if self.classifier not in CLASSIFIERS:
            return []
        param = TUNED_PARAM[self.classifier]
        if self.classifier == "MLP":
            return [(0, param, self.step_size)]
        return [(i, param, float(v)) for i, v in enumerate(self.reg_params or [])]

    def settings(self, width: int, value: float | None = None) -> ModelSettings:
        s = ModelSettings(
            classifier=self.classifier,
            width=width,
            max_iter=self.max_iter,
            seed=self.seed,
            step_size=self.step_size,
            block_size=self.block_size,
            hidden_layers=list(self.hidden_layers or []),
        )
        if value is not None:
            if self.classifier == "NB":
                s.smoothing = value
            elif self.classifier == "MLP":
                s.step_size = value
            else:
                s.reg_param = value
        return s


def param_grid(run_settings: DataFrame) -> DataFrame:
    """``run_id, grid_pos, param, value`` for every run with a known classifier."""
    listed = run_settings.filter(F.col("classifier").isin("SVM", "FMC", "NB")).select(
        "run_id",
        F.when(F.col("classifier") == "NB", F.lit("smoothing")).otherwise(F.lit("regParam")).alias("param"),
        F.posexplode("reg_params").alias("grid_pos", "value"),
    )
    mlp = run_settings.filter(F.col("classifier") == "MLP").select(
        "run_id", F.lit("stepSize").alias("param"), F.lit(0).alias("grid_pos"),
        F.col("step_size").alias("value"),
    )
    return listed.unionByName(mlp).select(
        "run_id", F.col("grid_pos").cast("int"), "param", F.col("value").cast("double")
    )


def load_run(spark: SparkSession, run_settings: DataFrame, run_id: int) -> RunSpec:
    """The settings row ``run_id`` as a ``RunSpec``; an unknown run id is an error."""
    rows = run_settings.filter(F.col("run_id") == F.lit(int(run_id))).take(1)
    if not rows:
        raise ValueError(f"no run {run_id} in the run settings")
    return RunSpec.from_row(rows[0])


def training_rows(spec: RunSpec, train: DataFrame) -> DataFrame:
    """The run's training rows: the first ``train_rows`` in file order, or all."""
    return limit_rows_in_file_order(train, spec.train_rows)


def feature_width(spec: RunSpec, train: DataFrame) -> int | None:
    """The run's feature width, or None for an unknown classifier or bad override."""
    if spec.classifier not in CLASSIFIERS:
        return None
    given, value = parse_width_override(spec.max_num_features)
    if given:
        return width_for(spec.classifier, value)
    vocab = vocabulary_size(training_rows(spec, train)).first()[0]
    return width_for(spec.classifier, int(vocab))


def check_run(spec: RunSpec, width: int | None) -> str | None:
    """Why a run cannot be fitted, or None when it can."""
    if spec.classifier not in CLASSIFIERS:
        return "unknown classifier"
    if width is None:
        return "bad width"
    if spec.classifier in ("SVM", "FMC", "NB"):
        grid = spec.reg_params
        if not grid or any(v < 0 for v in grid):
            return "bad grid"
    return None


def folded_words(spec: RunSpec, train: DataFrame, fold_seed: int | None = None) -> DataFrame:
    """``fold, label, words`` of the training rows: what every width and candidate of a run shares."""
    if spec.folds is None or spec.folds < 2:
        raise ValueError(f"cross-validation needs two folds or more, not {spec.folds}")
    own_seed = DEFAULT_FOLD_SEED if spec.seed is None else spec.seed
    seed = own_seed if fold_seed is None else fold_seed
    rows = assign_folds(train.select("file_name", "line_no", "label", "sentence"), spec.folds, seed)
    safe = rows.withColumn("sentence", F.coalesce(F.col("sentence"), F.lit("")))
    return tokenizer().transform(safe).select("fold", "label", "words")


def _model_pipeline(spec: RunSpec, width: int, value: float | None, idf_per_fit: bool) -> Pipeline:
    """Classifier over ``raw_features``; the perceptron gets IDF first."""
    stages = []
    if spec.classifier == "MLP":
        if idf_per_fit:
            stages.append(IDF(inputCol="raw_features", outputCol="features"))
    stages.append(classifier_stage(spec.settings(width, value)))
    return Pipeline(stages=stages)


_FOLD_AUC = T.StructType(
    [
        T.StructField("grid_pos", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def cross_validate(
    spec: RunSpec,
    train: DataFrame,
    width: int,
    idf_once: bool = False,
    fold_seed: int | None = None,
) -> DataFrame:
    """``grid_pos, fold, auc`` for every candidate and fold; see ``cross_validate_words``."""
    return cross_validate_words(spec, folded_words(spec, train, fold_seed), width, idf_once)


def cross_validate_words(spec: RunSpec, folded: DataFrame, width: int, idf_once: bool = False) -> DataFrame:
    """``grid_pos, fold, auc`` for every candidate and fold of rows from ``folded_words``.

    ``idf_once`` fits TF-IDF on all training rows before folding (validation
    rows then influence the weights); otherwise the perceptron's IDF is
    refitted inside every fold. AUC ranks by raw score 1, label 1 positive.
    """
    spark = folded.sparkSession
    ensure_checkpoint_dir(spark)
    feats = hashing_tf(width, "words", "raw_features").transform(folded)
    idf_per_fit = spec.classifier == "MLP" and not idf_once
    if spec.classifier == "MLP" and idf_once:
        feats = IDF(inputCol="raw_features", outputCol="features").fit(feats).transform(feats)
    elif spec.classifier != "MLP":
        feats = feats.withColumn("features", F.col("raw_features"))
    feats = feats.select("fold", "label", *(c for c in ("raw_features", "features") if c in feats.columns))
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = [(pos, value, f) for pos, _, value in spec.grid() for f in range(spec.folds)]

        def run(task):
            pos, value, f = task
            model = _model_pipeline(spec, width, value, idf_per_fit).fit(
                feats.filter(F.col("fold") != f)
            )
            pred = model.transform(feats.filter(F.col("fold") == f))
            stored = pred.select(
                F.lit(pos).cast("int").alias("grid_pos"),
                F.lit(f).cast("int").alias("fold"),
                "label",
                F.element_at(_raw_array(), 2).alias("raw1"),
            ).checkpoint()
            # Stored scores need no model, so it can go.
            if isinstance(model.stages[-1], SparseClassifierModel):
                model.stages[-1].release()
            return stored

        with ThreadPoolExecutor(max_workers=fits_at_once(spec.parallelism, [spec.settings(width)])) as pool:
            preds = list(pool.map(run, tasks))
        if not preds:
            return spark.createDataFrame([], _FOLD_AUC)
        union = preds[0]
        for p in preds[1:]:
            union = union.unionByName(p)
        counts = score_counts(union, ["grid_pos", "fold"], F.col("raw1"), F.col("label") == 1)
        aucs = auc_from_counts(counts, ["grid_pos", "fold"]).select("grid_pos", "fold", "auc")
        # Folds whose validation rows are all one class still get a (null) row.
        keys = spark.createDataFrame(
            [(pos, f) for pos, _, _ in spec.grid() for f in range(spec.folds)],
            "grid_pos int, fold int",
        )
        result = keys.join(aucs, ["grid_pos", "fold"], "left")
        rows = result.collect()
    finally:
        feats.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows], _FOLD_AUC)


def _raw_array():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("rawPrediction")


def cv_metrics(fold_aucs: DataFrame) -> DataFrame:
    """``grid_pos, avg_auc``: unweighted mean of the fold AUCs."""
    return fold_aucs.groupBy("grid_pos").agg(F.avg("auc").alias("avg_auc"))


def pick_best(metrics_rows: list[tuple[int, float | None]]) -> int | None:
    """grid_pos with the highest avg_auc; the earliest wins a tie."""
    best = None
    for pos, auc in sorted(metrics_rows):
        if auc is None:
            continue
        if best is None or auc > best[1]:
            best = (pos, auc)
    return None if best is None else best[0]


def refit_and_test_auc(
    spec: RunSpec, train: DataFrame, test: DataFrame, width: int, value: float | None
) -> float | None:
    """Fit the candidate on all training rows and return the exact test AUC."""
    s = spec.settings(width, value)
    from .models import fit, score

    model = fit(train, s)
    scored = score(model, test, ("label",))
    counts = score_counts(scored, [], F.col("raw1"), F.col("label") == 1)
    row = auc_from_counts(counts, []).first()
    return None if row is None else row["auc"]
