"""Text classifiers: words -> hashed (or TF-IDF) features -> MLlib model.

Each classifier is an estimator of MLlib or of ``sparse_models``, so fitting is
a distributed job whose only driver-side state is the model weights (sized by
the feature width).
Scoring is a row-local transform with the model shipped to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import IDF, hashing_tf, tokenizer
from .sparse_models import FactorizationMachine, Perceptron, SparseClassifier, gradient_descent, quasi_newton

DEFAULT_SEED = 42
# Model weights that all fits running at once may keep on the driver, where each takes some 50 bytes.
WEIGHTS_AT_ONCE = 1 << 23


@dataclass
class ModelSettings:
    """Settings of one classifier run (MLlib defaults where not given)."""

    classifier: str
    width: int
    reg_param: float = 0.1
    max_iter: int | None = None
    seed: int | None = None
    step_size: float | None = None
    block_size: int | None = None
    hidden_layers: list[int] = field(default_factory=lambda: [6])
    smoothing: float = 1.0


# The parameter each classifier is tuned over.
TUNED_PARAM = {"SVM": "regParam", "FMC": "regParam", "NB": "smoothing", "MLP": "stepSize"}


def fits_at_once(parallelism: int, settings: list[ModelSettings]) -> int:
    """How many of these fits may run together: at most ``parallelism``, fewer if their models are large."""
    def weights(s: ModelSettings) -> int:
        first_layer = int(s.hidden_layers[0]) if s.hidden_layers else 2
        return s.width * {"FMC": 9, "MLP": first_layer}.get(s.classifier, 2)

    largest = max(map(weights, settings), default=1)
    return max(1, min(int(parallelism), WEIGHTS_AT_ONCE // largest))


def classifier_stage(s: ModelSettings):
    """The estimator for ``s.classifier``; ValueError for an unknown name."""
    if s.classifier == "SVM":
        return LinearSVC(maxIter=2 if s.max_iter is None else s.max_iter, regParam=s.reg_param)
    if s.classifier == "FMC":
        descend = partial(
            gradient_descent, steps=2 if s.max_iter is None else s.max_iter, step_size=1.0 if s.step_size is None else s.step_size, reg_param=s.reg_param
        )
        # The same seed without a setting, so that sessions agree.
        seed = DEFAULT_SEED if s.seed is None else int(s.seed)
        return SparseClassifier(shape=FactorizationMachine(int(s.width)), minimize=descend, seed=seed)
    if s.classifier == "NB":
        return NaiveBayes(smoothing=s.smoothing, modelType="multinomial")
    if s.classifier == "MLP":
        # Quasi-Newton steps find their own length, so the step size plays no part.
        return SparseClassifier(
            shape=Perceptron([int(s.width), *(int(h) for h in s.hidden_layers), 2]),
            minimize=partial(quasi_newton, steps=10 if s.max_iter is None else s.max_iter),
            seed=123 if s.seed is None else int(s.seed),
            blockRows=512 if s.block_size is None else s.block_size,
        )
    raise ValueError(f"unknown classifier: {s.classifier!r}")


def feature_stages(s: ModelSettings) -> list:
    """Tokenizer + HashingTF (+ IDF for the perceptron)."""
    if s.classifier == "MLP":
        return [tokenizer(), hashing_tf(s.width, "words", "raw_features"),
                IDF(inputCol="raw_features", outputCol="features")]
    return [tokenizer(), hashing_tf(s.width)]


def text_classifier(s: ModelSettings) -> Pipeline:
    """Text-to-prediction pipeline for the settings."""
    return Pipeline(stages=[*feature_stages(s), classifier_stage(s)])


def _safe(df: DataFrame) -> DataFrame:
    return df.withColumn("sentence", F.coalesce(F.col("sentence"), F.lit("")))


def fit(train: DataFrame, s: ModelSettings) -> PipelineModel:
    """Fit text to classifier (tokenize, hash or TF-IDF, model) on ``train`` with the given settings."""
    return text_classifier(s).fit(_safe(train))


def scored_columns(pred: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``*keep, raw0, raw1, prob0, prob1, prediction`` (probabilities may be null)."""
    raw = vector_to_array("rawPrediction")
    if "probability" in pred.columns:
        prob = vector_to_array("probability")
        p0, p1 = prob[0], prob[1]
    else:
        p0 = p1 = F.lit(None).cast("double")
    return pred.select(
        *keep,
        raw[0].alias("raw0"),
        raw[1].alias("raw1"),
        p0.alias("prob0"),
        p1.alias("prob1"),
        F.col("prediction"),
    )


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Apply a fitted model to ``df``.

    Keeps the ``keep`` columns and adds raw scores, probabilities and the
    predicted class.
    """
    return scored_columns(model.transform(_safe(df)), keep)
