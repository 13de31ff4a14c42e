"""Jobs over exported predictions and score files: scores, AUC and ROC curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_run_dir
from ..operators import metrics
from ..sources import scores as score_files
from ..sources import sinks
from ..sources.tables import read_table


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def class_score(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """Class-``k`` score of every prediction row."""
    return _predictions(spark, data_dir).select(
        "run_id", "row_no", "label", metrics.class_score(k).alias("score")
    )


def _flat(df: DataFrame) -> list:
    el = F.try_element_at
    return [
        el("raw_prediction", F.lit(1)).alias("raw0"),
        el("raw_prediction", F.lit(2)).alias("raw1"),
        el("probability", F.lit(1)).alias("prob0"),
        el("probability", F.lit(2)).alias("prob1"),
    ]


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation columns of every prediction, vector elements as plain columns."""
    df = _predictions(spark, data_dir)
    return df.select("run_id", "row_no", "label", *_flat(df))


def preview_predictions(spark: SparkSession, data_dir: str, run_id: int = 13, n: int = 20) -> DataFrame:
    """The first ``n`` rows of one run by row number (a top-k, not a full sort)."""
    df = _predictions(spark, data_dir).filter(F.col("run_id") == F.lit(int(run_id)))
    return (
        df.select("row_no", "label", "sentence", *_flat(df), "prediction")
        .orderBy("row_no")
        .limit(n)
    )


def _raw1_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _predictions(spark, data_dir)
    return metrics.score_counts(
        df, ["run_id"], F.try_element_at("raw_prediction", F.lit(2)), F.col("label") == 1
    )


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run, ranked by raw score 1 with label 1 positive."""
    return metrics.auc_from_counts(_raw1_counts(spark, data_dir), ["run_id"])


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run from at most 1,000 score bins, as the default evaluator."""
    return metrics.binned_auc_from_counts(_raw1_counts(spark, data_dir), ["run_id"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of both classes per run, from the predicted classes.

    A ratio whose denominator is zero is null. All rows count, repeats included.
    """
    return metrics.classification_report(_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """ROC curve per run for class ``k``: run_id, threshold, fpr, tpr."""
    df = _predictions(spark, data_dir)
    counts = metrics.score_counts(df, ["run_id"], metrics.class_score(k), F.col("label") == k)
    return metrics.roc_from_counts(counts, ["run_id"])


def scan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines of the exported score files: file_name, line_no, label, score."""
    return score_files.scan_scores(spark, data_dir)


def rejected_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score file lines that are not usable: file_name, line_no, value, reason."""
    return score_files.rejected_score_lines(spark, data_dir)


def roc_from_score_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC curve for class 0 of each score file, written as a parquet table.

    Unparseable lines go to a quarantine table next to it. Returns the curve
    read back from the written table.
    """
    out = out_dir or new_run_dir(spark, "roc_from_score_file")
    parsed = score_files.parse_score_lines(read_table(spark, data_dir, "score_lines"))
    parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason"
    ).write.parquet(f"{out}/rejected")
    good = parsed.filter(F.col("reason").isNull())
    counts = metrics.score_counts(good, ["file_name"], F.col("score"), F.col("label") == 0)
    metrics.roc_from_counts(counts, ["file_name"]).write.parquet(f"{out}/curve")
    return spark.read.parquet(f"{out}/curve")


def sink_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's label,score CSV (class-0 score); return the rows written."""
    out = out_dir or new_run_dir(spark, "sink_scores")
    rows = _predictions(spark, data_dir).select(
        "run_id", "row_no", "label", metrics.class_score(0).alias("score")
    )
    sinks.write_scores(rows, out)
    return rows


def sink_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, sep: str = " "
) -> DataFrame:
    """Write label, raw scores and probabilities as delimited text with a header."""
    out = out_dir or new_run_dir(spark, "sink_predictions")
    df = _predictions(spark, data_dir)
    rows = df.select("run_id", "row_no", "label", *_flat(df))
    sinks.write_delimited(rows, out, sep=sep)
    return rows
