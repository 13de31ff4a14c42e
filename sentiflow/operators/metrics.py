"""Exact ROC curves and AUC, computed distributed.

Rows are first collapsed to one row per (group, distinct score) with
positive and negative counts; ties therefore move together and a score
shared by a third of all rows is one row. Running totals in descending
score order come from per-bucket offsets: buckets are the partitions of a
range shuffle by group and score, so a large group is numbered by many tasks
and no window ever spans it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import ensure_checkpoint_dir

EVALUATOR_BINS = 1000


def score_counts(
    df: DataFrame, group_cols: Sequence[str], score: Column, positive: Column
) -> DataFrame:
    """One row per (group, score): ``p`` positives and ``n`` negatives."""
    pos = positive.cast("boolean")
    return (
        df.select(*group_cols, score.alias("score"), pos.alias("_pos"))
        .filter(F.col("score").isNotNull() & F.col("_pos").isNotNull())
        .groupBy(*group_cols, "score")
        .agg(
            F.sum(F.col("_pos").cast("long")).alias("p"),
            F.sum((~F.col("_pos")).cast("long")).alias("n"),
        )
    )


def running_counts(
    counts: DataFrame, group_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """Add running totals in descending score order within each group.

    Adds ``cum_p``/``cum_n`` (inclusive), ``idx`` (1-based distinct-score
    index), ``next_p``/``next_n`` (counts of the next lower score, null at the
    end) and the group totals ``tot_p``, ``tot_n`` and ``n_scores``.

    The rows are dealt to ``buckets`` ranges of (group, score), by default as
    many as a shuffle has partitions. Each range is summed apart, so one large
    group keeps the whole cluster busy. The result does not depend on their number.
    """
    g = list(group_cols)
    if not g:
        counts = counts.withColumn("_all", F.lit(0))
        return running_counts(counts, ["_all"], buckets).drop("_all")
    order = [*(F.asc(c) for c in g), F.desc("score")]
    # Range bounds come from a sample that a second run may draw otherwise, so
    # the rows are stored with the range they fell into.
    ensure_checkpoint_dir(counts.sparkSession)
    ranged = counts.repartitionByRange(*([buckets] if buckets else []), *order)
    keyed = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint()
    by_bucket = Window.partitionBy(*g).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    stats = (
        keyed.select(
            *g, "_bucket", F.col("score").alias("_s"), F.col("p").alias("_p"), F.col("n").alias("_n")
        )
        .groupBy(*g, "_bucket")
        .agg(
            F.sum("_p").alias("_bp"),
            F.sum("_n").alias("_bn"),
            F.count(F.lit(1)).alias("_bk"),
            F.max_by("_p", "_s").alias("_first_p"),
            F.max_by("_n", "_s").alias("_first_n"),
        )
        .select(
            *g,
            "_bucket",
            F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_off_p"),
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
            F.coalesce(F.sum("_bk").over(before), F.lit(0)).alias("_off_k"),
            F.lead("_first_p").over(by_bucket).alias("_next_first_p"),
            F.lead("_first_n").over(by_bucket).alias("_next_first_n"),
            F.sum("_bp").over(whole).alias("tot_p"),
            F.sum("_bn").over(whole).alias("tot_n"),
            F.sum("_bk").over(whole).alias("n_scores"),
        )
    )
    rows = Window.partitionBy(*g, "_bucket").orderBy(F.desc("score"))
    upto = rows.rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.join(stats, [*g, "_bucket"])
        .select(
            *g,
            "score",
            "p",
            "n",
            (F.col("_off_p") + F.sum("p").over(upto)).alias("cum_p"),
            (F.col("_off_n") + F.sum("n").over(upto)).alias("cum_n"),
            (F.col("_off_k") + F.row_number().over(rows)).alias("idx"),
            F.coalesce(F.lead("p").over(rows), F.col("_next_first_p")).alias("next_p"),
            F.coalesce(F.lead("n").over(rows), F.col("_next_first_n")).alias("next_n"),
            "tot_p",
            "tot_n",
            "n_scores",
        )
    )


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Exact AUC per group: ``positives, negatives, auc`` (null without a class).

    AUC = sum over scores of n * (positives above + p / 2) / (P * N), which is
    the share of (positive, negative) pairs ordered correctly, ties half.
    """
    g = list(group_cols)
    run = running_counts(counts, g)
    term = F.col("n").cast("double") * (F.col("cum_p") - F.col("p") / F.lit(2.0))
    agg = run.groupBy(*g).agg(
        F.first("tot_p").alias("positives"), F.first("tot_n").alias("negatives"), F.sum(term).alias("_s")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_s") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.select(*g, "positives", "negatives", auc.alias("auc"))


def binned_auc_from_counts(
    counts: DataFrame, group_cols: Sequence[str], bins: int = EVALUATOR_BINS
) -> DataFrame:
    """AUC from a curve down-sampled to at most ``bins`` consecutive-score bins.

    As the default evaluator does. With K distinct scores, bins hold K / bins
    scores each, rounded up; each bin's end is a curve point and the area is the
    trapezoid sum through (0, 0), the points and (1, 1). Up to ``bins`` distinct
    scores the result is exact.
    """
    g = list(group_cols)
    run = running_counts(counts, g)
    run = run.withColumn("_bin", F.floor((F.col("idx") - 1) / F.ceil(F.col("n_scores") / F.lit(bins))))
    per_bin = run.groupBy(*g, "_bin").agg(
        F.sum("p").alias("bp"),
        F.sum("n").alias("bn"),
        F.max("cum_p").alias("end_p"),
        F.first("tot_p").alias("tot_p"),
        F.first("tot_n").alias("tot_n"),
    )
    area = F.col("bn").cast("double") * (F.lit(2.0) * F.col("end_p") - F.col("bp"))
    agg = per_bin.groupBy(*g).agg(F.sum(area).alias("_s"), F.first("tot_p").alias("tot_p"), F.first("tot_n").alias("tot_n"))
    auc = F.when(
        (F.col("tot_p") > 0) & (F.col("tot_n") > 0),
        F.col("_s") / (F.lit(2.0) * F.col("tot_p").cast("double") * F.col("tot_n")),
    )
    return agg.select(*g, auc.alias("auc"))


def roc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """ROC points per group: ``threshold, fpr, tpr`` with the origin first.

    One point per distinct score (descending); a point other than the first
    and last is dropped when its step from the previous point equals its step
    to the next one in both rates. Groups lacking a class give no rows.
    """
    g = list(group_cols)
    run = running_counts(counts, g).filter((F.col("tot_p") > 0) & (F.col("tot_n") > 0))
    first = (F.col("cum_p") == F.col("p")) & (F.col("cum_n") == F.col("n"))
    last = F.col("next_p").isNull()
    same_step = (F.col("p") == F.col("next_p")) & (F.col("n") == F.col("next_n"))
    points = run.filter(first | last | ~same_step).select(
        *g,
        F.col("score").alias("threshold"),
        (F.col("cum_n") / F.col("tot_n")).alias("fpr"),
        (F.col("cum_p") / F.col("tot_p")).alias("tpr"),
    )
    origin = run.filter(first).select(
        *g,
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def class_score(k: int = 0) -> Column:
    """Class ``k`` score: probability[k], or raw_prediction[k] without probability."""
    idx = F.lit(int(k) + 1)
    return F.when(
        F.col("probability").isNull(), F.try_element_at("raw_prediction", idx)
    ).otherwise(F.try_element_at("probability", idx))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per ``run_id`` and class: support, predicted, correct, precision, recall and f1."""
    counts = predictions.groupBy("run_id").agg(
        F.array(*(
            F.struct(
                F.lit(k).alias("class"),
                F.count_if(F.col("label") == k).alias("support"),
                F.count_if(F.col("prediction") == k).alias("predicted"),
                F.count_if((F.col("label") == k) & (F.col("prediction") == k)).alias("correct"),
            )
            for k in (0, 1)
        )).alias("classes")
    )
    return counts.select("run_id", F.inline("classes")).select(
        "*",
        F.try_divide("correct", "predicted").alias("precision"),
        F.try_divide("correct", "support").alias("recall"),
        F.try_divide(2 * F.col("correct"), F.col("support") + F.col("predicted")).alias("f1"),
    )
