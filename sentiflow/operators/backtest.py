"""Does a model trained on the past hold up in the weeks that follow?

Every week's naive Bayes model is fitted on all earlier weeks. No model is
fitted on its own: word counts are summed once per week, and running totals
over the weeks give each week the counts before it. A bucket needs a weight in
the weeks that use it only, which are the very rows of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..config import ensure_checkpoint_dir
from . import features as feat
from .metrics import auc_from_counts, score_counts
from .weights import hashed_entries, log_ratio, with_weights

SCORE_DECIMALS = 6


def _earlier(name: str, window) -> F.Column:
    return F.coalesce(F.sum(name).over(window), F.lit(0)).alias(name)


def backtest(rows: DataFrame, period: str, width: int = feat.DEFAULT_WIDTH, smoothing: float = 1.0) -> DataFrame:
    """``period, n_train, n_test, auc`` for each period with rows before it.

    ``rows`` has an ordered ``period`` column, a 0/1 label and a sentence;
    repeated rows count each time. Scores are margins rounded to 6 decimals, and
    ties count one half. ``auc`` is null for a period that lacks a label. Rows
    of later periods never change an earlier result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # The ids are stored, because a second run of the plan could number the rows otherwise.
    rows = rows.select(F.monotonically_increasing_id().alias("_row"), period, "label", "sentence").checkpoint()
    entries = hashed_entries(rows, width, ("_row", period, "label"))
    counts = entries.groupBy(period, "idx").agg(
        F.count(F.lit(1)).alias("uses"),
        *(F.sum(F.when(F.col("label") == k, F.coalesce("tf", F.lit(0.0))).otherwise(0.0)).alias(f"c{k}") for k in (0, 1)),
    ).checkpoint()
    # One row per period from here on, so the window without keys is short.
    sizes = rows.groupBy(period).agg(*(F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)))
    totals = counts.groupBy(period).agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1"))
    before = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    periods = sizes.join(totals, period).select(
        period, (F.col("n0") + F.col("n1")).alias("n_test"), *(_earlier(c, before) for c in ("n0", "n1", "t0", "t1"))
    ).where("n0 + n1 > 0").checkpoint()

    a = F.lit(float(smoothing))
    earlier = Window.partitionBy("idx").orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    known = counts.where("idx IS NOT NULL").select(period, "idx", "uses", _earlier("c0", earlier), _earlier("c1", earlier))
    ratio = log_ratio((F.col("c0"), F.col("c1")), (F.col("t0"), F.col("t1")), width, smoothing)
    weights = known.join(F.broadcast(periods), period).select(period, "idx", "uses", ratio.alias("weight"))
    # A row's words are spread over all tasks by now. Summing there would keep a map of nearly every word, so they meet first.
    margins = (
        with_weights(entries, weights, [period, "idx"], "_row")
        .select("_row", period, "label", (F.col("tf") * F.col("weight")).alias("part"))
        .repartition("_row")
        .groupBy("_row", period, "label")
        .agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("margin"))
        .join(F.broadcast(periods.select(period, (F.log(F.col("n1") + a) - F.log(F.col("n0") + a)).alias("prior"))), period)
    )
    score = F.round(F.col("margin") + F.col("prior"), SCORE_DECIMALS)
    aucs = auc_from_counts(score_counts(margins, [period], score, F.col("label") == 1), [period])
    return periods.join(aucs, period).select(period, (F.col("n0") + F.col("n1")).alias("n_train"), "n_test", "auc")
