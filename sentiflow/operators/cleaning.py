"""Cleaning raw post lines into labelled sentences, with a quarantine.

The whole job is one projection over the feed: polarity, label and the
cleaned sentence are column expressions (see ``functions.text``), so Spark
pipelines it into the scan with no shuffle and no Python worker (a scan
narrower than the cluster is first spread over all cores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from .partitioning import spread_narrow_scan

ACCEPTED_LABELS = (0, 1)


def with_label(posts: DataFrame) -> DataFrame:
    """Add ``polarity`` (digit or null) and ``label`` (polarity div 4)."""
    return posts.withColumn("polarity", text.extract_polarity("value")).withColumn(
        "label", text.binarize_label("polarity")
    )


def reject_reason(label_col: str = "label", polarity_col: str = "polarity") -> F.Column:
    """'no_polarity', 'bad_label' or null for a line the cleaner keeps."""
    return F.when(F.col(polarity_col).isNull(), F.lit("no_polarity")).when(
        ~F.col(label_col).isin(*ACCEPTED_LABELS), F.lit("bad_label")
    )


def clean_posts(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as ``file_name, line_no, *keep, label, sentence``."""
    labelled = with_label(spread_narrow_scan(posts))
    return labelled.filter(reject_reason().isNull()).select(
        "file_name",
        "line_no",
        *keep,
        "label",
        # Never null for an accepted line; saying so lets Catalyst fold later
        # "sentence is not null" tests instead of re-running the cleaning.
        F.coalesce(text.clean_sentence(text.extract_text("value")), F.lit("")).alias("sentence"),
    )


def rejected_posts(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines the cleaner rejects: ``file_name, line_no, *keep, value, reason``."""
    labelled = with_label(posts).withColumn("reason", reject_reason())
    return labelled.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", *keep, "value", "reason"
    )


def label_conflicts(posts: DataFrame) -> DataFrame:
    """Post ids that accepted lines label both 0 and 1.

    Returns ``post_id, lines, negatives, positives`` for every post id with
    at least one accepted line of each label. Only the polarity is parsed,
    not the text, and the counts are partial aggregates map-side, so a post
    id repeated a million times is still one row per task in the shuffle.
    """
    labelled = with_label(posts).filter(reject_reason().isNull())
    counts = labelled.groupBy(text.post_id("value").alias("post_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("negatives"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("positives"),
    )
    return counts.filter(
        F.col("post_id").isNotNull() & (F.col("negatives") > 0) & (F.col("positives") > 0)
    )


def user_activity(posts: DataFrame) -> DataFrame:
    """Accepted lines per user handle, by label, and how many clean to ''.

    Returns ``user, lines, negatives, positives, empty``; lines without a
    handle field count under a null user. The counts are partial aggregates
    map-side, so a handle that writes a tenth of the feed is combined before
    the shuffle.
    """
    corpus = clean_posts(posts, keep=("value",))
    return corpus.groupBy(text.user_handle("value").alias("user")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("negatives"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("positives"),
        F.count(F.when(F.col("sentence") == "", F.lit(1))).alias("empty"),
    )


LATE_AFTER_SECONDS = 3600


def arrival_lag(posts: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per creation day: lines, late arrivals and arrival lag statistics.

    Every raw line whose third field reads as a creation time counts,
    repeats included. ``lag`` is received_at minus the creation time; a line
    is late when it exceeds ``late_after`` seconds. Returns ``created_date,
    lines, late, max_lag_seconds, mean_lag_seconds``; the aggregation is
    partial map-side, so one busy day is combined before the shuffle.
    """
    lag_micros = F.unix_micros("received_at") - text.created_epoch_seconds("value") * 1_000_000
    lagged = posts.select(
        text.created_date("value").alias("created_date"), lag_micros.alias("_lag")
    ).filter(F.col("_lag").isNotNull())
    return lagged.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_lag") > F.lit(int(late_after) * 1_000_000), F.lit(1))).alias("late"),
        (F.max("_lag") / F.lit(1e6)).alias("max_lag_seconds"),
        (F.avg("_lag") / F.lit(1e6)).alias("mean_lag_seconds"),
    )
