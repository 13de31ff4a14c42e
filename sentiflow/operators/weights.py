"""Word weights of a linear text model, joined to the words of many sentences.

A few words make up most of any text, so a plain join on the word would send
most rows to a few tasks. A key that stands for at least one ten-thousandth of
all rows is common; there can be at most ten thousand of those, so their
weights are broadcast however large the model is. The other rows meet their
weights in an ordinary join, where no key is large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from . import features as feat

COMMON_SHARE = 10_000


def with_weights(entries: DataFrame, weights: DataFrame, keys: Sequence[str], row: str, share: int = COMMON_SHARE) -> DataFrame:
    """Add ``weight`` to every row of ``entries``; null where no key matches.

    ``weights`` has unique ``keys``, a ``weight``, and in ``uses`` how many
    rows of ``entries`` have the key. ``row`` names a column of ``entries``
    that varies among the rows of one key. A null key matches nothing.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    weights = weights.checkpoint()
    total = weights.select(F.sum("uses")).first()[0] or 0
    common = F.col("uses") * F.lit(share) >= F.lit(total)
    known = weights.where(common).select(*keys, F.col("weight").alias("_common"))
    rare = weights.where(~common).select(*keys, F.lit(0).cast("long").alias("_deal"), F.col("weight").alias("_rare"))
    # Rows that have their weight already match nothing more, and are dealt evenly.
    settled = reduce(or_, (F.col(k).isNull() for k in keys), F.col("_common").isNotNull())
    deal = F.when(settled, F.lit(1) + F.pmod(F.xxhash64(row), F.lit(1 << 20))).otherwise(F.lit(0).cast("long"))
    # The weights are hashed, one row per key, because a merge join would sort every row of the much longer entries.
    return (
        entries.join(F.broadcast(known), list(keys), "left")
        .withColumn("_deal", deal)
        .join(rare.hint("shuffle_hash"), [*keys, "_deal"], "left")
        .select(*entries.columns, F.coalesce("_common", "_rare").alias("weight"))
    )


def log_ratio(counts: tuple[Column, Column], totals: tuple[Column, Column], width: int, smoothing: float) -> Column:
    """How much one occurrence of a bucket speaks for label 1 in multinomial naive Bayes."""
    a, aw = float(smoothing), float(smoothing) * int(width)
    against, for_it = (F.log(c.cast("double") + a) - F.log(t.cast("double") + aw) for c, t in zip(counts, totals))
    return for_it - against


def hashed_entries(rows: DataFrame, width: int, keep: Sequence[str]) -> DataFrame:
    """``*keep, nth, idx, tf`` for each bucket of each sentence, numbered from 0; one without words gives one row of nulls."""
    hashed = F.unwrap_udt(F.col("features"))
    pairs = F.arrays_zip(hashed.getField("indices").alias("idx"), hashed.getField("values").alias("tf"))
    vectors = feat.hashing_tf(width).transform(feat.tokenize(rows))
    return vectors.select(*keep, F.posexplode_outer(pairs).alias("nth", "_e")).select(*keep, "nth", "_e.idx", "_e.tf")


def explain(lines: DataFrame, train: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """What each distinct word of each line adds to the naive Bayes margin, and the predicted class.

    ``train`` (label, sentence) fits the model; ``lines`` (file_name, line_no,
    label, sentence) are explained. Words are those of the tokenizer, and null
    sentences count as empty. Repeated lines are explained each for itself.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    by_label = [F.sum(F.when(F.col("label") == k, F.col("tf")).otherwise(0.0)).alias(f"c{k}") for k in (0, 1)]
    counts = hashed_entries(train, width, ("label",)).where("idx IS NOT NULL").groupBy("idx").agg(*by_label).checkpoint()
    totals = tuple(F.lit(t or 0.0) for t in counts.agg(F.sum("c0"), F.sum("c1")).first())
    n0, n1 = train.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    prior = math.log(n1 + smoothing) - math.log(n0 + smoothing)

    # The ids are stored, because a second run of the plan could number the lines otherwise.
    numbered = feat.tokenize(lines.withColumn("_line", F.monotonically_increasing_id())).select("_line", "file_name", "line_no", "label", "words").checkpoint()
    words = numbered.select("_line", "file_name", "line_no", "label", F.explode("words").alias("word"))
    words = feat.word_buckets(words.groupBy("_line", "file_name", "line_no", "label", "word").agg(F.count(F.lit(1)).alias("count")), width).checkpoint()
    used = words.groupBy("idx").agg(F.count(F.lit(1)).alias("uses")).join(counts, "idx", "left").fillna(0.0, ["c0", "c1"])
    each = used.select("idx", "uses", log_ratio((F.col("c0"), F.col("c1")), totals, width, smoothing).alias("weight"))
    weighed = with_weights(words, each, ["idx"], "_line").withColumn("weight", F.col("count") * F.col("weight"))
    margins = weighed.groupBy("_line").agg((F.sum("weight") + F.lit(prior) > 0).cast("double").alias("prediction"))
    return weighed.join(margins, "_line").select("file_name", "line_no", "label", "prediction", "word", "count", "weight")
