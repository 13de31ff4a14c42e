"""Exact global positions without funnelling rows through one task.

A global ``row_number()`` with no ``partitionBy`` sorts every row in a single
task. Instead rows are grouped into buckets that are contiguous in the sort
order; only the small table of per-bucket counts is ranked (a running sum
gives each bucket's offset), and rows are numbered inside their own bucket
in parallel. A row's global position is its bucket offset plus its number
inside the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HASH_BUCKET_BITS = 16
# Copies of one repeated row are numbered in chunks of at most this many.
COPY_CHUNK = 1 << 20


def hash_key(seed: int, cols: Sequence[str], salt: str = "") -> Column:
    """A 64-bit pseudo-random key fixed by ``seed`` and the row's values."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in cols])


def hash_bucket(key: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit key: contiguous in key order."""
    return F.shiftright(key, 64 - bits)


def bucket_offsets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    bucket_order: Sequence[Column],
    weight: Column | None = None,
) -> DataFrame:
    """Per bucket: ``_n`` rows (or summed weight), ``_offset`` before it, ``_total``.

    The window runs over the bucket table only, whose size is bounded by the
    number of buckets, not by the number of rows.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(*bucket_cols).agg(w.cast("long").alias("_n"))
    before = Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy())
    )


def shuffle_positions(
    df: DataFrame,
    seed: int,
    position_col: str = "shuffle_pos",
    bits: int = HASH_BUCKET_BITS,
    copy_chunk: int = COPY_CHUNK,
) -> DataFrame:
    """Number the rows 1..n in a pseudo-random order fixed by ``seed``.

    The order depends only on the row values and the seed, never on the
    partitioning. Identical rows are first collapsed with a count (partial
    aggregation map-side), so a row repeated millions of times is one row in
    every shuffle. Its copies are then cut into chunks of at most
    ``copy_chunk``, and the chunk number is part of the bucket key: rows are
    ordered by (hash bucket, chunk) and then by hash key, so the chunks of a
    row repeated by a third of the input fall into separate buckets, are
    numbered by separate tasks and never expand into one huge array. Adds
    ``position_col`` and ``_total`` (n).
    """
    cols = df.columns
    size = F.lit(int(copy_chunk))
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult"))
    keyed = (
        distinct.withColumn("_key", hash_key(seed, cols, "shuffle"))
        .withColumn("_bucket", hash_bucket(F.col("_key"), bits))
        .withColumn("_chunk", F.explode(
            F.when(
                F.col("_mult") > size,
                F.sequence(F.lit(0).cast("long"), F.floor((F.col("_mult") - 1) / size)),
            )
            .otherwise(F.array(F.lit(0).cast("long")))
        ))
        .withColumn("_copies", F.least(size, F.col("_mult") - F.col("_chunk") * size))
    )
    buckets = ["_bucket", "_chunk"]
    offsets = bucket_offsets(keyed, buckets, [F.col(b) for b in buckets], F.col("_copies"))
    # Join without a hint: the offsets table has one row per (bucket, chunk),
    # and adaptive execution broadcasts it after measuring its size.
    joined = keyed.join(offsets.select(*buckets, "_offset", "_total"), buckets)
    within = Window.partitionBy(*buckets).orderBy("_key", *cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    start = F.col("_offset") + F.sum("_copies").over(within) - F.col("_copies") + 1
    return joined.withColumn("_start", start).select(
        *cols,
        F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col("_copies") - 1)).alias(
            position_col
        ),
        "_total",
    )


def ordered_positions(
    df: DataFrame,
    group_col: str,
    order_col: str,
    position_col: str = "pos",
    chunk: int = 1 << 16,
    limit: int | None = None,
) -> DataFrame:
    """Global 1-based position in (``group_col``, ``order_col``) order.

    Buckets are (group, order_col div chunk), so a group holding a third of
    all rows is still numbered by many tasks. Adds ``position_col`` and
    ``_total``. With a ``limit`` only the first rows are kept, and buckets
    beyond it are left out before any row is numbered.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    offsets = bucket_offsets(keyed, [group_col, "_chunk"], [F.col(group_col), F.col("_chunk")])
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < F.lit(int(limit)))
    joined = keyed.join(offsets.select(group_col, "_chunk", "_offset", "_total"), [group_col, "_chunk"])
    within = Window.partitionBy(group_col, "_chunk").orderBy(order_col)
    numbered = joined.withColumn(position_col, F.col("_offset") + F.row_number().over(within)).drop("_chunk", "_offset")
    return numbered if limit is None else numbered.where(F.col(position_col) <= F.lit(int(limit)))
