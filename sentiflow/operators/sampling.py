"""Repeatable shuffles, exact and approximate splits, folds and row limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import hash_key, ordered_positions, shuffle_positions

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.9


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``shuffle_pos``: a permutation of 1..n fixed by the seed and values."""
    return shuffle_positions(df, seed).drop("_total")


def train_test_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = TRAIN_FRACTION,
    keep_position: bool = False,
) -> DataFrame:
    """Add ``split``: the first ``int(n * fraction)`` shuffled rows are 'train'.

    Sizes are exact (not stratified); n is known from the per-bucket counts,
    so no separate counting pass or driver round trip is needed. With
    ``keep_position`` the ``shuffle_pos`` column stays.
    """
    pos = shuffle_positions(df, seed)
    n_train = F.floor(F.col("_total").cast("double") * F.lit(float(fraction)))
    out = pos.withColumn(
        "split", F.when(F.col("shuffle_pos") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_total")
    return out if keep_position else out.drop("shuffle_pos")


def uniform_draw(seed: int, cols, salt: str) -> F.Column:
    """A uniform [0, 1) value per row, fixed by the seed and the row's values."""
    return F.shiftrightunsigned(hash_key(seed, cols, salt), 11).cast("double") / F.lit(
        float(1 << 53)
    )


def random_split(
    df: DataFrame, seed: int = DEFAULT_SEED, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` by an independent draw per row: about ``fraction`` train.

    Each copy of a repeated row draws for itself. Repeatable under the seed
    and independent of partitioning, unlike ``DataFrame.randomSplit``.
    """
    numbered = shuffle_positions(df, seed, "_copy").drop("_total")
    u = uniform_draw(seed, ["_copy"], "random_split")
    return numbered.withColumn(
        "split", F.when(u < F.lit(float(fraction)), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_copy")


def assign_folds(df: DataFrame, k: int, seed: int = DEFAULT_SEED, col: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1 by hashing the row under the seed."""
    return df.withColumn(col, F.pmod(hash_key(seed, df.columns, "fold"), F.lit(int(k))).cast("int"))


def limit_rows_in_file_order(df: DataFrame, n: int) -> DataFrame:
    """Keep the first ``n`` rows by (file_name, line_no); ``n <= 0`` keeps all."""
    if n is None or n <= 0:
        return df
    return ordered_positions(df, "file_name", "line_no", "_file_pos", limit=n).drop("_file_pos", "_total")
