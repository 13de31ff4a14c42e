"""Whiten embeddings: rotate them to their main directions and give each the same spread.

Entries are first put on a whole-number grid, so that sums over any number of
rows, in any order, are exact. Repeated vectors count once in the fit. Its mean
and covariance are summed by Spark; only the covariance matrix, whose size
depends on the dimension alone, reaches the driver, where contour integration
finds its leading eigenvectors (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.spectrum import largest
from sentiflow.llm.store import with_fields, written
from sentiflow.llm.textbytes import with_columns

# Steps of the grid in a unit.
GRID = 256
COMPONENTS = 4


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` distinct grid vectors with these ``sums`` per dimension."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of grid vectors (one per row) along the components, each with variance 1 over the fit."""
        mean = np.array([s / self.n for s in self.sums])
        return (vectors - mean) @ self.axes / np.sqrt(self.variances)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows with usable vectors, and ``grid``: floor(256 * entry) for every entry.

    Null vectors and those with null or non-finite entries are dropped, and so
    are those whose length is not the most frequent one (of equally frequent
    ones, the greatest).
    """
    entries = F.col(column)
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = rows.where(finite & (F.size(entries) > 0))
    usual = rows.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(entries) == (usual.length if usual else 0))
    return rows.withColumn("grid", F.transform(entries, lambda c: F.floor(c.cast("double") * GRID)))


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the lists in the only column of ``vectors``, centred before they are multiplied."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    parts = vectors.mapInArrow(products, "row int, products array<double>")
    cells = parts.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product"))
    found = np.zeros((len(mean), len(mean)))
    for row, column, total in cells.collect():
        found[row, column] = total / n
    return (found + found.T) / 2


def fit(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors of ``grid``; None if there are none.

    There are fewer components where the vectors spread in fewer directions.
    """
    vectors = written(grid.select("grid").distinct(), "grid_vectors")
    per_dimension = vectors.select(F.posexplode("grid").alias("dimension", "x")).groupBy("dimension")
    totals = per_dimension.agg(F.sum(F.col("x").cast("decimal(38,0)")), F.count("x")).orderBy("dimension").collect()
    if not totals:
        return None
    n, sums = totals[0][2], [int(t[1]) for t in totals]
    spread = covariance(vectors, np.array([s / n for s in sums]), n)
    variances, axes = largest(spread, components)
    model = Whitening(n, sums, variances, axes, float(np.trace(spread)))
    if len(variances):
        white = vectors.mapInArrow(_whitener(model, "grid"), "grid array<bigint>, deviation decimal(38,0), whitened array<double>").select("whitened")
        means = white.select(F.posexplode("whitened").alias("component", "x")).groupBy("component").agg(F.avg("x")).orderBy("component").collect()
        model.identity_error = float(np.abs(covariance(white, np.array([m[1] for m in means]), n) - np.eye(len(means))).max())
    return model


def _whitener(model: Whitening, column: str):
    sums = np.array(model.sums, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(batch.schema.get_field_index(column))) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            rough = ((vectors.astype(float) * model.n - sums.astype(float)) ** 2).sum(axis=1)
            if rough.max(initial=0) < 2.0**62:
                deviation = ((vectors * model.n - sums.astype(np.int64)) ** 2).sum(axis=1)
            else:
                deviation = ((vectors.astype(object) * model.n - sums) ** 2).sum(axis=1)
            yield with_columns(
                batch,
                deviation=pa.array([int(d) for d in deviation], pa.decimal128(38, 0)),
                whitened=pa.array(list(model.apply(vectors)), pa.list_(pa.float64())),
            )

    return run


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, one coordinate per component, and ``deviation`` to rows from ``on_grid``.

    ``deviation`` is the exact squared distance from the fit's mean, times the
    square of n, in grid steps. Every row is kept, repeated ones too, with its
    columns; those of these two names are replaced.
    """
    return rows.mapInArrow(_whitener(model, "grid"), with_fields(rows, deviation="decimal(38,0)", whitened="array<double>"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main components of every usable embedding, one row each, with the quality of the fit.

    ``deviation`` is null where it exceeds a long.
    """
    rows = on_grid(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")).drop("embedding")
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit(rows)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
