"""Perceptron and factorization machine over sparse vectors as wide as a vocabulary.

Both keep a few weights per feature. A row touches only the features it has, so
the work of a training step grows with the words of the rows, never with rows
times features. Each task sums the gradient of its rows; the sums are added up
in slices of the feature range, and the driver receives one gradient per step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Features whose gradients are added up together.
SLICE = 1 << 14
BLOCK_ROWS = 4096
TOLERANCE = 1e-6


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _sum_by_row(rows: np.ndarray, entries: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, n) for column in entries.T], axis=1)


class Perceptron:
    """Sigmoid hidden layers and a softmax over the two labels.

    The first layer's weights are the table with a line per feature; its biases
    and all further layers follow in ``rest``.
    """

    def __init__(self, layers: list[int]):
        self.width, self.sizes = layers[0], layers[1:]
        self.columns = self.sizes[0]
        self.n_rest = self.columns + sum((a + 1) * b for a, b in zip(self.sizes, self.sizes[1:]))

    def start(self, random: np.random.Generator) -> np.ndarray:
        def draw(inputs, outputs):
            return random.uniform(-2.4, 2.4, (inputs + 1) * outputs) / inputs

        return np.concatenate([draw(a, b) for a, b in zip([self.width, *self.sizes], self.sizes)])

    def _outputs(self, table, rest, rows, idx, x, n):
        """The layers after the first as (weights, biases), and what each layer gives before its function."""
        layers, at = [], self.columns
        z = [_sum_by_row(rows, x[:, None] * table[idx], n) + rest[:at]]
        for a, b in zip(self.sizes, self.sizes[1:]):
            layers.append((rest[at : at + a * b].reshape(a, b), rest[at + a * b : at + (a + 1) * b]))
            at += (a + 1) * b
            z.append(_sigmoid(z[-1]) @ layers[-1][0] + layers[-1][1])
        return layers, z

    def scores(self, table, rest, rows, idx, x, n) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and probability of both labels for each row."""
        raw = self._outputs(table, rest, rows, idx, x, n)[1][-1]
        e = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw, e / e.sum(axis=1, keepdims=True)

    def gradient(self, table, rest, rows, idx, x, label) -> tuple[float, np.ndarray, np.ndarray]:
        """Summed log loss, its gradient per entry and column, and its gradient over ``rest``."""
        layers, z = self._outputs(table, rest, rows, idx, x, len(label))
        shifted = z[-1] - z[-1].max(axis=1, keepdims=True)
        log_p = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
        hit = np.arange(2) == label[:, None]
        delta, parts = np.exp(log_p) - hit, []
        for (w, _), below in zip(layers[::-1], z[-2::-1]):
            s = _sigmoid(below)
            parts = [(s.T @ delta).ravel(), delta.sum(axis=0), *parts]
            delta = (delta @ w.T) * s * (1.0 - s)
        return -log_p[hit].sum(), x[:, None] * delta[rows], np.concatenate([delta.sum(axis=0), *parts])


class FactorizationMachine:
    """Second-order factorization machine with logistic loss: per feature its factors, then its own weight."""

    n_rest = 1

    def __init__(self, width: int, factors: int = 8, spread: float = 0.01):
        self.width, self.columns, self.spread = width, factors + 1, spread

    def start(self, random: np.random.Generator) -> np.ndarray:
        table = np.zeros((self.width, self.columns))
        table[:, :-1] = random.normal(0.0, self.spread, (self.width, self.columns - 1))
        return np.append(table.ravel(), 0.0)

    def _margin(self, table, rest, rows, idx, x, n):
        terms = x[:, None] * table[idx]
        sums = _sum_by_row(rows, terms, n)
        squares = np.bincount(rows, (terms[:, :-1] ** 2).sum(axis=1), n)
        return terms, sums, rest[0] + sums[:, -1] + 0.5 * ((sums[:, :-1] ** 2).sum(axis=1) - squares)

    def scores(self, table, rest, rows, idx, x, n) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and probability of both labels for each row."""
        margin = self._margin(table, rest, rows, idx, x, n)[2]
        p = _sigmoid(margin)
        return np.stack([-margin, margin], axis=1), np.stack([1.0 - p, p], axis=1)

    def gradient(self, table, rest, rows, idx, x, label) -> tuple[float, np.ndarray, np.ndarray]:
        """Summed log loss, its gradient per entry and column, and its gradient over ``rest``."""
        terms, sums, margin = self._margin(table, rest, rows, idx, x, len(label))
        delta = _sigmoid(margin) - label
        slope = np.ones_like(terms)
        slope[:, :-1] = sums[rows, :-1] - terms[:, :-1]
        loss = np.logaddexp(0.0, np.where(label == 1, -margin, margin)).sum()
        return loss, (delta[rows] * x)[:, None] * slope, np.array([delta.sum()])


def _entries(idx: pa.ListArray, x: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature and value of every entry of a batch of sparse vectors."""
    rows = np.repeat(np.arange(len(idx)), idx.value_lengths().to_numpy(zero_copy_only=False))
    return rows, idx.flatten().to_numpy(), x.flatten().to_numpy()


def _packed(block_rows: int):
    """Entries of up to ``block_rows`` rows at a time, ordered by feature."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                label, idx, x = batch.slice(at, block_rows).columns
                rows, idx, x = _entries(idx, x)
                order = np.argsort(idx, kind="stable")
                arrays = (label.to_numpy().astype("i4"), rows[order].astype("i4"), idx[order].astype("i4"), x[order])
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in arrays], ["label", "rows", "idx", "x"])

    return pack


def _unpack(block) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(block[name], kind) for name, kind in (("rows", "i4"), ("idx", "i4"), ("x", "f8"), ("label", "i4")))


def _split(shape, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = shape.width * shape.columns
    return weights[:n].reshape(shape.width, shape.columns), weights[n:]


def _task_sums(shape, weights) -> Callable:
    """Loss and gradient over one task's blocks, cut into slices; features without a gradient are left out."""

    def sums(blocks):
        table, rest = _split(shape, weights.value)
        by_feature, others = np.zeros_like(table), np.zeros(shape.n_rest + 2)
        for block in blocks:
            rows, idx, x, label = _unpack(block)
            loss, by_entry, by_rest = shape.gradient(table, rest, rows, idx, x, label)
            others += np.concatenate([by_rest, [loss, len(label)]])
            if len(idx):
                first = np.flatnonzero(np.diff(idx, prepend=-1))
                by_feature[idx[first]] += np.add.reduceat(by_entry, first, axis=0)
        task = TaskContext.get().partitionId()
        yield (-1, task), (np.arange(len(others)), others)
        for at in range(0, shape.width, SLICE):
            part = by_feature[at : at + SLICE]
            used = np.flatnonzero(part.any(axis=1))
            if len(used):
                yield (at // SLICE, task), (used, part[used])

    return sums


def _added(items) -> Iterator[tuple[int, np.ndarray]]:
    """Add up each slice in the order of the tasks, so that reruns agree to the last digit."""
    for part, group in groupby(items, key=lambda item: item[0][0]):
        total = None
        for _, (lines, values) in group:
            if total is None:
                total = np.zeros((len(values) if part < 0 else SLICE, *values.shape[1:]))
            total[lines] += values
        yield part, total


def _mean_loss(shape, blocks) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """The function from weights to mean loss and gradient over all blocks."""
    sc = blocks.context
    slices = min(sc.defaultParallelism, 1 + -(-shape.width // SLICE))

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = sc.broadcast(weights)
        sums = blocks.mapPartitions(_task_sums(shape, shared))
        found = sums.repartitionAndSortWithinPartitions(slices, lambda key: key[0]).mapPartitions(_added).collect()
        shared.destroy()
        gradient = np.zeros(len(weights))
        table, rest = _split(shape, gradient)
        # Slices go as they are copied, so that the gradient is held once, not twice.
        while found:
            part, total = found.pop()
            if part < 0:
                rest[:], (loss, n) = total[:-2], total[-2:]
            else:
                lines = table[part * SLICE : (part + 1) * SLICE]
                lines[:] = total[: len(lines)]
        gradient /= max(n, 1.0)
        return loss / max(n, 1.0), gradient

    return evaluate


def gradient_descent(evaluate, w: np.ndarray, steps: int, step_size: float, reg_param: float) -> np.ndarray:
    """Steps that shorten with the root of their number, with an L2 penalty on all weights. ``w`` is overwritten."""
    for i in range(1, steps + 1):
        # In place, because each array is as large as the model.
        change = evaluate(w)[1]
        change += reg_param * w
        change *= -step_size / i**0.5
        w += change
        if np.linalg.norm(change) < TOLERANCE * max(np.linalg.norm(w), 1.0):
            break
    return w


def _quasi_newton_direction(g: np.ndarray, pairs: list) -> np.ndarray:
    d, scales = -g, []
    for s, y, sy in reversed(pairs):
        scales.append(float(s @ d) / sy)
        d -= scales[-1] * y
    if pairs:
        _, y, sy = pairs[-1]
        d *= sy / float(y @ y)
    for (s, y, sy), a in zip(pairs, reversed(scales)):
        d += (a - float(y @ d) / sy) * s
    return d


def quasi_newton(evaluate, w: np.ndarray, steps: int, memory: int = 5, tries: int = 20) -> np.ndarray:
    """L-BFGS: the last ``memory`` changes of weights and gradient stand for the curvature."""
    loss, g = evaluate(w)
    pairs: list = []
    for _ in range(steps):
        d = _quasi_newton_direction(g, pairs)
        slope, low, high = float(g @ d), 0.0, np.inf
        if slope > -1e-18:
            break
        t = 1.0 if pairs else 1.0 / np.linalg.norm(d)
        for _ in range(tries):
            new_loss, new_g = evaluate(w + t * d)
            if not new_loss <= loss + 1e-4 * t * slope:
                high = t
            elif float(new_g @ d) < 0.9 * slope:
                low = t
            else:
                break
            t = 4.0 * low if high == np.inf else 0.5 * (low + high)
        if not new_loss < loss:
            break
        s, y = t * d, new_g - g
        if (sy := float(s @ y)) > 0.0:
            # Single precision halves what the driver holds and is ample for curvature.
            pairs = [*pairs, (s.astype("f4"), y.astype("f4"), sy)][-memory:]
        done = loss - new_loss < TOLERANCE * max(abs(loss), abs(new_loss))
        w, loss, g = w + s, new_loss, new_g
        if done:
            break
    return w


class SparseClassifierModel(Model):
    """Adds rawPrediction, probability and prediction to rows with sparse ``features``."""

    def __init__(self, shape=None, weights: np.ndarray | None = None):
        super().__init__()
        self.shape, self.weights, self._shared = shape, weights, None

    def release(self) -> None:
        """Free the copies of the weights that scoring shares; rows scored until now must be stored already."""
        if self._shared is not None:
            self._shared.destroy()
            self._shared = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._shared is None:
            self._shared = dataset.sparkSession.sparkContext.broadcast(self.weights)
        shape, shared = self.shape, self._shared

        @F.arrow_udf("array<double>")
        def scores(idx: pa.Array, x: pa.Array) -> pa.Array:
            found = shape.scores(*_split(shape, shared.value), *_entries(idx, x), len(idx))
            return pa.FixedSizeListArray.from_arrays(pa.array(np.hstack(found).ravel()), 4).cast(pa.list_(pa.float64()))

        vector = F.unwrap_udt(F.col("features"))
        found = dataset.withColumn("_scores", scores(vector.getField("indices"), vector.getField("values")))
        return found.select(
            *dataset.columns,
            array_to_vector(F.slice("_scores", 1, 2)).alias("rawPrediction"),
            array_to_vector(F.slice("_scores", 3, 2)).alias("probability"),
            (F.get("_scores", 3) > F.get("_scores", 2)).cast("double").alias("prediction"),
        )


class SparseClassifier(Estimator, HasSeed):
    """Fits a ``Perceptron`` or ``FactorizationMachine`` to ``label`` and sparse ``features``."""

    @keyword_only
    def __init__(self, *, shape=None, minimize=None, seed=None, blockRows=BLOCK_ROWS):
        super().__init__()
        self.shape, self.minimize, self.blockRows = shape, minimize, int(blockRows)
        self._set(seed=seed)

    def _fit(self, dataset: DataFrame) -> SparseClassifierModel:
        vector = F.unwrap_udt(F.col("features"))
        rows = dataset.select(F.col("label").cast("int"), vector.getField("indices").alias("idx"), vector.getField("values").alias("x"))
        packed = rows.mapInArrow(_packed(self.blockRows), "label binary, rows binary, idx binary, x binary")
        blocks = packed.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            start = self.shape.start(np.random.default_rng(self.getSeed()))
            return SparseClassifierModel(self.shape, self.minimize(_mean_loss(self.shape, blocks), start))
        finally:
            blocks.unpersist()
