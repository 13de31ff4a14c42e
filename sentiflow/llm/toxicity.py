"""Toxicity scores from a small convolutional text classifier.

A term is embedded as the sum of three hashed vectors: two for the whole term
(so that two terms rarely share both) and one for its first four bytes (so
that inflections of a stem share it). Filters one, two and three terms wide
run over the text, the strongest response of each filter is kept, and a
logistic layer turns these responses into a score. The model is trained in
numpy on a bounded sample of labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.store import documents, id_remainder, with_fields
from sentiflow.llm.textbytes import TERM, Hasher, slices, words

BUCKET_BITS = 18
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 8


def term_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three embedding rows per term, and the text number of each term."""
    starts, ends, text = words(data, bounds, TERM)
    hasher = Hasher(data, fold_case=True)
    whole = hasher.spans(starts, ends)
    stem = hasher.spans(starts, np.minimum(ends, starts + 4))
    low = np.uint64((1 << BUCKET_BITS) - 1)
    rows = np.empty((len(starts), 3), dtype=np.int32)
    rows[:, 0] = whole & low
    rows[:, 1] = (whole >> np.uint64(32)) & low
    rows[:, 2] = (stem >> np.uint64(8)) & low
    return rows, text


@dataclass
class ToxicityModel:
    """Weights of the network; ``thresholds`` holds the score from which a language's texts are toxic."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    dense: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, rows: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Strongest response of every filter in each of ``n`` texts; 0 where no window fits."""
        out = np.zeros((n, len(WIDTHS) * FILTERS), dtype=np.float32)
        if not len(rows):
            return out
        vectors = self.embedding[rows[:, 0]]
        vectors += self.embedding[rows[:, 1]]
        vectors += self.embedding[rows[:, 2]]
        for k, width in enumerate(WIDTHS):
            if len(rows) < width:
                continue
            found = convolve(vectors, self.filters[width], width)
            owner = text[: len(found)]
            if width > 1:
                inside = owner == text[width - 1 :]
                found, owner = found[inside], owner[inside]
            if len(owner):
                firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                out[owner[firsts], k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(found, firsts, axis=0)
        return out

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        logit = (pooled @ self.dense + self.bias) * self.slope + self.shift
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def convolve(vectors: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Filters of ``width`` terms over a run of term vectors."""
    n = len(vectors) - width + 1
    out = vectors[:n] @ weights[0]
    for k in range(1, width):
        out += vectors[k : k + n] @ weights[k]
    return out


def _start(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """First weights: one embedding dimension starts at the smoothed log-odds of its bucket."""
    seen = np.full((2, 1 << BUCKET_BITS), 5, dtype=np.float32)
    for rows, label in zip(texts, labels):
        seen[int(label), np.unique(rows)] += 1
    totals = np.maximum([np.sum(labels == 0), np.sum(labels == 1)], 1)
    seen = (seen - 5) * (totals.max() / totals)[:, None].astype(np.float32) + 5
    odds = np.log(seen[1] / seen[0])
    embedding = rng.normal(0, 0.05, (1 << BUCKET_BITS, DIM)).astype(np.float32)
    embedding[:, 0] = np.clip(odds, -1, 4) / 3
    filters = {w: rng.normal(0, 0.2, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS}
    for weights in filters.values():
        weights[:, 0, :] = np.abs(weights[:, 0, :]) + 0.3 / len(weights)
    return ToxicityModel(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0)


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = 16_000, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Adagrad over the texts, one at a time; the gradient flows through the strongest positions only.

    Takes about ``steps`` steps, four passes at least. Classes weigh the same
    whatever their share of the sample.
    """
    rng = np.random.default_rng(seed)
    model = _start(texts, labels, rng)
    weight = {c: len(labels) / 2 / max(1, int(np.sum(labels == c))) for c in (0, 1)}
    squares = np.full(1 << BUCKET_BITS, 1e-2, np.float32)
    filter_squares = {w: np.full_like(f, 1e-2) for w, f in model.filters.items()}
    dense_squares, bias_square = np.full_like(model.dense, 1e-2), 1e-2
    for _ in range(max(4, steps // max(1, len(texts)))):
        for i in rng.permutation(len(texts)):
            rows = texts[i]
            if not len(rows):
                continue
            vectors = model.embedding[rows].sum(axis=1)
            pooled, places = np.zeros(len(model.dense), np.float32), {}
            for k, width in enumerate(WIDTHS):
                if len(rows) >= width:
                    found = convolve(vectors, model.filters[width], width)
                    places[width] = found.argmax(axis=0)
                    pooled[k * FILTERS : (k + 1) * FILTERS] = found[places[width], np.arange(FILTERS)]
            logit = float(np.clip(pooled @ model.dense + model.bias, -30, 30))
            slip = (1 / (1 + np.exp(-logit)) - labels[i]) * weight[int(labels[i])]
            if abs(slip) < 1e-3:
                continue
            back = slip * model.dense
            grad = slip * pooled + 1e-4 * model.dense
            dense_squares += grad**2
            model.dense -= rate * grad / np.sqrt(dense_squares)
            bias_square += slip**2
            model.bias -= rate * slip / np.sqrt(bias_square)
            for k, width in enumerate(WIDTHS):
                if width not in places:
                    continue
                part = back[k * FILTERS : (k + 1) * FILTERS]
                for offset in range(width):
                    at = places[width] + offset
                    to_filter = vectors[at].T * part
                    to_vector = model.filters[width][offset].T * part[:, None]
                    filter_squares[width][offset] += to_filter**2
                    model.filters[width][offset] -= rate * to_filter / np.sqrt(filter_squares[width][offset])
                    for column in range(3):
                        np.add.at(squares, rows[at, column], (to_vector**2).mean(axis=1))
                        np.add.at(model.embedding, rows[at, column], -rate / 4 * to_vector / np.sqrt(squares[rows[at, column]])[:, None])
    return model


def _cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that separates the labels with the fewest errors, midway in the gap it falls in."""
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    errors = np.r_[0, np.cumsum(labels)] + np.r_[np.cumsum((1 - labels)[::-1])[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    at = int(best[len(best) // 2])
    low = scores[at - 1] if at else 0.0
    high = scores[at] if at < len(scores) else 1.0
    return float((low + high) / 2)


def calibrate(model: ToxicityModel, pooled: np.ndarray, labels: np.ndarray, langs: list[str | None], least: int = 20) -> None:
    """Move the score so that 0.5 separates the classes best, then set each language's own threshold.

    A language with fewer than ``least`` labelled texts of either class keeps
    the common threshold.
    """
    if len(set(labels.tolist())) == 2:
        cut = min(max(_cut(model.scores(pooled), labels), 1e-6), 1 - 1e-6)
        model.shift -= float(np.log(cut / (1 - cut)))
    scores = model.scores(pooled)
    tags = np.array([x or "" for x in langs])
    for lang in sorted(set(tags.tolist()) - {""}):
        own = tags == lang
        if min(np.sum(labels[own] == 0), np.sum(labels[own] == 1)) >= least:
            model.thresholds[lang] = min(max(_cut(scores[own], labels[own]), 0.05), 0.95)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2000, most_chars: int = 100_000) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of each class.

    ``labels`` holds doc_id and toxic (0 or 1; other values are ignored, and a
    document labelled both ways counts as toxic). The texts are chosen by a
    hash of their id; those over ``most_chars`` characters are not used for
    training. Four fifths train the weights and one fifth sets the thresholds.
    With only one class, or none, every text scores the share of toxic labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64(F.lit(11), "doc_id"), "doc_id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(per_class).union(known.where("toxic = 0").orderBy(*order).limit(per_class))
    tagged = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string").alias("lang")
    # The chosen labels number 2 * per_class at most, so they fit a broadcast.
    texts = documents.select("doc_id", "text", tagged).where(F.length("text") <= most_chars).join(F.broadcast(chosen), "doc_id")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches):
            rows, text = term_buckets(data, bounds)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            held = [rows[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), batch.column("toxic"), pa.array(held, pa.binary())], ["doc_id", "lang", "toxic", "terms"])

    schema = texts.select("doc_id", "lang", "toxic").schema.add("terms", "binary")
    rows = sorted(texts.mapInArrow(buckets, schema).collect(), key=lambda r: (r.doc_id, r.terms))
    target = np.array([r.toxic for r in rows], dtype=np.int64)
    held = [np.frombuffer(r.terms, dtype=np.int32).reshape(-1, 3) for r in rows]
    if len(set(target.tolist())) < 2:
        share = min(max(float(target.mean()) if len(target) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros((1 << BUCKET_BITS, DIM), np.float32), {w: np.zeros((w, DIM, FILTERS), np.float32) for w in WIDTHS}, np.zeros(len(WIDTHS) * FILTERS, np.float32), float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 0
    if len(set(target[apart].tolist())) < 2 or len(set(target[~apart].tolist())) < 2:
        apart[:] = False
    model = train([x for x, a in zip(held, apart) if not a], target[~apart])
    judged = apart if apart.any() else ~apart
    pooled = np.concatenate([model.pooled(x, np.zeros(len(x), np.int64), 1) for x, a in zip(held, judged) if a])
    calibrate(model, pooled, target[judged], [r.lang for r, a in zip(rows, judged) if a])
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``rejected`` (the score reaches the language's threshold) to every document.

    All input columns are kept; one named score or rejected is replaced. Null
    and empty texts score like a text without any known term. The language
    only chooses the threshold; a missing one uses the common threshold.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    has_lang = "lang" in documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentiflow.llm.textbytes import with_columns

        known = shared.value
        for batch, data, bounds in slices(batches):
            rows, text = term_buckets(data, bounds)
            found = known.scores(known.pooled(rows, text, batch.num_rows))
            langs = batch.column("lang").to_pylist() if has_lang else [None] * batch.num_rows
            cut = np.array([known.thresholds.get(x, known.threshold) for x in langs])
            yield with_columns(batch, score=pa.array(found), rejected=pa.array(found >= cut))

    return documents.mapInArrow(run, with_fields(documents, score="double", rejected="boolean"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that learns from four fifths of the labelled ids.

    Returns doc_id, held_out (the id is in the fifth that the model never
    saw), score, predicted (1 from a score of 0.5) and rejected (by the
    threshold of the document's language).
    """
    held_out = id_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    texts = documents(spark, data_dir, "doc_id", "text", "lang")
    model = fit(texts, labels)
    return score(texts, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected"
    )
