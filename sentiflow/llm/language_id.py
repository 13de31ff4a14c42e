"""Language identification by sparse logistic regression on character n-grams.

Runs of one to three characters are hashed into buckets. A text's features are
the shares of its buckets, weighted by inverse document frequency. The weights
of each language are learned by follow-the-regularised-leader with elastic-net
penalties, which leaves most of them zero, and a temperature fitted on texts
kept aside makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.store import documents, id_remainder, with_fields
from sentiflow.llm.textbytes import slices, with_columns

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
# Shares are small; this brings features to the size that the learning rate expects.
SCALE = 30.0
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts and their bounds; invalid bytes become the replacement character."""
    try:
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        return points, before[bounds]
    except UnicodeDecodeError:
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
        return np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32), np.concatenate(([0], np.cumsum([len(t) for t in texts])))


def grams(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of every n-gram and the bounds of the texts among them."""
    capital = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7))
    folded = points + capital * np.uint32(32)
    value = np.zeros(len(folded), dtype=np.uint32)
    sizes = np.diff(bounds)
    for size in SIZES:
        value = value[: max(0, len(folded) - size + 1)] * np.uint32(0x01000193) + (folded[size - 1 :] + np.uint32(size)) * np.uint32(0x9E3779B1)
        held = np.maximum(sizes - (size - 1), 0)
        if size == 1:
            yield value >> np.uint32(16), bounds
            continue
        inside = np.ones(len(value), dtype=bool)
        for back in range(1, size):
            at = bounds[1:] - back
            at = at[(at >= bounds[:-1]) & (at < len(value))]
            inside[at] = False
        yield value[inside] >> np.uint32(16), np.concatenate(([0], np.cumsum(held)))


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; texts without rows get zeros."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


@dataclass
class LanguageModel:
    """Languages, the weight of every bucket for each (idf included), biases and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        points, edges = code_points(data, bounds)
        known = text_sums(letters()[points].astype(np.int64), edges) > 0
        if not self.languages:
            return [UNKNOWN] * len(known), np.zeros(len(known))
        logits, count = np.zeros((len(known), len(self.languages))), np.zeros(len(known))
        for buckets, cuts in grams(points, edges):
            logits += text_sums(self.weights[buckets], cuts)
            count += np.diff(cuts)
        chance = softmax((logits * (SCALE / np.maximum(count, 1))[:, None] + self.bias) / self.temperature)
        best = chance.argmax(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, chance.max(axis=1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 6, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.05, seed: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (buckets by classes) and biases; ``rows`` hold the buckets and values of each text.

    The last bucket row is the bias, which has no penalty that sets it to zero.
    """
    slopes, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))
    penalty = np.full((BUCKETS + 1, 1), l1)
    penalty[-1] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = slopes[at]
        return -np.sign(z) * np.maximum(np.abs(z) - penalty[at], 0) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, value = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            now = weights(at)
            slip = softmax(value @ now)
            slip[labels[i]] -= 1
            grad = value[:, None] * slip
            pace = (np.sqrt(squares[at] + grad**2) - np.sqrt(squares[at])) / alpha
            slopes[at] += grad - pace * now
            squares[at] += grad**2
    found = weights(slice(None))
    return found[:-1], found[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the texts kept aside are likeliest."""
    tried = np.geomspace(0.2, 5, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit(docs: DataFrame, per_language: int = 800, most_chars: int = 20_000) -> LanguageModel:
    """Learn the languages in ``docs`` (doc_id, text, lang); rows without a language are ignored.

    Document frequencies count every labelled text. The weights are learned on
    about ``per_language`` pieces of text of each language, chosen by a hash of
    the text's id and the piece's number; one in five of these only sets the
    temperature. Texts of up to ``most_chars`` characters are one piece, and
    longer ones are cut into several.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    pieces = F.greatest(F.ceil(F.length("text") / most_chars), F.lit(1))
    totals = {r.lang: (r.n, r.pieces) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(pieces).alias("pieces")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, dtype=np.int64)
        for _, data, bounds in slices(batches, most=1 << 19):
            points, edges = code_points(data, bounds)
            sizes = [(b, c) for b, c in grams(points, edges)]
            for k in range(len(bounds) - 1):
                own = np.zeros(BUCKETS, dtype=bool)
                for buckets, cuts in sizes:
                    own[buckets[cuts[k] : cuts[k + 1]]] = True
                seen += own
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["bucket", "texts"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches):
            points, edges = code_points(data, bounds)
            sizes = [(b, c) for b, c in grams(points, edges)]
            held = [np.bincount(np.concatenate([b[c[k] : c[k + 1]] for b, c in sizes]).astype(np.int64), minlength=BUCKETS) for k in range(len(bounds) - 1)]
            at = [np.flatnonzero(h).astype(np.int32) for h in held]
            share = [(h[a] / max(1, h.sum())).astype(np.float32) for h, a in zip(held, at)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([a.tobytes() for a in at], pa.binary()), pa.array([s.tobytes() for s in share], pa.binary())], ["doc_id", "lang", "buckets", "shares"]
            )

    counted = labelled.select("text").mapInArrow(frequencies, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    n = sum(x for x, _ in totals.values())
    idf = np.full(BUCKETS, np.log(1 + n))
    idf[[r.bucket for r in counted]] = np.log((1 + n) / (1 + np.array([r.texts for r in counted]))) + 0.1

    lot = F.pmod(F.xxhash64(F.lit(17), "doc_id", "piece"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / int(many))) for lang, (_, many) in totals.items()])
    # Pieces are drawn by their numbers, and only those drawn are cut out of their text.
    drawn = labelled.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).where(lot < share)
    chosen = drawn.select("doc_id", "lang", F.substring("text", F.col("piece").cast("int") * most_chars + 1, F.lit(most_chars)).alias("text"))
    rows = sorted(chosen.mapInArrow(features, "doc_id long, lang string, buckets binary, shares binary").collect(), key=lambda r: (r.doc_id or 0, r.lang, r.buckets))
    sparse = []
    for r in rows:
        at = np.frombuffer(r.buckets, dtype=np.int32)
        sparse.append((at, np.frombuffer(r.shares, dtype=np.float32) * idf[at] * SCALE))
    labels = np.array([languages.index(r.lang) for r in rows], dtype=np.int64)
    aside = np.arange(len(rows)) % 5 == 4
    weights, bias = follow_the_leader([x for x, a in zip(sparse, aside) if not a], labels[~aside], len(languages))
    model = LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias)
    if aside.any():
        model.temperature = _temperature(np.array([v @ weights[a] + bias for (a, v), held in zip(sparse, aside) if held]), labels[aside])
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``docs``; both replace columns of their name.

    A text that is null or has no letter is ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, most=1 << 20):
            found, chance = shared.value.predict(data, bounds)
            yield with_columns(batch, lang_pred=pa.array(found, pa.string()), score=pa.array(chance))

    return docs.mapInArrow(run, with_fields(docs, lang_pred="string", score="double"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that learns from two thirds of the ids."""
    held_out = id_remainder("doc_id", 3) == 1
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    return identify(docs.select("doc_id", "text"), fit(docs.where(~held_out))).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
