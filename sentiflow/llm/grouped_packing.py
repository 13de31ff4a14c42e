"""Pack documents into as few token sequences as possible, across the whole corpus at once.

Documents of equal length are interchangeable, so the number of pieces per
length is all that a packing plan needs: at most as many numbers as a sequence
has tokens, however large the corpus is. The plan follows the linear grouping
scheme. Large pieces, in order of falling length, form groups of equal
cardinality and count as long as the longest of their group. With so few sizes,
a linear programme over configurations (sets of sizes that fit in a sequence)
says how often to use each one; new configurations are generated by a knapsack
as long as they help. Then the actual pieces take the places of the rounded
ones, but for the smallest place of each configuration: that one, and all other
free space, is filled with the small and the remaining pieces by best fit,
longest first, which wins back what rounding lost.

Every piece has a number in the order of falling length. The plan maps ranges
of these numbers to ranges of sequences, and tasks look up their pieces in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.store import documents, if_small, with_fields, written
from sentiflow.llm.textbytes import slices, with_columns
from sentiflow.llm.word_ids import WordIds

SEQUENCE_TOKENS, END_ID = 4096, 1
# Pieces longer than this part of a sequence are large, and the number of groups they form.
LARGE_PART, GROUPS = 8, 64
_SLACK = 1e-9

PIECE = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint"}


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """How many of each size to put in one sequence for the greatest total worth, and that worth."""
    best = np.zeros(capacity + 1)
    for size, value in zip(sizes.tolist(), worth.tolist()):
        if value > _SLACK:
            for _ in range(capacity // size):
                np.maximum(best[size:], best[:-size] + value, out=best[size:])
    counts, left = np.zeros(len(sizes), dtype=np.int64), capacity
    while True:
        fits = np.flatnonzero((sizes <= left) & (worth > _SLACK))
        last = fits[np.abs(best[left - sizes[fits]] + worth[fits] - best[left]) <= _SLACK]
        if len(last):
            counts[last[0]] += 1
            left -= int(sizes[last[0]])
        elif left and best[left - 1] == best[left]:
            left = int(np.searchsorted(best, best[left]))
        else:
            return float(best[capacity]), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (one per row, a count for each size) and how often to use each, which may be a fraction.

    Together they hold the demand in the least number of sequences.
    """
    chosen = np.diag(capacity // sizes).astype(np.float64)
    for _ in range(60 * len(sizes)):
        inverse = np.linalg.inv(chosen.T)
        value, counts = best_configuration(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-7:
            break
        used, change = inverse @ demand, inverse @ counts
        rising = np.flatnonzero(change > _SLACK)
        chosen[rising[np.argmin(np.maximum(used[rising], 0) / change[rising])]] = counts
    return chosen.astype(np.int64), np.maximum(np.linalg.solve(chosen.T, demand), 0)


class Plan:
    """Where the pieces go, by their number in the order of falling length.

    ``counts[k]`` is the number of pieces of length k. Pieces from ``first[i]``
    on go to sequences from ``sequence[i]`` on, ``each[i]`` to every one.
    """

    def __init__(self, counts: np.ndarray, groups: int = GROUPS) -> None:
        self.capacity = len(counts) - 1
        self.lengths = np.flatnonzero(counts)[::-1]
        self.bounds = np.concatenate(([0], np.cumsum(counts[self.lengths])))
        self.n_sequences = 0
        self.ranges: list[tuple[int, int, int]] = []
        # Sequences with free space: for each amount, ranges (first sequence, how many).
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        self.left: list[tuple[int, int]] = []
        self._place_large(groups)
        for first, end in sorted(self.left):
            for at, stop in self._equal(first, end):
                self._best_fit(at, stop)
        self.first, self.sequence, self.each = np.array(sorted(self.ranges), dtype=np.int64).reshape(-1, 3).T

    def offsets(self) -> np.ndarray:
        """The number of the first piece of each length."""
        found = np.zeros(self.capacity + 1, dtype=np.int64)
        found[self.lengths] = self.bounds[:-1]
        return found

    def sequences(self, pieces: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, pieces, "right") - 1
        return self.sequence[at] + (pieces - self.first[at]) // self.each[at]

    def _length(self, pieces: np.ndarray) -> np.ndarray:
        return self.lengths[np.searchsorted(self.bounds, pieces, "right") - 1]

    def _equal(self, first: int, end: int) -> Iterator[tuple[int, int]]:
        """The parts of a range of pieces that have one length each."""
        inner = self.bounds[(self.bounds > first) & (self.bounds < end)].tolist()
        return zip([first, *inner], [*inner, end])

    def _place_large(self, groups: int) -> None:
        large = int(self.bounds[np.count_nonzero(self.lengths > self.capacity // LARGE_PART)])
        cuts = np.unique(np.linspace(0, large, min(groups, large) + 1).astype(np.int64))
        rounded = self._length(cuts[:-1]) if large else np.zeros(0, dtype=np.int64)
        # Groups that round to the same length are one size.
        heads = np.flatnonzero(np.diff(rounded, prepend=-1))
        cuts, sizes = np.append(cuts[heads], large), rounded[heads]
        taken = cuts[:-1].copy()
        if large:
            for counts, times in zip(*configurations(sizes, np.diff(cuts).astype(np.float64), self.capacity)):
                self._use(counts, int(times + 1e-6), taken, cuts)
        self.left = [(int(a), int(b)) for a, b in zip(taken, cuts[1:]) if a < b]
        if large < self.bounds[-1]:
            self.left.append((large, int(self.bounds[-1])))

    def _use(self, counts: np.ndarray, times: int, taken: np.ndarray, cuts: np.ndarray) -> None:
        """Fill ``times`` sequences with the next pieces of each group that the configuration names, its smallest one aside."""
        counts = counts.copy()
        used = np.flatnonzero(counts)
        if counts.sum() > 1:
            counts[used[-1]] -= 1
            used = np.flatnonzero(counts)
        times = min([times, *((cuts[used + 1] - taken[used]) // counts[used]).tolist()])
        if times <= 0:
            return
        starts = [0]
        for group in used:
            inner = self.bounds[(self.bounds > taken[group]) & (self.bounds < taken[group] + counts[group] * times)] - taken[group]
            starts += [*(inner // counts[group]), *(-(-inner // counts[group]))]
        starts = np.unique(starts)
        starts = starts[starts < times]
        free = np.full(len(starts), self.capacity)
        for group in used:
            each = int(counts[group])
            for k in range(each):
                free -= self._length(taken[group] + starts * each + k)
            self.ranges.append((int(taken[group]), self.n_sequences, each))
            taken[group] += each * times
        for start, end, space in zip(starts.tolist(), [*starts[1:].tolist(), times], free.tolist()):
            self.free[space].append((self.n_sequences + start, end - start))
        self.n_sequences += times

    def _best_fit(self, first: int, end: int) -> None:
        """Put pieces of one length where they leave the least space, one after another."""
        length = int(self._length(np.array([first]))[0])
        space = length
        while first < end:
            while space <= self.capacity and not self.free[space]:
                space += 1
            if space > self.capacity:
                space = self.capacity
                many = -(-(end - first) // (space // length))
                self.free[space].append((self.n_sequences, many))
                self.n_sequences += many
            sequence, many = self.free[space].pop()
            each = min(space // length, end - first)
            full = min(many, (end - first) // each)
            self.ranges.append((first, sequence, each))
            self.free[space - each * length].append((sequence, full))
            if full < many:
                self.free[space].append((sequence + full, many - full))
            first += each * full


def cut_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row per piece of every document, with all of the document's columns but its text.

    A document is its token ids and an end id; only one longer than a sequence
    is cut. ``ids_crc32`` is a checksum of the piece's ids as little-endian
    unsigned 32-bit numbers, for loaders that encode the text again. ``task``
    and ``nth`` number the pieces of each length within one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch, data, bounds in slices(batches, text):
            ids, ends = encoder.of(data, bounds)
            ids = np.insert(ids.astype("<u4"), ends[1:], END_ID)
            sizes = np.diff(ends) + 1
            begins = ends[:-1] + np.arange(len(sizes))
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            at = begins[owner] + start
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(order), dtype=np.int64)
            nth[order] = seen[ordered] + np.arange(len(order)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(length, minlength=capacity + 1)
            sums = [zlib.crc32(ids[a:b].data) for a, b in zip(at.tolist(), (at + length).tolist())]
            rows = batch.select([n for n in batch.schema.names if n != text]).take(pa.array(owner))
            yield with_columns(
                rows, piece=pa.array(piece, pa.int32()), start=pa.array(start), length=pa.array(length),
                ids_crc32=pa.array(sums, pa.int64()), task=pa.array(np.full(len(owner), task, dtype=np.int64)), nth=pa.array(nth),
            )

    return docs.mapInArrow(run, with_fields(docs.drop(text), **PIECE, task="bigint", nth="bigint"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """Place every document's pieces in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document's other columns, piece (from 0),
    start and length (its place among the document's ids), ids_crc32,
    sequence_id, and offset (its place in the sequence; pieces follow each
    other without gaps from 0, longest first). Columns of these names, and
    those named task, nth, number or earlier, are replaced or dropped.

    Null and empty texts are one piece that holds the end id alone. Repeated
    rows and rows without an id are packed like any others. ``vocabulary`` is
    a tokenizer file that every executor can open, by default word_bpe_49k.json
    in the folder that TOKENIZER_DIR names there.
    """
    docs = docs.drop(*PIECE, "sequence_id", "offset", "task", "nth", "number", "earlier")
    pieces = written(cut_pieces(docs, vocabulary, capacity, text), "pieces")
    shares = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = written(shares.withColumn("earlier", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece_counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    # One row per length, so never more than a sequence has tokens.
    for length, many in shares.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = many
    plan = Plan(counts)
    offsets = plan.offsets()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, earlier, nth = (batch.column(n).to_numpy() for n in ("length", "earlier", "nth"))
            number = offsets[length] + earlier + nth
            yield with_columns(batch, number=pa.array(number), sequence_id=pa.array(plan.sequences(number)))

    numbered = pieces.join(if_small(shares.select("length", "task", "earlier")), ["length", "task"])
    placed = numbered.mapInArrow(place, with_fields(numbered, number="bigint", sequence_id="bigint"))
    ahead = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0))
    return placed.withColumn("offset", offset).select(*(n for n in docs.columns if n != text), *PIECE, "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 4,096 tokens."""
    return pack_documents(documents(spark, data_dir, "doc_id", "text"))
