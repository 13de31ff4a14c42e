"""Find passages that repeat themselves, such as a phrase said over and over.

A run is a stretch of consecutive words in which words one period apart are
equal, as long as it goes on. Periods are searched scale by scale, each scale
twice the last. At a scale of B words, every text is cut into blocks of B words,
and each block is slid over the words that follow it, at distances from B to
2B - 1. One convolution gives the summed squares of the differences between word
numbers at all these distances; it is computed with whole numbers modulo a
prime, by number-theoretic transforms, so a sum of zero is exactly zero there.
Neighbouring blocks that agree at one distance are the seeds of a run, which is
then compared word by word and extended to its full length.

A run of at least four periods holds two such blocks, so none is missed. A text
of n words takes time in proportion to n (log n)^2, however much it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentiflow.llm.store import with_fields
from sentiflow.llm.textbytes import slices, with_columns

# A run spans at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

# 15 * 2**27 + 1 is prime, and 31 generates all its remainders.
PRIME, GENERATOR, MOST_LEVELS = np.uint64(2013265921), 31, 27
# Numbers transformed together: few enough for a processor's cache.
TRANSFORM_SIZE = 1 << 15

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, as a column."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // (2 * half), prime)
    root = pow(root, prime - 2, prime) if inverse else root
    powers = np.ones(half, dtype=np.uint64)
    have = 1
    while have < half:
        powers[have : 2 * have] = powers[:have] * np.uint64(pow(root, have, prime)) % PRIME
        have *= 2
    return powers[:, None]


def _reduce(x: np.ndarray, spare: np.ndarray) -> None:
    np.floor_divide(x, PRIME, out=spare)
    spare *= PRIME
    x -= spare


def transform(x: np.ndarray) -> None:
    """Transform every column of ``x``, in place; the results stand in bit-reversed order."""
    half = len(x) // 2
    product, spare = np.empty((2, x.size // 2), dtype=np.uint64)
    while half:
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        product, spare = product.reshape(low.shape), spare.reshape(low.shape)
        np.add(low, PRIME, out=product)
        product -= high
        product *= _roots(half, False)
        low += high
        np.subtract(low, PRIME, out=spare)
        np.minimum(low, spare, out=low)  # below zero wraps around to a large number
        _reduce(product, spare)
        high[...] = product
        half //= 2


def transform_back(x: np.ndarray) -> None:
    """Undo ``transform``, in place, but for a factor of ``len(x)``."""
    half = 1
    product, spare = np.empty((2, x.size // 2), dtype=np.uint64)
    while half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        product, spare = product.reshape(low.shape), spare.reshape(low.shape)
        np.multiply(high, _roots(half, True), out=product)
        _reduce(product, spare)
        np.add(low, PRIME, out=high)
        high -= product
        low += product
        for side in (low, high):
            np.subtract(side, PRIME, out=spare)
            np.minimum(side, spare, out=side)
        half *= 2


def agreements(codes: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words, by start, that occur again, and the distances from ``size`` to ``2 * size - 1`` at which they do.

    ``squares`` holds the running totals of the squared codes. ``codes`` must go
    on for three blocks after the last start.
    """
    found = []
    step = max(1, TRANSFORM_SIZE // (2 * size))
    scale = np.uint64(pow(2 * size, int(PRIME) - 2, int(PRIME)) * 2 % int(PRIME))
    for at in range(0, len(starts), step):
        first = starts[at : at + step]
        block = np.zeros((2 * size, len(first)), dtype=np.uint64)
        block[:size] = codes[first + np.arange(size - 1, -1, -1)[:, None]]
        after = codes[first + np.arange(size, 3 * size)[:, None]]
        transform(block)
        transform(after)
        block *= after
        block %= PRIME
        transform_back(block)
        twice = block[size - 1 : 2 * size - 1] * scale % PRIME
        places = first + np.arange(size, 2 * size)[:, None]
        total = squares[first + size] - squares[first] + squares[places + size] - squares[places]
        distance, row = np.nonzero(total % PRIME == twice)
        found.append((first[row], distance + size))
    blocks, distances = zip(*found)
    return np.concatenate(blocks), np.concatenate(distances)


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) in texts that lie back to back, with ``bounds`` between them.

    ``codes`` numbers the words, equal ones alike. Starts count from the first text's first word.
    """
    sizes = np.diff(bounds)
    longest = int(sizes.max(initial=0))
    if longest >> (MOST_LEVELS + 2):
        raise ValueError("a text has too many words to search for runs")
    codes = np.concatenate((codes, np.zeros(longest + 3, codes.dtype))).astype(np.uint64)
    squares = np.concatenate(([0], np.cumsum(codes * codes % PRIME))).astype(np.uint64)
    runs: list[tuple[int, int, int]] = []
    size = 1
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * size):
        texts = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * size))
        blocks = sizes[texts] // size - 1
        nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start, distance = agreements(codes, squares, np.repeat(bounds[texts], blocks) + nth * size, size)
        end = bounds[np.searchsorted(bounds, start, "right")]
        keep = start + size + distance <= end
        if runs:
            # Inside a run found at a smaller scale, the distance is a multiple of that run's period.
            known = np.array(sorted((a, a + n) for a, n, _ in runs))
            reach = np.maximum.accumulate(known[:, 1])
            before = np.searchsorted(known[:, 0], start, "right") - 1
            keep &= (before < 0) | (reach[before] < start + size + distance)
        start, distance, end = start[keep], distance[keep], end[keep]
        order = np.lexsort((start, distance))
        start, distance, end = start[order], distance[order], end[order]
        breaks = np.flatnonzero((np.diff(start) != size) | (np.diff(distance) != 0)) + 1
        cuts = np.concatenate(([0], breaks, [len(start)])) if len(start) else np.zeros(1, dtype=np.int64)
        heads, lasts = cuts[:-1], cuts[1:] - 1
        # What agrees in a run is at most one word short of a block longer at either end than its whole blocks.
        enough = (lasts - heads + 1) * size >= (LEAST_PERIODS - 1) * distance[heads] - 2 * (size - 1)
        for head, last in zip(heads[enough], lasts[enough]):
            period, text_end = int(distance[head]), int(end[head])
            text_start = int(bounds[np.searchsorted(bounds, start[head], "right") - 1])
            low, high = max(text_start, int(start[head]) - size), min(text_end - period, int(start[last]) + 2 * size)
            equal = np.zeros(high - low + 2, dtype=np.int8)
            equal[1:-1] = codes[low:high] == codes[low + period : high + period]
            edges = np.flatnonzero(np.diff(equal)) + low
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    runs.append((a, b - a + period, period))
        size *= 2
    return runs


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add to every row its runs and its text with each run cut down to one period.

    Words are what white space (space and the ASCII controls 9 to 13) separates.
    ``runs`` lists start (word number from 0), length and smallest period, in
    words, of every stretch of at least 6 words and 4 periods that no
    neighbouring word extends, by start, then period. ``collapsed`` joins with
    single spaces the words that no run holds after its first period.

    Every row is kept, repeated ones and those without an id too, with all its
    columns; columns named runs or collapsed are replaced. Null, empty and blank
    texts have no runs and collapse to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in slices(batches, text):
            raw = data.tobytes()
            texts = [raw[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            limits = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
            number = {word: k for k, word in enumerate(set(chain.from_iterable(texts)), 1)}
            codes = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=int(limits[-1]))
            found: dict[int, list[tuple[int, int, int]]] = {}
            for start, length, period in find_runs(codes, limits):
                owner = int(np.searchsorted(limits, start, "right")) - 1
                found.setdefault(owner, []).append((start - int(limits[owner]), length, period))
            for owner, runs in found.items():
                runs.sort(key=lambda r: (r[0], r[2]))
                kept = np.ones(len(texts[owner]), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                texts[owner] = [texts[owner][k] for k in np.flatnonzero(kept)]
            listed = [[dict(zip(("start", "length", "period"), r)) for r in found.get(k, ())] for k in range(len(texts))]
            yield with_columns(
                batch,
                runs=pa.array(listed, RUNS),
                collapsed=pa.array([b" ".join(t).decode("utf-8", "replace") for t in texts], pa.string()),
            )

    fields = with_fields(docs, runs="array<struct<start: bigint, length: bigint, period: bigint>>", collapsed="string")
    return docs.mapInArrow(run, fields)
