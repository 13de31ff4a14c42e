"""Many small numbers moved together: arrays as bytes, dealt into buckets by hash.

A row per number would cost far more to shuffle and to sort than the numbers
themselves. These helpers pack the numbers that go to one bucket, or belong to
one document, into one value, and unpack what a task receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Rows of sorted batches, put together by key."""
    now, held = None, []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)] if len(keys) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != now:
                yield now, held
                held = []
            now = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield now, held


def joined(held: list[pa.RecordBatch], name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for b in held for x in b.column(name).to_pylist()), dtype=kind)


def by_owner(owner: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Distinct owners, and for each of ``values`` the bytes that belong to each owner."""
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
    cuts = np.r_[heads, len(owner)]
    return owner[heads], [[v[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for v in (v[order] for v in values)]
