"""Pack tokenised documents into rows of equal length for training.

Documents are encoded to token ids, cut where they are longer than a row, and
packed by best fit, longest pieces first: each piece goes to the open row whose
free space it fills most closely. A segment tree over the free spaces finds
that row. Nothing is dropped or cut off, so the ids of a document's pieces,
put together, are exactly its encoding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from sentiflow.llm.store import documents
from sentiflow.llm.textbytes import slices, with_columns

# How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_TOKENS = 2048
# Tokens gathered in a task before they are packed: enough pieces for close fits, little memory.
GROUP_TOKENS = 1 << 21

PACKED = "tokens array<int>, segment_ends array<int>, positions array<int>, doc_ids array<bigint>, parts array<int>"


def byte_encoder(path: str):
    """The encoder of a rank file (token in base64, then its id); special tokens are plain text to it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class FreeSpace:
    """Open rows by free space, with a segment tree to find the tightest fit."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, space: int, by: int) -> None:
        at = space + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``need``, and that space."""
        at = need + self.leaves
        while not self.count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Numbers of the pieces in each row, longest pieces placed first; every length is 1 to ``capacity``."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = free.take(need)
        row, space = found or (len(rows), capacity)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if space > need:
            free.put(row, space - need)
    return rows


def _packed(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, pad: int) -> pa.RecordBatch:
    rows = best_fit(np.array([len(ids) for *_, ids in pieces]), capacity)
    tokens = np.full((len(rows), capacity), pad, dtype=np.int32)
    positions = np.zeros((len(rows), capacity), dtype=np.int32)
    ends, owners, parts, counts = [], [], [], [0]
    steps = np.arange(capacity, dtype=np.int32)
    for k, row in enumerate(rows):
        at = 0
        for piece in row:
            doc, part, ids = pieces[piece]
            tokens[k, at : at + len(ids)] = ids
            positions[k, at : at + len(ids)] = steps[: len(ids)]
            at += len(ids)
            ends.append(at)
            owners.append(doc)
            parts.append(part)
        counts.append(len(ends))
    full = pa.array(np.arange(len(rows) + 1) * capacity, pa.int32())
    cut = pa.array(counts, pa.int32())
    columns = {
        "tokens": (full, pa.array(tokens.ravel())),
        "segment_ends": (cut, pa.array(ends, pa.int32())),
        "positions": (full, pa.array(positions.ravel())),
        "doc_ids": (cut, pa.array(owners, pa.int64())),
        "parts": (cut, pa.array(parts, pa.int32())),
    }
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(*c) for c in columns.values()], list(columns))


def pack(docs: DataFrame, vocabulary: str | None = None, row_tokens: int = ROW_TOKENS, pad: int = 0, order: Column | None = None) -> DataFrame:
    """Encode and pack ``docs`` (doc_id, text) into rows of exactly ``row_tokens`` ids.

    Returns per row: tokens, segment_ends (cumulative lengths of its pieces;
    what follows the last is padding), positions (they restart at 0 with each
    piece), and for each piece its doc_ids and parts entry, the number of the
    piece in its document. Null and empty texts have no tokens and no piece;
    a repeated row is packed as often as it occurs. Each task packs what it
    reads, in groups, so no text is shuffled. ``vocabulary`` is a rank file
    that every executor can open, by default byte_bpe_50k.tiktoken in the
    folder that TOKENIZER_DIR names there.

    ``order`` numbers the documents in the order of training. A group then
    holds only documents with successive numbers, and its rows have the first
    of them as ``first_number``: sorted by it, the groups follow that order.
    """

    ordered = order is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        held, total, first, last = [], 0, None, None

        def packed() -> pa.RecordBatch:
            rows = _packed(held, row_tokens, pad)
            return with_columns(rows, first_number=pa.array([first] * rows.num_rows, pa.int64())) if ordered else rows

        for batch, _, _ in slices(batches):
            numbers = batch.column("number").to_pylist() if ordered else [None] * batch.num_rows
            for doc, text, number in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), numbers):
                if held and ordered and number != last + 1:
                    yield packed()
                    held, total = [], 0
                first, last = first if held else number, number
                ids = np.array(encoder.encode_ordinary(text or ""), dtype=np.int32)
                for part, at in enumerate(range(0, len(ids), row_tokens)):
                    held.append((doc, part, ids[at : at + row_tokens]))
                total += len(ids)
                if total >= GROUP_TOKENS:
                    yield packed()
                    held, total = [], 0
        if held:
            yield packed()

    if not ordered:
        return docs.select("doc_id", "text").mapInArrow(run, PACKED)
    return docs.select("doc_id", "text", order.alias("number")).mapInArrow(run, f"{PACKED}, first_number bigint")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus as rows of 2,048 token ids with segment ends and positions."""
    return pack(documents(spark, data_dir, "doc_id", "text"))
