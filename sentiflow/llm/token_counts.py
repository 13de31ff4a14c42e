"""Exact token counts of whole texts, with huge texts encoded piece by piece.

The tokenizers this serves split text at white space before anything else and
give it no tokens. So a text's count is the sum over its words, and a word met
again need not be encoded again. A huge text is encoded in overlapping chunks
instead, so that memory does not grow with it: two neighbouring chunks are
spliced at a word that starts at the same place in both encodings. The
tokenizers find words from left to right and encode each by itself, so from
there on neither depends on what the other one saw. Where their overlap holds no
such word, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.store import documents, with_fields
from sentiflow.llm.textbytes import Hasher, slices, with_columns, words

CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 256
# Words whose counts a task remembers before it starts afresh.
MEMO_WORDS = 1_000_000
_SPACE = frozenset(" \t\n\v\f\r")


def tokenizer(path: str):
    """The tokenizer of a JSON file, without truncation or padding, in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def token_starts(encoder, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each token and each word of the tokenizer starts in the text."""
    encoded = encoder.encode(text, add_special_tokens=False)
    starts = np.array([a for a, _ in encoded.offsets], dtype=np.int64)
    words = np.array([-1 if w is None else w for w in encoded.word_ids], dtype=np.int64)
    return starts, starts[np.diff(words, prepend=-2) != 0]


def chunked_count(encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text of any length, from encodings of about ``chunk`` characters each.

    Only a word longer than that is encoded in one piece; chunks double in
    size until it ends.
    """
    # A special token cut by the edge of a chunk looks like words, so none that near to an edge may serve.
    edge = max((len(t.content) for t in encoder.get_added_tokens_decoder().values()), default=0)
    total, counted = 0, 0  # tokens before the place up to which the text is counted
    end, size = min(chunk, len(text)), chunk
    tokens, words = token_starts(encoder, text[:end])
    while end < len(text):
        wide = overlap
        next_end = min(len(text), end + size)
        while True:
            next_start = max(counted, end - wide)
            following, next_words = token_starts(encoder, text[next_start:next_end])
            following, next_words = following + next_start, next_words + next_start
            # The left chunk's end may cut its last word, so a common start must lie before that.
            common = np.intersect1d(words[:-1], next_words)
            common = common[(common > next_start + edge) & (common <= end - edge)]
            if len(common) or next_start == counted:
                break
            wide *= 16
        # Without a stable boundary in the whole uncounted part, it is encoded together with the next chunk.
        splice = int(common[-1]) if len(common) else counted
        size = chunk if len(common) else 2 * size
        total += int(np.sum((tokens >= counted) & (tokens < splice)))
        counted, end, tokens, words = splice, next_end, following, next_words
    return total + int(np.sum(tokens >= counted))


class WordCounts:
    """Token counts of words by their hash."""

    def __init__(self, encoder) -> None:
        self.encoder = encoder
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text, from its words."""
        starts, ends, text = words(data, bounds)
        if not len(starts):
            return np.zeros(len(bounds) - 1, dtype=np.int64)
        hashes, first, place = np.unique(Hasher(data).spans(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MEMO_WORDS:
            self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        counts = np.zeros(len(hashes), dtype=np.int64)
        counts[known] = self.counts[at[known]]
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        fresh = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        for k in range(0, len(fresh), 4096):
            counts[new[k : k + 4096]] = [len(e) for e in self.encoder.encode_batch_fast(fresh[k : k + 4096], add_special_tokens=False)]
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.counts = np.insert(self.counts, at[new], counts[new])
        return np.bincount(text, weights=counts[place], minlength=len(bounds) - 1).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens to every row of ``docs``; null text counts as empty.

    All columns are kept; one named n_bytes or n_tokens is replaced.
    ``vocabulary`` is a tokenizer file that every executor can open, by
    default word_bpe_49k.json in the folder that TOKENIZER_DIR names there. It
    must give no tokens to white space. Special tokens inside a text are
    treated as the library does by default; none are added around it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        counts = WordCounts(encoder)
        for batch, data, bounds in slices(batches, text):
            sizes = np.diff(bounds)
            huge = np.flatnonzero(sizes > CHUNK_CHARS)
            if len(huge):
                keep = np.ones(len(data), dtype=bool)
                for k in huge:
                    keep[bounds[k] : bounds[k + 1]] = False
                short = sizes.copy()
                short[huge] = 0
                found = counts.of(data[keep], np.concatenate(([0], np.cumsum(short))))
                for k in huge:
                    found[k] = chunked_count(encoder, data[bounds[k] : bounds[k + 1]].tobytes().decode("utf-8", "replace"))
            else:
                found = counts.of(data, bounds)
            yield with_columns(batch, n_bytes=pa.array(sizes), n_tokens=pa.array(found))

    return docs.mapInArrow(run, with_fields(docs, n_bytes="long", n_tokens="long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those over 2,048."""
    return count_tokens(documents(spark, data_dir, "doc_id", "text")).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
