"""Token ids of many texts, encoding every distinct word once.

For tokenizers that split text at white space before anything else and give it
no tokens: a text's ids are then those of its words, one after another. Where
the tokenizer also parts letters from the punctuation around them, so does this,
because there are far fewer distinct words without their commas.
"""

from __future__ import annotations

import numpy as np

from sentiflow.llm.textbytes import WORD, Hasher
from sentiflow.llm.token_counts import tokenizer

# Distinct words whose ids a task remembers before it starts afresh.
MEMO_WORDS = 1_000_000

LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
# ASCII signs that may part from a letter next to them; apostrophes and the brackets of special tokens never do.
SIGN = np.zeros(256, dtype=bool)
SIGN[33:127] = True
SIGN[LETTER] = False
SIGN[[ord(c) for c in "'<|>"]] = False

_PROBE = ["Stone", ",(", "river", ").", "A", "12-", "x", "=\"", "Quiet", "!"]


class WordIds:
    """Ids from the tokenizer file at ``path``, without special tokens around a text."""

    def __init__(self, path: str) -> None:
        self.encoder = tokenizer(path)
        self.model = self.encoder.model
        whole = self._encode("".join(_PROBE))
        self.parts = whole == [i for part in _PROBE for i in self._encode(part)]
        # A word of ASCII letters can go to the merges at once if all that comes before them is lower case.
        self.direct = all(self._encode(w) == self._merge(w) for w in ("Stone", "RIVER", "quiet", "x", "unlikelihood"))
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.encoder.encode(text, add_special_tokens=False).ids

    def _merge(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word.lower())]

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found: list[list[int]] = [[]] * len(words)
        others = []
        for k, word in enumerate(words):
            if self.direct and word.isalpha():
                found[k] = self._merge(word.decode())
            else:
                others.append(k)
        for at in range(0, len(others), 4096):
            some = others[at : at + 4096]
            texts = [words[k].decode("utf-8", "replace") for k in some]
            for k, encoded in zip(some, self.encoder.encode_batch_fast(texts, add_special_tokens=False)):
                found[k] = encoded.ids
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(size.sum()))))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start, self.size = np.insert(self.start, at, start), np.insert(self.size, at, size)

    def of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie back to back, and the bounds between them."""
        starts, ends = self._words(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        hashes, first, place = np.unique(Hasher(data).spans(starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MEMO_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        raw = data.tobytes()
        self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at = np.searchsorted(self.hashes, hashes)[place]
        size = self.size[at]
        upto = np.cumsum(size)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.start[at] - upto + size, size)]
        return ids, np.concatenate(([0], upto))[np.searchsorted(starts, bounds)]

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, parted from signs where the tokenizer does so."""
        solid = WORD[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = ~(solid[1:] & solid[:-1])
        if self.parts:
            letter, sign = LETTER[data], SIGN[data]
            cut[1:-1] |= (letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])
        cut[bounds] = True
        return np.flatnonzero(cut[:-1] & solid), np.flatnonzero(cut[1:] & solid) + 1
