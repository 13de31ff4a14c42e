"""Packing plans over the whole corpus: lossless, within capacity and close to the least number of sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sentiflow.llm import grouped_packing
from sentiflow.llm.token_counts import tokenizer
from sentiflow.llm.word_ids import WordIds


@pytest.fixture(scope="module")
def encoder():
    return tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def sequences_of(counts):
    plan = grouped_packing.Plan(counts)
    lengths = np.repeat(plan.lengths, np.diff(plan.bounds))
    fill = np.bincount(plan.sequences(np.arange(len(lengths))), weights=lengths, minlength=plan.n_sequences)
    assert (fill > 0).all() and (fill <= plan.capacity).all()
    return plan.n_sequences


def test_plans_hold_every_piece_within_capacity():
    rng = np.random.default_rng(1)
    for _ in range(200):
        capacity = int(rng.integers(1, 60))
        counts = np.bincount(rng.integers(1, capacity + 1, rng.integers(0, 400)), minlength=capacity + 1)
        assert sequences_of(counts) >= -(-int(counts @ np.arange(capacity + 1)) // capacity)


def test_plans_are_close_to_the_bound():
    rng = np.random.default_rng(2)
    mixed = np.bincount(np.clip(rng.lognormal(6.5, 1, 100_000), 1, 4096).astype(int), minlength=4097)
    assert sequences_of(mixed) <= 1.003 * (mixed @ np.arange(4097)) / 4096
    # Four pieces fit in each sequence; best fit alone, longest first, needs over 5 % more.
    quarters = np.bincount(rng.integers(900, 1101, 40_000), minlength=4097)
    assert sequences_of(quarters) == 10_000


def test_configurations_meet_the_demand():
    sizes, demand = np.array([7, 5, 3]), np.array([10.0, 20.0, 31.0])
    chosen, times = grouped_packing.configurations(sizes, demand, 12)
    assert np.allclose(times @ chosen, demand) and (chosen @ sizes <= 12).all()
    assert times.sum() == pytest.approx(np.dot(sizes, demand) / 12, abs=1.5)


def test_word_ids_equal_the_library(encoder):
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [
        "", " \n", "Don't stop, it's (12-3) o'clock!", "<|endoftext|> a<|startoftext|>b .<|EndOfText|>", "É ñ, 漢字。 étude ≠ x y", "A,b.C;d" * 50,
        "''s 'll ''ve x'Re", "😀 ok", "a|b <c> d'", "IT'S \x00 \x1f.a", "the the The THE",
    ]
    raw = [t.encode() for t in texts]
    got, bounds = ids.of(np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw]))))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert got[a:b].tolist() == encoder.encode(text, add_special_tokens=False).ids


def test_packed_documents_are_whole(spark, encoder):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("stone river cloud Lamp, paper. green".split()) for _ in range(rng.randrange(0, 90))) for _ in range(300)]
    texts += [None, "", "x", "long " * 1000, "long " * 1000]
    rows = [(i if i != 7 else None, t, i, "kept") for i, t in enumerate(texts)] + [(3, texts[3], 3, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int, source string").repartition(4)
    packed = grouped_packing.pack_documents(docs, capacity=128)
    assert packed.columns == ["doc_id", "source", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _, _ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        want = [(k, a, len(ids[a : a + 128]), zlib.crc32(np.array(ids[a : a + 128], "<u4").tobytes())) for k, a in enumerate(range(0, len(ids), 128))]
        assert sorted(pieces[doc_id]) == (want if doc_id != 3 else sorted(want * 2))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 128
    assert grouped_packing.pack_documents(docs.where("false")).count() == 0
