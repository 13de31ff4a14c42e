"""Whole-table jobs against plain-Python versions of the same rules."""

import ast
import math
import os
import re
from collections import Counter

import pandas as pd

from sentiflow.functions.tuples import TUPLE_LINE
from sentiflow.plans import corpus, feed, lexicon
from sentiflow.sources import labeled

ENDINGS = ["'s", "s", "es", "ing", "ed", "d"]
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip_non_alpha(s):
    idx = [i for i, c in enumerate(s) if c.isalpha()]
    return s[idx[0]: idx[-1] + 1] if idx else ""


def py_clean(value):
    """(label, sentence) of a raw feed line, or None when it is rejected."""
    first = value.split(",")[0]
    if len(first) < 2 or first[1] not in "0123456789":
        return None
    label = int(first[1]) // 4
    if label not in (0, 1):
        return None
    parts = value.split(",")
    text = " ".join(parts[5:]) if len(parts) >= 6 else ""
    tokens = []
    for t in text.lower().split():
        t = t.strip()
        t = "" if ("http" in t or "@" in t) else t
        t = strip_non_alpha(t)
        if t:
            tokens.append(t)
    return label, " ".join(tokens)


def test_clean_corpus_matches_python_cleaner(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(data_dir, "raw_posts.parquet"))
    expected = Counter()
    for f, n, v in zip(raw["file_name"], raw["line_no"], raw["value"]):
        out = py_clean(v)
        if out is not None:
            expected[(f, int(n), *out)] += 1
    got = Counter(tuple(r) for r in feed.clean_corpus(spark, data_dir).collect())
    assert got == expected


def py_decode(value):
    """(label, sentence) of a tuple-text line, via the shape check and literal_eval."""
    line = value.rstrip(PY_WHITESPACE)
    if not re.fullmatch(TUPLE_LINE, line):
        return None
    try:
        pair = ast.literal_eval(line)
    except (ValueError, SyntaxError):
        return None
    if not (isinstance(pair, tuple) and len(pair) == 2 and pair[0] in (0, 1) and isinstance(pair[1], str)):
        return None
    return pair[0], pair[1]


def test_decoder_matches_literal_eval_on_stored_lines(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    for table in ("train_lines", "test_lines"):
        lines = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
        expected = Counter()
        for f, n, v in zip(lines["file_name"], lines["line_no"], lines["value"]):
            out = py_decode(v)
            if out is not None:
                expected[(f, int(n), *out)] += 1
        got = Counter(tuple(r) for r in labeled.labeled_lines(spark, data_dir, table).collect())
        assert got == expected


def test_feature_width_matches_counting_words_in_file_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    train = sorted(
        (r.file_name, r.line_no, r.sentence) for r in labeled.labeled_lines(spark, data_dir, "train_lines").collect()
    )
    settings = pd.read_parquet(os.path.join(data_dir, "run_settings.parquet"))
    got = {r.run_id: (r.vocabulary, r.width) for r in corpus.feature_width(spark, data_dir).collect()}
    for _, s in settings.iterrows():
        rows = train if s.train_rows <= 0 else train[: int(s.train_rows)]
        vocab = len({w for _, _, sentence in rows for w in sentence.split(" ")})
        override = s.max_num_features
        if s.classifier not in ("SVM", "FMC", "NB", "MLP"):
            want = (None, None)
        elif override is not None and override != "":
            t = override.strip(" ")
            v = int(t) if t.isascii() and t.isdigit() and int(t) > 0 else None
            want = (v, None if v is None else (int(v * 1.1) if s.classifier != "MLP" else v))
        else:
            want = (vocab, int(vocab * 1.1) if s.classifier != "MLP" else vocab)
        assert got[int(s.run_id)] == want, int(s.run_id)


def _norm(s):
    return strip_non_alpha(s.lower().strip())


def test_lexicon_hits_match_brute_force(spark, sf0001):
    entries = pd.read_parquet(os.path.join(sf0001, "word_list.parquet")).sort_values("pos")
    normed = [(_norm(e), e.strip(PY_WHITESPACE)) for e in entries["entry"]]

    def match(word):
        w = _norm(word)
        for ne, trimmed in normed:
            if w == ne or any(w == ne + x for x in ENDINGS) or any(ne == w + x for x in ENDINGS):
                return trimmed
        return None

    expected = Counter()
    cache = {}
    for r in labeled.labeled_lines(spark, sf0001, "train_lines").collect():
        for word in r.sentence.split(" "):
            if word == "":
                continue
            if word not in cache:
                cache[word] = match(word)
            if cache[word] is not None:
                expected[(cache[word], r.label)] += 1
    got = {(r.entry, r.label): r.hits for r in lexicon.lexicon_hits_by_label(spark, sf0001).collect()}
    assert got == dict(expected)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit of ``data``, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed & mask
    n = len(data)
    for i in range(n // 4):
        h ^= mix(int.from_bytes(data[4 * i: 4 * i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def py_words(sentence):
    """Lowercase and split at each [ \\t\\n\\x0b\\f\\r]; trailing empty strings dropped.

    As with Java's split, an empty sentence is the one word ''.
    """
    if sentence == "":
        return [""]
    words = re.split(r"[ \t\n\x0b\f\r]", sentence.lower())
    while words and words[-1] == "":
        words.pop()
    return words


def py_bucket(word, width):
    return murmur3_32(word.encode("utf-8")) % width


def test_hashed_counts_and_idf_match_python_hashing(spark, data_root):
    assert sorted(py_bucket(w, 463857) for w in py_words("i love the rain")) == [10264, 77471, 109727, 161108]
    assert sorted(py_bucket(w, 463857) for w in py_words("good morning")) == [2033, 15870]

    data_dir = os.path.join(data_root, "odd")
    train = [(r.file_name, r.line_no, r.sentence) for r in labeled.labeled_lines(spark, data_dir, "train_lines").collect()]
    width = 463857
    expected = Counter()
    for f, n, sentence in train:
        for w in py_words(sentence):
            expected[(f, n, py_bucket(w, width))] += 1
    got = {(r.file_name, r.line_no, r.idx): r.tf for r in corpus.hashing_tf(spark, data_dir, width).collect()}
    assert got == {k: float(v) for k, v in expected.items()}

    small = 4096
    df = Counter()
    for _, _, sentence in train:
        for b in {py_bucket(w, small) for w in py_words(sentence)}:
            df[b] += 1
    m = len(train)
    idf = {r.idx: (r.df, r.idf) for r in corpus.idf_weights(spark, data_dir, small).collect()}
    assert len(idf) == small
    for b in range(small):
        assert idf[b][0] == df.get(b, 0)
        assert abs(idf[b][1] - math.log((m + 1) / (df.get(b, 0) + 1))) < 1e-12


def test_hash_bucket_collisions_match_python_hashing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    sentences = [r.sentence for r in labeled.labeled_lines(spark, data_dir, "train_lines").collect()]
    vocabulary = len({w for s in sentences for w in s.split(" ")})
    width = int(vocabulary * 1.1)
    occurrences = Counter(w for s in sentences for w in py_words(s))
    per_bucket = {}
    for word, n in occurrences.items():
        words, total = per_bucket.get(py_bucket(word, width), (0, 0))
        per_bucket[py_bucket(word, width)] = (words + 1, total + n)
    expected = {b: v for b, v in per_bucket.items() if v[0] >= 2}
    got = {r.idx: (r.words, r.occurrences) for r in corpus.hash_bucket_collisions(spark, data_dir).collect()}
    assert got == expected and len(got) > 0


def test_tfidf_uses_training_idf_for_both_sides(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    width = 4096
    sides = {
        split: [(r.file_name, r.line_no, r.sentence) for r in labeled.labeled_lines(spark, data_dir, f"{split}_lines").collect()]
        for split in ("train", "test")
    }
    df = Counter()
    for _, _, sentence in sides["train"]:
        for b in {py_bucket(w, width) for w in py_words(sentence)}:
            df[b] += 1
    m = len(sides["train"])
    expected = {}
    for split, rows in sides.items():
        for f, n, sentence in rows:
            tf = Counter(py_bucket(w, width) for w in py_words(sentence))
            for b, count in tf.items():
                key = (split, f, n, b)
                expected[key] = expected.get(key, 0.0) + count * math.log((m + 1) / (df.get(b, 0) + 1))
    got = {(r.split, r.file_name, r.line_no, r.idx): r.value for r in corpus.tfidf_features(spark, data_dir, width).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) < 1e-9 for k, v in expected.items())


def test_words_counts_and_vocabulary_match_python_split(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    train = [(r.file_name, r.line_no, r.sentence) for r in labeled.labeled_lines(spark, data_dir, "train_lines").collect()]
    exploded = Counter((f, n, i, w) for f, n, s in train for i, w in enumerate(s.split(" ")))
    got = Counter(tuple(r) for r in corpus.explode_words(spark, data_dir).collect())
    assert got == exploded
    counts = Counter(w for f, n, s in train for w in s.split(" "))
    assert {r.word: r["count"] for r in corpus.word_frequency(spark, data_dir).collect()} == dict(counts)
    assert corpus.vocabulary_size(spark, data_dir).first()[0] == len(counts)
