"""Runs of words against a plain search of every period, on small made-up texts."""

import random

import numpy as np

from sentiflow.llm import periodic_runs


def plain_search(codes):
    runs = {}
    for period in range(1, len(codes) // 4 + 1):
        start = 0
        while start < len(codes) - period:
            end = start
            while end < len(codes) - period and codes[end] == codes[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                runs.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return [(*where, period) for where, period in runs.items()]


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            n, kinds = rng.randrange(0, 90), rng.choice([1, 2, 2, 3, 5])
            text = [rng.randrange(1, kinds + 1) for _ in range(n)]
            if n > 4 and rng.random() < 0.7:
                a = rng.randrange(n)
                p = 1 + (n - a) // rng.randrange(3, 11)
                text = [text[i] if i < a else text[a + (i - a) % p] for i in range(n)]
            texts.append(text)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(int)
        want = [(int(b) + s, length, q) for b, t in zip(bounds, texts) for s, length, q in plain_search(t)]
        assert sorted(periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), bounds)) == sorted(want)


def test_long_periods_and_long_texts():
    codes = np.arange(60_000) % 14_000 + 1
    assert periodic_runs.find_runs(codes, np.array([0, 60_000])) == [(0, 60_000, 14_000)]
    assert periodic_runs.find_runs(np.ones(60_000, dtype=np.int64), np.array([0, 60_000])) == [(0, 60_000, 1)]


def test_transform_and_back():
    x = np.random.default_rng(1).integers(0, int(periodic_runs.PRIME), (16, 3)).astype(np.uint64)
    y = x.copy()
    periodic_runs.transform(y)
    periodic_runs.transform_back(y)
    assert (y == x * np.uint64(16) % periodic_runs.PRIME).all()


def test_rows_keep_their_columns(spark):
    rows = [(1, "so it is " * 5 + "said", 7), (1, "so it is " * 5 + "said", 7), (None, None, None), (2, "", 1), (3, " \t\n", 1), (4, "one two three", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.collapse_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in got) == [
        (0, "", []), (1, "so it is said", [(0, 15, 3)]), (1, "so it is said", [(0, 15, 3)]), (2, "", []), (3, "", []), (4, "one two three", []),
    ]
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
