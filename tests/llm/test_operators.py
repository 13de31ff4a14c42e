"""Each corpus operator against a brute-force version, a round trip or held-out texts, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sentiflow.llm import (
    decontamination,
    fingerprints,
    language_id,
    mixing,
    ngram_join,
    packing,
    token_counts,
    toxicity,
    url_filter,
)
from sentiflow.llm.store import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, words=tuple("stone river cloud lamp paper green walk seven tower quiet north glass".split())):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, and empty, blank, null and very long ones."""
    rng = random.Random(4)
    rows = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    rows += rows[:5] + [rows[5] + " more", rows[6].replace(" ", "  ", 1)]
    shared = sentence(rng, 60)
    rows += [sentence(rng, 9) + " " + shared + " " + sentence(rng, k) for k in range(6)]
    long = sentence(rng, 150).split()
    rows += [" ".join(long[:k] + ["edited"] + long[k + 1 :]) for k in range(0, 150, 15)]
    rows += ["", " \t\n", None, "x", "É ñ 漢字 😀", sentence(rng, 12_000), "a" * 5000, "the same " * 400]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents_equals_all_pairs(docs, texts, width, percent):
    sets = {}
    for i, t in enumerate(texts):
        w = words(t)
        sets[i * 3] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, width, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_tiles_split_in_blocks_find_the_same_groups(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 3)
    monkeypatch.setattr(ngram_join, "CLUSTER_ROWS", 2)
    assert {tuple(r) for r in ngram_join.similar_documents(docs).collect()} == whole


def test_rows_moved_for_a_large_group_grow_with_it(spark, monkeypatch):
    rng, moved, links = random.Random(9), [], ngram_join._tile_links
    base = sentence(rng, 100).split()

    def counted(tiles, percent, exact):
        moved[-1] += tiles.count()
        return links(tiles, percent, exact)

    monkeypatch.setattr(ngram_join, "_tile_links", counted)
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 50)
    monkeypatch.setattr(ngram_join, "CLUSTER_ROWS", 10)
    monkeypatch.setattr(ngram_join, "ENVOYS", 2)
    for n in (300, 1200):
        rows = []
        for i in range(n):
            at = rng.randrange(100)
            rows.append((i, " ".join(base[:at] + [f"edit{i}"] + base[at + 1 :])))
        moved.append(0)
        groups = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.component_id for r in groups.collect()} == {0}
    assert moved[1] < 5 * moved[0]


def test_rows_moved_for_documents_that_only_share_passages_grow_with_them(spark, monkeypatch):
    rng, moved, links = random.Random(4), [], ngram_join._tile_links

    def counted(tiles, percent, exact):
        moved[-1] += tiles.count()
        return links(tiles, percent, exact)

    monkeypatch.setattr(ngram_join, "_tile_links", counted)
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 50)
    for n in (300, 1200):
        # Each document has half of its words in common with the next one.
        passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(n + 1)]
        rows = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(n)] + [(n, f"{passages[0]} {passages[1]} end")]
        moved.append(0)
        groups = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i % n for i in range(n + 1)}
    assert moved[1] < 6 * moved[0], moved


def test_packing_is_lossless(docs, texts):
    encoder = packing.byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = {}
    for row in packing.pack(docs, row_tokens=100).collect():
        assert len(row.tokens) == len(row.positions) == 100
        start = 0
        for end, doc, part in zip(row.segment_ends, row.doc_ids, row.parts):
            assert row.positions[start:end] == list(range(end - start))
            pieces[doc, part] = row.tokens[start:end]
            start = end
    for i, text in enumerate(texts):
        ids = sum((pieces[k] for k in sorted(pieces) if k[0] == i * 3), [])
        assert encoder.decode(ids) == (text or "")


def test_packed_groups_follow_the_curriculum(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, sentence(rng, rng.randrange(1, 60)), f"s{i % 3}") for i in range(600)], "doc_id long, text string, source string")
    want = [r.doc_id for r in mixing.in_training_order(docs, mixing.curriculum(docs)).collect()]
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = written(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for row in corpus_pipeline.pack_tokens(spark, mixed, "").collect():
        groups.setdefault(row.first_number, []).extend(d for d, part in zip(row.doc_ids, row.parts) if part == 0)
    assert len(groups) > 8
    for _, held in sorted(groups.items()):
        assert sorted(held) == sorted(want[: len(held)])
        want = want[len(held) :]
    assert not want


def test_best_fit_takes_the_tightest_row():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit(np.array([], dtype=int), 10) == []


def test_token_counts_equal_the_library(docs, texts, monkeypatch):
    encoder = token_counts.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i * 3: len(encoder.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()} == want
    for text in filter(None, texts):
        assert token_counts.chunked_count(encoder, text, 300, 3) == len(encoder.encode(text, add_special_tokens=False))


class CountingEncoder:
    """A tokenizer that notes how many characters it was given."""

    def __init__(self, encoder):
        self.encoder, self.seen = encoder, 0

    def encode(self, text, **options):
        self.seen += len(text)
        return self.encoder.encode(text, **options)

    def get_added_tokens_decoder(self):
        return self.encoder.get_added_tokens_decoder()


@pytest.mark.parametrize("signs", ["、。", "", " "])
def test_huge_texts_are_counted_in_steps_that_grow_with_them(signs):
    rng = random.Random(5)
    encoder = token_counts.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "".join(rng.choice("日本語文字列街道川山空海" + signs) for _ in range(40_000))
    text += "<|endoftext|>".join("it's 12 o'clock" for _ in range(300))
    for length in (20_000, len(text)):
        counting = CountingEncoder(encoder)
        assert token_counts.chunked_count(counting, text[:length], 1000, 40) == len(encoder.encode(text[:length], add_special_tokens=False))
        assert counting.seen < 12 * length


def test_similarity_counts_repeated_shingles_of_long_items(spark):
    rng = random.Random(8)
    phrase = sentence(rng, 12)
    item = " ".join([sentence(rng, 2000), *[phrase] * 30, sentence(rng, 2000)])
    text = item.replace(phrase, "", 3)
    sets = [Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (item.split(), text.split())]
    docs, bench = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    (found,) = decontamination.find_items(docs, bench).collect()
    assert found.similarity == pytest.approx((sets[0] & sets[1]).total() / (sets[0] | sets[1]).total())


def test_leaks_are_found_and_clean_documents_left(spark):
    rng = random.Random(1)
    items = [sentence(rng, n) for n in (8, 20, 21, 40, 40)] + ["too short", None]
    near = items[3].split()
    near[-1] = "changed"
    rows = [(1, "before " + items[0] + " after"), (2, sentence(rng, 80)), (3, " ".join(near) + " x"), (4, None), (5, items[1] + " " + items[2]), (6, items[4][: len(items[4]) // 2]), (None, items[1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, similarity int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(docs, bench).collect()}
    assert set(found) == {(1, 0), (3, 3), (5, 1), (5, 2)} and found[1, 0] == 1 and 0.8 <= found[3, 3] < 1
    kept = decontamination.without_items(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4, 6, None}


def test_leaks_cut_at_the_edges_of_a_document_are_found(spark):
    rng = random.Random(6)
    item = sentence(rng, 60)
    cut, more = item.split(), sentence(rng, 50)
    rows = [(1, " ".join(cut[2:]) + " " + more), (2, more + " " + " ".join(cut[:-2])), (3, " ".join(cut[3:-3])), (4, " ".join(cut[:30])), (5, " ".join(cut[30:]) + " " + more), (1, more)]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: (r.position, round(r.similarity, 6)) for r in decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert found == {1: (0, round(54 / 58, 6)), 2: (48, round(54 / 58, 6)), 3: (0, round(50 / 56, 6))}


def test_mix_meets_targets_and_orders_by_position(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randrange(0, 30)), None if s == 3 else f"s{s}") for i, s in ((i, min(3, i % 7)) for i in range(2000))]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, position double")
    plan = mixing.curriculum(docs).toPandas()
    sizes = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    assert sizes.target.sum() == pytest.approx(1.5 * sizes["size"].sum())
    weights, left, open_ = dict(zip(["s0", "s1", "s2", None], (3, 1, 2, 3))), 1.5 * sizes["size"].sum(), {}
    caps = {None if k != k else k: 2 * v for k, v in sizes["size"].items()}
    full = set()
    while True:
        open_ = {k: left * weights[k] / sum(weights[j] for j in caps if j not in full) for k in caps if k not in full}
        over = {k for k, v in open_.items() if v > caps[k]}
        if not over:
            break
        full |= over
        left -= sum(caps[k] for k in over)
    for k, v in sizes.target.items():
        k = None if k != k else k
        assert v == pytest.approx(open_.get(k, caps[k]))
    taken = (plan["size"] * plan.copies).groupby(plan.source.fillna("-")).sum()
    assert np.allclose(taken, sizes.target.groupby(sizes.index.fillna("-")).sum()[taken.index], atol=40)
    ordered = mixing.in_training_order(docs, mixing.curriculum(docs))
    got = [r.position for r in ordered.collect()]
    assert got == sorted(got) and len(got) == plan.copies.sum() and 0 <= got[0] and got[-1] <= 1


def test_fingerprints_follow_the_next_document(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        after, k = texts[i - 1] or "", len(text) // 3
        edited = text[: len(text) - k] + after[:k]
        assert got[i * 3].n_chars == len(text) and got[i * 3].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[180].fingerprint and got[0].fingerprint != got[3].fingerprint
    assert np.mean([r.near_edited for r in got.values()]) > np.mean([r.near_next for r in got.values()]) + 0.1


def plain_fingerprints(texts):
    """Level and hashes of each text, computed word by word."""

    def hashed(values, seed=42):
        for v in values:
            seed = xxhash.xxh64_intdigest(v, seed)
        return seed

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    own = [{signed(hashed([w.encode()])) for w in re.findall(r"[^\W_]+", (t or "").lower())} for t in texts]
    counts = Counter(term for terms in own for term in terms)
    prints = []
    for terms in own:
        kept = sorted(t for t in terms if 2 <= counts[t] <= 0.2 * len(texts)) or sorted(terms)
        level = (len(kept) // 32).bit_length()
        lexicons = [[t for t in kept if t % 2**n == 0 and (t >> 32) % 32 == k] for n in (level, level + 1) for k in range(32)]
        prints.append((level, [signed(hashed(t.to_bytes(8, "little", signed=True) for t in some)) % 0xFFFF + 1 if some else 0 for some in lexicons]))
    return prints


def test_fingerprints_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [" ".join(f"word{int(rng.paretovariate(0.4)) % 5000}" for _ in range(rng.choice([3, 60, 900]))) for _ in range(120)] + ["", None, "?!", "only here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", fingerprints.fingerprint(F.col("text"), fingerprints.Band(docs)).alias("print")).orderBy("doc_id").collect()
    assert [(r.print.level, r.print.hashes) for r in got] == plain_fingerprints(texts)
    assert len({r.print.level for r in got}) > 2


def test_one_far_id_does_not_fill_one_run(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN", 100)
    ids = [*range(1999), 1 << 60, None]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    assert max(r["count"] for r in docs.groupBy(fingerprints._run(docs)).count().collect()) < 200
    after = {r.doc_id: r.next.text for r in fingerprints.with_next(docs, lambda df: df).collect()}
    assert after == {a: f"text {b}" for a, b in zip([1 << 60, *range(1998, -1, -1), None], [*range(1998, -1, -1), None, 1 << 60])}


def test_language_is_learned_and_calibrated(spark):
    rng = random.Random(3)
    kinds = {"aa": tuple("bado kuru mina sopa".split()), "bb": tuple("strix gleft wrond thump".split())}
    rows = [(i, sentence(rng, 12, kinds[k]), k) for i in range(300) for k in [("aa", "bb")[i % 2]]]
    model = language_id.fit(spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, t, "keep") for i, t, _ in rows[200:]] + [(-1, None, ""), (-2, "123 !", ""), (-3, "", "")], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(asked, model).collect()}
    assert all(got[i][0] == k for i, _, k in rows[200:]) and all(got[i] == ("und", 0.0) for i in (-1, -2, -3))


def test_toxic_texts_are_told_apart(spark):
    # Made-up texts and a made-up insult; the model must find the word by itself.
    rng = random.Random(5)
    rows = [(i, sentence(rng, 40) + (" you grumblefoot " if i % 4 == 0 else " ") + sentence(rng, 20), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t, _ in rows] + [(None, None, None, None), (601, "", "en", 1)], "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(1, 7), (2, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == 602
    wrong = sum((r.score >= 0.5) != (r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600)
    assert wrong <= 4
    blank = toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).agg(F.max("score")).first()[0]
    assert blank < 0.01


def test_urls_rules_and_links(spark):
    rows = [
        (1, "https://A.Example.NET/en/x?q", ""), (2, "http://b.net/de", ""), (3, "http://planet/x", None), (4, None, ""), (5, "no scheme/net/", ""),
        (6, "http://bad.net/a", ""), (7, "http://friend.test/a", '<a href="http://bad.net/z">'), (8, "http://calm.test", '<a href="/own">'), (9, "x://example.com/de/1#f", ""), (10, "http://net", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "/de", "net/", "block"), 3: ("planet", "/x", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bad.net", "/a", "net/", "block"), 7: ("friend.test", "/a", None, "block"), 8: ("calm.test", "", None, "allow"), 9: ("example.com", "/de/1", "example.com/de/", "block"), 10: ("net", "", None, "block"),
    }


def test_trust_settles_far_from_the_seeds(spark):
    # A chain of made-up hosts, each linking to the next; the last one is blocked.
    hosts = [f"h{i}x" for i in range(13)] + ["bad.net"]
    rows = [(i, f"http://{h}/", f'<a href="http://{after}/">') for i, (h, after) in enumerate(zip(hosts, hosts[1:] + ["h0x"]))]
    pages = spark.createDataFrame([(*r, "kept") for r in rows[:-1]] + [(13, "http://bad.net/", "", "kept")], "page_id long, url string, html string, own_rule string")
    got = {r.host: r for r in url_filter.judge(pages).collect()}
    assert all(got[h].distrust > 0 and got[h].verdict == "block" and got[h].own_rule == "kept" for h in hosts)

    links = np.zeros((14, 14))
    links[np.arange(1, 14), np.arange(13)] = 1  # distrust runs from each host to the one that links to it
    start = np.eye(14)[13] * 0.15
    want = np.linalg.solve(np.eye(14) - 0.85 * links.T, start)
    assert np.allclose([got[h].distrust for h in hosts], want, atol=1e-3)


def test_a_language_with_long_texts_only_is_learned(spark):
    rng = random.Random(3)
    kinds = {"aa": tuple("bado kuru mina sopa".split()), "bb": tuple("strix gleft wrond thump".split())}
    rows = [(i, sentence(rng, 12 if i % 2 else 4000, kinds[k]), k) for i in range(80) for k in [("aa", "bb")[i % 2]]]
    model = language_id.fit(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows[60:]], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(asked, model).collect()} == {i: k for i, _, k in rows[60:]}


def test_whole_pipeline_keeps_the_callers_columns(spark, tmp_path, monkeypatch):
    # Made-up texts with a made-up insult, copies and benchmark passages.
    rng = random.Random(11)
    rows = [(i, sentence(rng, 60) + (" you grumblefoot" if i % 5 == 0 else ""), "en", f"s{i % 3}") for i in range(300)]
    rows += [(300 + i, rows[i + 1][1], "en", "s1") for i in range(3)]
    item = sentence(rng, 40)
    rows += [(400, f"{sentence(rng, 20)} {item} {sentence(rng, 5)}", "en", "s2"), (401, None, None, None), (402, "", "en", "s0")]
    added = ("score", "rejected", "position", "positions", "entry", "entry_of", "own_rule")
    spark.createDataFrame([(*r, *(f"{n}{r[0]}" for n in added)) for r in rows], "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in added)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, stages = {}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        def watched(session, docs, data_dir, name=name, stage=stage):
            out = stage(session, docs, data_dir)
            assert out.columns == docs.columns
            kept[name] = out.select("doc_id", *added).collect()
            assert all(r[n] == f"{n}{r.doc_id}" for r in kept[name] for n in added)
            return out
        stages.append((name, watched))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages + corpus_pipeline.STAGES[-1:])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert len({i for i in range(0, 300, 5)} & ids["toxicity"]) <= 3 and {401, 402} <= ids["toxicity"]
    assert not {300, 301, 302} & ids["near_duplicates"] and 400 in ids["near_duplicates"] and 400 not in ids["decontamination"]
    assert {d for r in packed for d in r.doc_ids} == ids["mixing"] < ids["decontamination"] - {401}
    assert len(ids["mixing"]) > len(ids["decontamination"]) / 2
