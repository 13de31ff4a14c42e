"""Inflection lookup: the published cases and a brute-force comparison."""

from sentiflow.operators import inflection

ENDINGS = ["'s", "s", "es", "ing", "ed", "d"]


def norm(s):
    s = s.lower().strip()
    idx = [i for i, c in enumerate(s) if c.isalpha()]
    return s[idx[0]: idx[-1] + 1] if idx else ""


def is_infl(a, b):
    a, b = norm(a), norm(b)
    return a == b or any(a == b + e for e in ENDINGS)


def brute(word, entries):
    if word is None:
        return None
    for e in entries:
        if is_infl(word, e) or is_infl(e, word):
            return e.strip()
    return None


def run_lookup(spark, words, entries):
    w = spark.createDataFrame(list(enumerate(words)), "id bigint, a string")
    l = spark.createDataFrame(list(enumerate(entries)), "pos bigint, entry string")
    return {r.id: r.match for r in inflection.lookup(w, l, "id", "a").collect()}


def test_published_cases(spark):
    entries = ["friend", "read", "liked", "  "]
    cases = [("friends", "friend"), ("+reading^+", "read"), ("like25", "liked"), ("%&hello", None),
             ("  ", ""), ("45ed", ""), ("night^", None)]
    got = run_lookup(spark, [w for w, _ in cases], entries)
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]


def test_matches_brute_force_on_tables(spark, sf001):
    import pandas as pd

    pairs = pd.read_parquet(f"{sf001}/word_pairs.parquet")
    wl = pd.read_parquet(f"{sf001}/word_list.parquet").sort_values("pos")
    entries = list(wl["entry"])
    words = [None if pd.isna(a) else a for a in pairs["a"]]
    got = run_lookup(spark, words, entries)
    for i, w in enumerate(words):
        assert got[i] == brute(w, entries), (w, got[i], brute(w, entries))


def test_lookup_plans_have_no_nested_loop_or_cartesian_join(spark, sf001):
    from sentiflow.plans import lexicon

    for job in (lexicon.inflection_lookup, lexicon.lexicon_hits_by_label):
        physical = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in physical
        assert "CartesianProduct" not in physical
