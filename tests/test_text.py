"""Cleaning expressions against the cases the helper functions were written for."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.operators import cleaning


def one(spark, col, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


STRIP_CASES = [
    (',1what?!"', "what"),
    ("haven't  ", "haven't"),
    ('  ^(wo=rld"&', "wo=rld"),
    (",*&", ""),
    (" ", ""),
]


def test_strip_non_alpha(spark):
    got = one(spark, text.strip_non_alpha("s"), [c for c, _ in STRIP_CASES])
    assert got == [e for _, e in STRIP_CASES]


def test_strip_twice_is_strip_once(spark):
    vals = [',1what?!"', "x", "ÜBER!", "¿Qué?", "  a1b  ", "12", "é-mail."]
    once = one(spark, text.strip_non_alpha("s"), vals)
    twice = one(spark, text.strip_non_alpha(text.strip_non_alpha("s")), vals)
    assert once == twice


INFLECTION_CASES = [
    ("1FriEnds", "3^fRIend", True),
    ("reading", "read", True),
    ("ed", "&3^0", True),
    ("s", "  ", True),
    ("", "  ", True),
    (" ", "a", False),
    ("1FriEnds", "+$0", False),
    (None, "a", None),
]

SAME_CASES = [
    ("1FriEnds", "3^fRIend", True),
    ("3^fRIend", "1FriEnds", True),
    ("reading", "read", True),
    ("read", "reading", True),
    (" ", "   ", True),
    (" ", "a", False),
    ("reads", "reading", False),
    ("a", None, None),
]


def pairs(spark, cases, fn):
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string")
    return [r[0] for r in df.select(fn("a", "b")).collect()]


def test_is_inflection(spark):
    assert pairs(spark, INFLECTION_CASES, text.is_inflection) == [e for *_, e in INFLECTION_CASES]


def test_same_word(spark):
    assert pairs(spark, SAME_CASES, text.same_word) == [e for *_, e in SAME_CASES]


# Made-up feed lines for the cleaning rules (not real posts).
CLEAN_CASES = [
    ('"4","1","d","q","u","@Sam LOVED it,really!! HTTP://x.example/a #win"', 1, "loved it really win"),
    ('"0","2","d","q","u","can\'t sleep... 2day &amp; l8r :("', 0, "can't sleep day amp l8r"),
    ('"2","3","d","q","u","meh"', 0, "meh"),
    ('"4","4","d","q","u","@kim 123 :)"', 1, ""),
    ('"0","5","short"', 0, ""),
    ('"4","6","d","q","u","¿Qué? ÜBER e-mail me@x.example"', 1, "qué über e-mail"),
    ("4,7,d,q,u,unquoted", None, None),
    ("", None, None),
    ('"9","8","d","q","u","nine"', None, None),
]


def test_clean_posts_cases(spark):
    posts = spark.createDataFrame(
        [("f", i, v) for i, (v, _, _) in enumerate(CLEAN_CASES)], "file_name string, line_no bigint, value string"
    )
    kept = {r.line_no: (r.label, r.sentence) for r in cleaning.clean_posts(posts).collect()}
    rejected = {r.line_no: r.reason for r in cleaning.rejected_posts(posts).collect()}
    for i, (_, label, sentence) in enumerate(CLEAN_CASES):
        if label is None:
            assert i in rejected and i not in kept
        else:
            assert kept[i] == (label, sentence)
    assert rejected[6] == "no_polarity" and rejected[7] == "no_polarity"
    assert rejected[8] == "bad_label"


def test_extract_examples(spark):
    vals = ['"4","1","d","q","u","@Sam LOVED it,really!!"', '"x",1', "4,7,d", "", "﻿\"4\",1"]
    pol = one(spark, text.extract_polarity("s"), vals)
    assert pol == [4, None, None, None, None]
    txt = one(spark, text.extract_text("s"), vals)
    assert txt[0] == '"@Sam LOVED it really!!"'
    assert txt[1:] == ["", "", "", ""]


def test_split_whitespace(spark):
    vals = ["a　 b\t", "", " ", "x y z\x1cw\x85v"]
    got = one(spark, text.split_whitespace("s"), vals)
    assert got == [s.split() for s in vals]


def test_lowercase_matches_python(spark):
    vals = ["ÜBER", "ΟΔΟΣ ΣΟΦΟΣ", "İstanbul", "ǅ", "ABC déf"]
    assert one(spark, text.lowercase("s"), vals) == [v.lower() for v in vals]


def test_cleaning_is_idempotent(spark, sf001):
    from sentiflow.plans import feed

    corpus = feed.clean_corpus(spark, sf001)
    again = corpus.select(text.clean_sentence(F.col("sentence")).alias("again"), "sentence")
    assert again.filter(F.col("again") != F.col("sentence")).count() == 0


def test_clean_and_rejected_cover_feed(spark, sf001):
    from sentiflow.plans import feed

    total = feed.row_count(spark, sf001).first()["rows"]
    assert feed.clean_corpus(spark, sf001).count() + feed.rejected_rows(spark, sf001).count() == total


@pytest.mark.parametrize("plan", ["join_tokens", "drop_empty_tokens"])
def test_cleaning_plans_have_no_python_udf(spark, sf001, plan):
    from sentiflow.plans import feed

    df = getattr(feed, plan)(spark, sf001)
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in physical and "ArrowEvalPython" not in physical
    # The only shuffle allowed is the round-robin spread of a narrow scan.
    exchanges = [line for line in physical.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges)
    assert len(exchanges) <= 1


def test_spread_narrow_scan_only_widens_narrow_inputs(spark):
    from sentiflow.operators.partitioning import spread_narrow_scan

    narrow = spark.range(100).coalesce(1)
    spread = spread_narrow_scan(narrow, min_partitions=4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    wide = spark.range(100).repartition(6)
    assert spread_narrow_scan(wide, min_partitions=4) is wide


def test_each_line_is_split_once_for_its_creation_time_and_cleaned_without_trimming_tokens(spark):
    lines = spark.createDataFrame([('"0","1","Sat Mar 02 14:05:11 UTC 2024","q","u","Good  day @you"',)], "value string").repartition(1)

    def plan(column):
        return lines.select(column.alias("made"))._jdf.queryExecution().optimizedPlan().toString()

    for made in (text.created_date("value"), text.created_epoch_seconds("value")):
        assert plan(made).count("split(") == 1
    cleaned = text.clean_sentence(text.extract_text("value"))
    assert "regexp_replace" not in plan(cleaned)
    assert lines.select(cleaned).first()[0] == "good day"


def test_creation_times_are_null_unless_every_part_is_readable(spark):
    written = {
        "Sat Mar 02 14:05:11 UTC 2024": ("2024-03-02", 1709388311),
        "Sat Mar 02 24:05:11 UTC 2024": ("2024-03-02", None),
        "Sat Mar 32 14:05:11 UTC 2024": (None, None),
        "Sat Mar 2 14:05:11 UTC 2024": (None, None),
        "": (None, None),
    }
    lines = spark.createDataFrame([(k, f'"0","1","{k}"') for k in written] + [(None, '"0","1"'), (None, None)], "k string, value string")
    for r in lines.select("k", text.created_date("value").cast("string").alias("day"), text.created_epoch_seconds("value").alias("s")).collect():
        assert (r.day, r.s) == written.get(r.k, (None, None)), r


def test_cleaning_splits_at_python_whitespace_only_and_filters_tokens_twice(spark):
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c, f"{c}a{c}{c}b{c}") for c in chars], "c string, s string")
    split = {r.c for r in df.where(text.clean_sentence("s") == "a b").collect()}
    assert split == {c for c in chars if c.isspace()}
    assert str(text.clean_sentence("s")).count("filter(") == 2
