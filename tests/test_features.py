"""Hashing, IDF and the naive Bayes closed form."""

import math

from pyspark.sql import functions as F

from sentiflow.operators import features

GOLDEN = {
    "i love the rain": [10264, 77471, 109727, 161108],
    "good morning": [2033, 15870],
    "rnb all the way": [13593, 33324, 77471, 328185],
    "hello rob's daughter": [120846, 212294, 459024],
}


def test_golden_hash_indices(spark):
    df = spark.createDataFrame([("f", i, 0, s) for i, s in enumerate(GOLDEN)],
                               "file_name string, line_no bigint, label int, sentence string")
    out = features.hashed_counts(df, 463857, ("line_no",)).collect()
    got = {}
    for r in out:
        got.setdefault(r.line_no, []).append(r.idx)
    for i, s in enumerate(GOLDEN):
        assert sorted(got[i]) == GOLDEN[s]


def test_word_buckets_agree_with_sentence_hashing(spark):
    words = spark.createDataFrame([(w,) for w in ["i", "love", "the", "rain", "", "名佦"]], "word string")
    b = {r.word: r.idx for r in features.word_buckets(words, 463857).collect()}
    assert sorted(b[w] for w in ["i", "love", "the", "rain"]) == GOLDEN["i love the rain"]


def test_tokenize_splits(spark):
    df = spark.createDataFrame([("",), (" ",), ("A  b ",), ("a\tb",), ("x\xa0y",)], "sentence string")
    got = [r.words for r in features.tokenize(df).collect()]
    assert got == [[""], [], ["a", "", "b"], ["a", "b"], ["x\xa0y"]]


def test_idf_formula(spark):
    rows = [("f", 1, 0, "a b"), ("f", 2, 0, "a"), ("f", 3, 1, "c")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, label int, sentence string")
    table = {r.idx: (r.df, r.idf) for r in features.idf_table(df, 64).collect()}
    assert len(table) == 64
    m = 3
    for idx, (d, idf) in table.items():
        assert abs(idf - math.log((m + 1) / (d + 1))) < 1e-12
    assert sum(d for d, _ in table.values()) == 4


def test_width_override_parsing():
    assert features.parse_width_override(None) == (False, None)
    assert features.parse_width_override("") == (False, None)
    assert features.parse_width_override(" 4096 ") == (True, 4096)
    assert features.parse_width_override("5000.0") == (True, None)
    assert features.parse_width_override("abc") == (True, None)
    assert features.width_for("SVM", 421689) == 463857
    assert features.width_for("MLP", 10) == 10
    assert features.width_for("svm", 10) is None


def test_naive_bayes_table_matches_mllib(spark, sf001):
    from pyspark.ml.classification import NaiveBayes

    from sentiflow.plans.training import naive_bayes_table
    from sentiflow.sources.labeled import labeled_lines

    train = labeled_lines(spark, sf001, "train_lines")
    width = 512
    table = naive_bayes_table(train, width, 1.0).collect()
    feats = features.hashing_tf(width).transform(features.tokenize(train))
    model = NaiveBayes(smoothing=1.0).fit(feats)
    theta = model.theta.toArray()
    pi = model.pi.toArray()
    for r in table:
        assert abs(r.log_likelihood - theta[r.label][r.idx]) < 1e-9
        assert abs(r.log_prior - pi[r.label]) < 1e-9
    assert len(table) == 2 * width
