"""Word counts, ranks and top words against plain Python counting."""

from collections import Counter

from sentiflow.operators import vocabulary
from sentiflow.sources.labeled import labeled_lines


def words_of(rows):
    out = []
    for r in rows:
        out.extend(r.sentence.split(" "))
    return out


def test_counts_ranks_and_top_words(spark, sf001):
    train = labeled_lines(spark, sf001, "train_lines")
    rows = train.collect()
    expected = Counter(words_of(rows))
    freq = {r.word: r["count"] for r in vocabulary.word_frequency(train).collect()}
    assert freq == dict(expected)
    assert vocabulary.vocabulary_size(train).first()[0] == len(expected)
    est = vocabulary.approx_vocabulary_size(train).first()[0]
    assert abs(est - len(expected)) <= 0.05 * len(expected)
    ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    got = {r.word: r.rank for r in vocabulary.words_by_frequency(train).collect()}
    assert got == {w: i + 1 for i, (w, _) in enumerate(ranked)}
    for label in (0, 1):
        c = Counter(w for r in rows if r.label == label for w in r.sentence.split(" ") if w)
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        got_top = sorted((r.rank, r.word, r["count"]) for r in vocabulary.top_words_by_label(train).collect()
                         if r.label == label)
        assert got_top == [(i + 1, w, n) for i, (w, n) in enumerate(top)]


def test_empty_sentence_is_one_word(spark):
    df = spark.createDataFrame([("f", 1, 0, ""), ("f", 2, 0, "a  b")], "file_name string, line_no bigint, label int, sentence string")
    assert sorted((r.word, r["count"]) for r in vocabulary.word_frequency(df).collect()) == [("", 2), ("a", 1), ("b", 1)]
