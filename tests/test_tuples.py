"""Tuple-literal text: decoding never evaluates, encoding is Python's canonical form."""

from pyspark.sql import functions as F

from sentiflow.functions import tuples

# Made-up stored lines, not real corpus text.
GOOD_LINES = [
    "(1, 'good day')",
    '(0, "can\'t sleep")',
    "(1, '')",
    "(0, 'a\"b')",
    "(0, 'it\\'s a\"b')",
    "(1, 'a\\\\b')",
    "(1, 'qué')",
    "(0, 'a\\x07b')",
]


def decode(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return [
        (r[0], r[1])
        for r in df.select(tuples.tuple_label("value"), tuples.decoded_sentence("value")).collect()
    ]


def test_good_lines_decode_and_round_trip(spark):
    decoded = decode(spark, GOOD_LINES)
    import ast

    assert decoded == [ast.literal_eval(v) for v in GOOD_LINES]
    df = spark.createDataFrame(decoded, "label int, sentence string")
    lines = [r[0] for r in df.select(tuples.tuple_line("label", "sentence")).collect()]
    assert lines == GOOD_LINES


def test_rejected_lines(spark):
    # Deliberately malformed lines, made up for the test.
    bad = [
        "",
        "(1, str(2))",
        "(2, 'x')",
        "(4, 'x')",
        "(1, 'a', 'b')",
        "(1, 'unterminated)",
        "(1, 'a' 'b')",
        "(1, b'bytes')",
        "(1, 'bad \\x4')",
        " (1, 'lead')",
    ]
    assert all(s is None for _, s in decode(spark, bad))


def test_accepted_variants(spark):
    lines = ["(1,'tight')", "(0, u'py2')", "( 1, 'spaced' )", "(1, 'trail')  \r", "(1, '\\u00e9\\U0001F600\\101')",
             "(0, '\\N{LATIN SMALL LETTER E WITH ACUTE}')", "(0, '\\N{NO SUCH NAME}')"]
    got = decode(spark, lines)
    expected = [(1, "tight"), (0, "py2"), (1, "spaced"), (1, "trail"), (1, "é😀A"), (0, "é")]
    assert got[:6] == expected
    assert got[6][1] is None


def test_encoder_matches_repr(spark):
    import random

    random.seed(7)
    alphabet = "ab'\"\\ \t\n\r\x00\x1f\x7f\xa0é͸​\U0001F600z"
    samples = ["".join(random.choice(alphabet) for _ in range(random.randint(0, 10))) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(tuples.tuple_line(F.lit(0), F.col("s"))).collect()]
    assert got == ["(0, %r)" % (s,) for s in samples]


def test_stored_tables_round_trip(spark, sf001):
    from sentiflow.sources.labeled import labeled_lines
    from sentiflow.sources.sinks import with_tuple_line

    train = labeled_lines(spark, sf001, "train_lines")
    lines = with_tuple_line(train).select("label", "sentence", F.col("line").alias("value"))
    back = lines.select("label", "sentence", tuples.tuple_label("value").alias("l2"),
                        tuples.decoded_sentence("value").alias("s2"))
    assert back.filter((F.col("l2") != F.col("label")) | (F.col("s2") != F.col("sentence"))
                       | F.col("s2").isNull()).count() == 0


def test_unwritable_rows_include_null_labels_and_sentences(spark):
    from sentiflow.sources import sinks

    # Made-up pairs, including ones that cannot be written.
    rows = [(0, "ok"), (1, None), (None, "no label"), (2, "bad"), (None, None)]
    df = sinks.with_tuple_line(spark.createDataFrame(rows, "label int, sentence string"))
    got = sorted((r.label if r.label is not None else -1, r.reason) for r in sinks.unwritable(df).collect())
    assert got == [(-1, "bad_label"), (-1, "null_sentence"), (1, "null_sentence"), (2, "bad_label")]
    written = [r.line for r in df.collect() if r.line is not None]
    assert written == ["(0, 'ok')"]
