"""Document fingerprints from the terms that tell documents apart.

Terms that occur in a middling share of documents are kept: the rest are noise
or say nothing. The vocabulary is dealt at random into fixed lexicons, and a
fingerprint holds one hash for each: that of the document's sorted, distinct
terms in it. A change to a text then alters only the hashes of the lexicons
that hold the changed terms. So that a long document does not change in all of
them at once, it is described by lexicons from a smaller part of the
vocabulary, chosen by its number of terms. Everything runs as built-in
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentiflow.llm.store import documents, if_small, written

# The vocabulary is dealt into so many lexicons, a power of two.
LEXICONS = 32
# Terms in more or less than these shares of the documents, or in one document only, are left out.
MOST_SHARE, LEAST_SHARE, LEAST_TEXTS = 0.2, 0.001, 2
# Documents that follow each other are dealt into runs of about this many, as long as there are not too many runs.
RUN, MOST_RUNS = 2048, 1 << 14


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """Apply ``then`` to a value that is computed a single time however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text: letters and digits, in lower case."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


class Band:
    """The terms that occur in a middling share of ``docs``, counted over all of them.

    A term has to occur in a thousandth of the documents, so there are at most
    a thousand times as many terms as an average document has, however large
    the corpus. That bound lets every task hold them, as a constant array of
    small buckets.
    """

    def __init__(self, docs: DataFrame) -> None:
        total = docs.count()
        counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
        least = max(LEAST_TEXTS, LEAST_SHARE * total)
        kept = written(counts.where(F.col("texts").between(least, max(least, MOST_SHARE * total))).select("term"), "band_terms")
        self.bits = max(1, (kept.count() // 4).bit_length())
        buckets = kept.groupBy(self._bucket(F.col("term")).alias("bucket")).agg(F.to_json(F.collect_list("term")).alias("terms"))
        found = {r.bucket: r.terms for r in buckets.collect()}
        self.buckets = F.from_json(F.lit(f"[{','.join(found.get(k, '[]') for k in range(1 << self.bits))}]"), "array<array<bigint>>")

    def _bucket(self, term: Column) -> Column:
        return F.call_function("shiftrightunsigned", term, F.lit(64 - self.bits)).cast("int")

    def holds(self, term: Column) -> Column:
        return F.array_contains(F.get(self.buckets, self._bucket(term)), term)


def fingerprint(text: Column, band: Band) -> Column:
    """The level of a text and its hashes in the lexicons of this level and the next.

    At level n the lexicons cover the 2^n-th part of the vocabulary, and a text
    has one term in each at most, on average. A hash is 0 where a text has no
    term in a lexicon. A text without any term in the band is described by all
    its terms; an empty text has level 0 and no hash but 0.
    """

    def hashed(own: Column) -> Column:
        return F.when(F.size(own) > 0, F.pmod(F.xxhash64(own), F.lit(0xFFFF)) + 1).otherwise(0).cast("int")

    def at_level(own: Column, level: Column) -> Column:
        covered = F.filter(own, lambda t: F.pmod(t, F.pow(F.lit(2), level).cast("long")) == 0)

        def of_lexicon(some: Column, number: Column) -> Column:
            return once(F.filter(some, lambda t: F.shiftrightunsigned(t, 32).bitwiseAND(LEXICONS - 1) == number), hashed)

        return once(covered, lambda some: F.transform(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), lambda k: of_lexicon(some, k)))

    def describe(own: Column) -> Column:
        share = F.floor(F.size(own) / LEXICONS)
        level = F.when(share > 0, F.length(F.bin(share))).otherwise(0)
        return F.struct(level.alias("level"), F.concat(at_level(own, level), at_level(own, level + 1)).alias("hashes"))

    return once(terms(text), lambda words: once(F.filter(words, band.holds), lambda kept: once(F.sort_array(F.when(F.size(kept) > 0, kept).otherwise(words)), describe)))


def likeness(a: str, b: str) -> Column:
    """Share of the lexicons with terms of either text in which two fingerprints agree, at the first level that both have.

    Texts without such a level differ by more than twice in their number of
    terms and count as 0; two texts without terms count as 1.
    """
    level = F.greatest(F.col(f"{a}.level"), F.col(f"{b}.level"))
    hashes = [F.slice(F.col(f"{c}.hashes"), (level - F.col(f"{c}.level")) * LEXICONS + 1, F.lit(LEXICONS)) for c in (a, b)]
    pairs = F.filter(F.arrays_zip(hashes[0].alias("x"), hashes[1].alias("y")), lambda p: (p.x > 0) | (p.y > 0))
    shared = once(pairs, lambda used: F.when(F.size(used) > 0, F.size(F.filter(used, lambda p: p.x == p.y)) / F.size(used)))
    apart = F.abs(F.col(f"{a}.level") - F.col(f"{b}.level")) > 1
    return F.when(apart, 0.0).otherwise(F.coalesce(shared, (F.col(a) == F.col(b)).cast("double")))


def as_text(prints: str) -> Column:
    """The level in two hexadecimal digits, then four for each hash."""
    digits = F.transform(f"{prints}.hashes", lambda h: F.lpad(F.lower(F.hex(h)), 4, "0"))
    return F.concat(F.lpad(F.lower(F.hex(f"{prints}.level")), 2, "0"), F.array_join(digits, ""))


def _run(docs: DataFrame) -> Column:
    """Number of the run that a row's doc_id lies in; runs have similar numbers of rows, wherever their ids lie."""
    runs = min(MOST_RUNS, -(-docs.count() // RUN))
    if runs < 2:
        return F.when(F.col("doc_id").isNull(), -1).otherwise(0)
    found = docs.agg(F.percentile_approx("doc_id", [k / runs for k in range(1, runs)], 20 * runs).alias("bounds")).first().bounds or []
    bounds = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    # A binary search for the number of bounds up to the id; a place past the last bound gives null, which counts as no.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(runs.bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    return F.when(F.col("doc_id").isNull(), -1).otherwise(place)


def with_next(docs: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Join to each of ``docs`` (doc_id, text) the one that follows in descending doc_id order, as ``next``.

    ``derive`` adds columns to doc_id and text before, so that ``next`` holds
    them too; the first document follows the last. Documents are dealt into
    runs of neighbouring ids, so only the first of each run has to travel to
    the run before. Equal ids follow each other by their text; rows without an
    id come last.
    """
    dealt = docs.withColumn("run", _run(docs))
    firsts = written(dealt.groupBy("run").agg(F.max("doc_id").alias("first_id")), "run_firsts")
    heads = derive(
        dealt.join(if_small(firsts.withColumnRenamed("run", "of")), (F.col("run") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("run").agg(F.min("text").alias("text"))
    )
    down = Window.orderBy(F.col("run").desc())
    follows = firsts.select(F.col("run").alias("before"), F.coalesce(F.lead("run").over(down), F.max("run").over(Window.partitionBy())).alias("run"))

    rows = derive(dealt)
    own = [c for c in rows.columns if c not in ("doc_id", "run")]
    value = F.struct(*own)
    heads = written(follows.join(heads, "run").select(F.col("before").alias("run"), F.lit(True).alias("ends"), value.alias("head")), "run_heads")
    inside = Window.partitionBy("run").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    led = rows.withColumn("next", F.lead(value).over(inside)).withColumn("ends", F.col("next").isNull())
    return led.join(if_small(heads), ["run", "ends"], "left").select("doc_id", *own, F.coalesce("next", "head").alias("next"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last third comes from the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and how alike
    the document's is to the edited copy's and to the next document's. Null
    texts count as empty; rows that repeat an id, or have none, are
    fingerprinted one by one.
    """
    docs = documents(spark, data_dir, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    band = Band(docs)
    pairs = with_next(docs, lambda df: df.withColumn("print", fingerprint(F.col("text"), band)))
    length = F.length("text")
    changed = F.floor(length / 3).cast("int")
    edited = pairs.withColumn("next_print", F.col("next.print")).withColumn("edited", F.concat(F.substring("text", F.lit(1), length - changed), F.substring("next.text", F.lit(1), changed)))
    return edited.withColumn("edited_print", fingerprint(F.col("edited"), band)).select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"), as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"),
    )
