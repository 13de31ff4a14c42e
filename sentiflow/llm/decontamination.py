"""Find benchmark items inside documents by fingerprints of item-sized windows.

A shingle that a document shares with any item marks a window: the place that
an item of that length would take if the shingle stood where it stands in the
item, moved inside where it would reach over an edge of the document. SimHash fingerprints of these windows are matched with those of the
items through blocks of bits. Fingerprints within the radius differ by one bit at
most in at least one block, so none of them is missed. Exact shingle similarity, counting
repeated shingles, then decides. Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.store import documents, if_small, written

WIDTH = 5
# Fingerprints have 64 bits. With a similarity of 0.8 about 10 of them differ, so 15 leave room for chance.
RADIUS = 15
# With 8 blocks, 15 differing bits leave at least one block with a single one or none.
BLOCK_BITS = 8

_FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
    2 * aggregate(shingles, 0, (n, x) -> n + cast(shiftrightunsigned(x, b) & 1 as int)) > size(shingles),
    shiftleft(1L, b), 0L))
"""
# Repeats of a shingle get numbers, so that intersecting two arrays counts them. A binary search
# in the sorted shingles finds where the equal ones begin.
_NUMBERED = """
get(transform(array(sort_array(shingles)), s -> transform(s, (x, i) -> xxhash64(x, i - aggregate(
    sequence(length(bin(size(s))) - 1, 0, -1), 0,
    (at, k) -> if(get(s, at + shiftleft(1, k) - 1) < x, at + shiftleft(1, k), at))))), 0)
"""


def shingles(text: str = "text") -> Column:
    """Hashes of all runs of five words in lower case, in order; empty for null and shorter texts."""
    split = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        runs = F.transform(words, lambda w, i: F.when(i < F.size(words) - (WIDTH - 1), F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WIDTH)])))
        return F.slice(runs, F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(0)))

    # Wrapping the words in an array computes them once for all shingles of a text.
    return F.get(F.transform(F.array(split), hashes), F.lit(0))


def _block(bits: Column, number: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", bits, F.lit(number) * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)


def _blocks(fingerprint: str, changes: tuple[int, ...] = (0,)) -> Column:
    """The numbered blocks of a fingerprint, each with every one of these changes to its bits."""
    return F.explode(F.array(*[F.struct(F.lit(k).alias("no"), _block(F.col(fingerprint), k).bitwiseXOR(F.lit(c)).alias("bits")) for k in range(64 // BLOCK_BITS) for c in changes]))


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Occurrences of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, item_id, position (number of the window's first word),
    distance (differing fingerprint bits) and similarity, for every window
    whose shingles overlap with the item's by ``percent`` or more, the most
    similar window of each document and item. A document shorter than the item
    is one window. Items and documents of fewer
    than five words have no shingles and match nothing; rows without an id
    are not matched. Rows that repeat an id are judged one by one and
    reported as one document.
    """
    wanted = (
        items.select("item_id", shingles().alias("shingles")).where("item_id is not null and size(shingles) > 0").distinct()
        .select("item_id", "shingles", F.size("shingles").alias("length"), F.expr(_FINGERPRINT).alias("item_print"), F.expr(_NUMBERED).alias("item_set"))
    )
    wanted = written(wanted, "benchmark_items")
    places = written(wanted.select("length", F.posexplode("shingles").alias("offset", "shingle")).distinct(), "benchmark_places")
    known = written(places.select("shingle").distinct(), "benchmark_shingles")

    texts = docs.select("doc_id", shingles().alias("shingles")).where("doc_id is not null")
    shared = texts.select("doc_id", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle")).join(if_small(known), "shingle", "left_semi")
    starts = (
        # A document with too few shingles for the wanted similarity cannot reach it.
        shared.join(if_small(places), "shingle").where(F.col("size") * 100 >= F.col("length") * percent)
        .withColumn("start", F.greatest(F.least(F.col("at") - F.col("offset"), F.col("size") - F.col("length")), F.lit(0)))
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "size")).alias("windows"))
    )
    starts = written(starts, "benchmark_windows")
    windows = (
        docs.select("doc_id", "text").join(if_small(starts), "doc_id").select("doc_id", "windows", shingles().alias("all"))
        .select("doc_id", "all", F.explode("windows").alias("w"))
        .where("w.size = size(all)")
        .select("doc_id", F.col("w.start").alias("position"), F.col("w.length").alias("length"), F.expr("slice(all, w.start + 1, w.length)").alias("shingles"))
        .select("doc_id", "position", "length", F.expr(_FINGERPRINT).alias("print"), F.expr(_NUMBERED).alias("set"))
    )
    left = windows.select("*", _blocks("print").alias("block"))
    right = wanted.select("item_id", "length", "item_print", "item_set", _blocks("item_print", (0, *(1 << b for b in range(BLOCK_BITS)))).alias("block"))
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair that is found by several blocks is kept in the first of them only.
    first = ~F.exists(F.sequence(F.lit(0), F.lit(64 // BLOCK_BITS - 1)), lambda k: (k < F.col("block.no")) & (F.bit_count(_block(differ, k)) <= 1))
    common = F.size(F.array_intersect("set", "item_set"))
    return (
        left.join(right, ["length", "block"]).withColumn("distance", F.bit_count(differ)).where((F.col("distance") <= RADIUS) & first)
        .withColumn("similarity", common / (F.size("set") + F.col("length") - common)).where(F.col("similarity") * 100 >= percent)
        .groupBy("doc_id", "item_id").agg(F.max_by(F.struct("position", "distance", "similarity"), F.struct("similarity", -F.col("position"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def without_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that hold none of the items; all columns are kept, and rows without an id stay."""
    found = written(find_items(docs, items, percent).select("doc_id").distinct(), "benchmark_hits")
    return docs.join(if_small(found), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, one row per document and item."""
    return find_items(documents(spark, data_dir, "doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
