"""Mix sources to target shares along a curriculum whose weights change over training time.

Each source has a weight that moves linearly from the start to the end of
training. Its integral gives the source's share of all words taken; the share
taken by any moment gives the moment at which a document is read. Everything
is planned on narrow rows with built-in functions; texts move once, for the
final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentiflow.llm.store import documents, free_name, if_small, written

# Weight at the start and at the end of training; sources take these in turn, in the order of their names.
SCHEDULES = ((2.0, 4.0), (1.0, 1.0), (3.0, 1.0))


def word_count(text: str = "text") -> Column:
    """Number of words, parted by spaces and ASCII controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]], share: float, most_repeats: float) -> DataFrame:
    """How many words to take of each source: source, source_size, target, at_start, at_end.

    ``share`` times all words are dealt by weight. A source's target stops at
    ``most_repeats`` times its size, and what it leaves is dealt among the
    others by weight again. All windows run over one row per source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("at_start"), F.lit(float(b)).alias("at_end")) for a, b in schedules])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("schedule", F.get(pairs, rank % len(schedules)))
        .select("source", "source_size", "schedule.*")
        .withColumn("weight", (F.col("at_start") + F.col("at_end")) / 2)
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
    )
    everything = Window.partitionBy()
    up_to = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    # A source is full if dealing until its cap is reached would not use up all that is wanted.
    used = F.sum("cap").over(up_to) + F.col("cap") / F.col("weight") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    full = sources.withColumn("wanted", wanted).withColumn("full", used <= F.col("wanted"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    dealt = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / weights))
    return full.select("source", "source_size", dealt.alias("target"), "at_start", "at_end")


def curriculum(
    docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5, most_repeats: float = 2.0, seed: int = 3
) -> DataFrame:
    """Plan when each document is read: doc_id, source, size, source_size, target, copies, positions.

    Within a source, documents follow each other in an order fixed by the seed
    and their ids, again from the start after the last, until the target is
    reached. ``positions`` are the training times (0 to 1) of a document's
    copies: those at which the source's weight, integrated over time, has
    called for the words before the copy's middle. Rows that agree in id,
    source and size are one entry of the plan. Null text has size 0; documents
    without words are never taken.
    """
    sizes = written(docs.select("doc_id", "source", word_count().alias("size")).groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix_sizes")
    targets = source_targets(sizes.select("source", (F.col("size") * F.col("rows")).alias("size")), schedules, share, most_repeats)
    keyed = sizes.withColumn("key", F.xxhash64(F.lit(int(seed)), "doc_id", "size")).withColumn("bucket", F.shiftright("key", 48)).withColumn("words", F.col("size") * F.col("rows"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source", "bucket").agg(F.sum("words").alias("words")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.sum("words").over(within) - F.col("words") / 2
    placed = (
        keyed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("middle", middle)
        .join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
    )
    laps = F.array(*[F.lit(float(k)) for k in range(int(-(-most_repeats // 1)))])
    taken = F.filter(F.transform(laps, lambda lap: lap * F.col("source_size") + F.col("middle")), lambda at: (at < F.col("target")) & (F.col("size") > 0))
    start, end = F.col("at_start"), F.col("at_end")

    def moment(at: Column) -> Column:
        # The weight's integral up to time t is start * t + (end - start) * t * t / 2.
        called = at / F.col("target") * (start + end) / 2
        return 2 * called / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * called, F.lit(0.0))))

    return placed.withColumn("taken", taken).select(
        "doc_id", "source", "size", "source_size", "target", F.size("taken").alias("copies"), F.transform("taken", moment).alias("positions")
    )


def in_training_order(docs: DataFrame, plan: DataFrame, position: str = "position") -> DataFrame:
    """Every document as often as the plan takes it, sorted by training position.

    Keeps the columns of ``docs`` and adds ``position``, which replaces one of
    that name; documents that the plan never takes are absent.
    """
    names = [c for c in docs.columns if c != position]
    entry, own, positions = (free_name(docs, n) for n in ("entry", "entry_of", "positions"))
    slots = written(plan.where("copies > 0").select(F.struct("doc_id", "source", "size").alias(entry), F.col("positions").alias(positions)), "mix_plan")
    keyed = docs.select(*names, F.struct("doc_id", "source", word_count().alias("size")).alias(own))
    joined = keyed.join(if_small(slots), F.col(own).eqNullSafe(F.col(entry)))
    return joined.select(*names, F.explode(positions).alias(position)).orderBy(position, "doc_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one and a half times the corpus, dealt over its sources by weight, and report it per document.

    Returns doc_id, size (words), source_size, target (words wanted of the
    source), taken (words taken of the document, repeats counted) and position
    (training time of its first copy), in the order of training.
    """
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    plan = written(curriculum(docs), "mix_report")
    rows = docs.select(F.struct("doc_id", "source", word_count().alias("size")).alias("row"))
    entries = plan.withColumn("entry", F.struct("doc_id", "source", "size"))
    return (
        rows.join(entries, F.col("row").eqNullSafe(F.col("entry")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.get("positions", F.lit(0)).alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )
