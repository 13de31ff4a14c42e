"""Connected components of an edge table, without collecting any group of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.store import written


def components(edges: DataFrame, a: str = "a", b: str = "b", rounds: int = 50) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is connected with.

    Alternates two steps until the edges stop changing: every node hands its
    larger neighbours over to the smallest node near it, then its smaller
    ones. Each step is a grouped minimum, which combines before the shuffle,
    and an equi-join, which adaptive execution splits where a node has very
    many neighbours. Nulls and edges from a node to itself are ignored; nodes
    without any other edge are not returned.
    """
    pairs = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo and lo is not null")
    now, before = written(pairs.distinct(), "components"), None
    for _ in range(rounds):
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("to"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("to").alias("lo")).where("hi > lo").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("to"))
        small = large.join(least, "hi").where("lo > to").select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
        now = written(small.union(least.select("hi", F.col("to").alias("lo"))).distinct(), "components")
    else:
        raise RuntimeError(f"components did not settle within {rounds} rounds")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(now.select("lo", "lo").distinct())
