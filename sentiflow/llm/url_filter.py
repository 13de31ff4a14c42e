"""Allow or block pages by URL rules and, where none fits, by the hosts around them.

Trust spreads from hosts whose pages the rules allow along links to other
hosts (personalised PageRank). Distrust spreads from hosts whose pages they
block against the direction of links, to those who link there. A host is
blocked when distrust outweighs trust clearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.store import free_name, if_small, written

# A rule holds for a host with all its subdomains, and for paths that start with the rule's.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Rounds of the spread between two stored tables of masses.
ROUNDS_PER_TABLE = 6

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str = "url") -> Column:
    """What stands between the first :// and the path, in lower case; empty without it."""
    return lower_ascii(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _URL, 1))


def url_path(url: str = "url") -> Column:
    """What follows the host, up to a query or fragment; empty without a host."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), _URL, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = [F.lit(None)]
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.insert(-1, F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct pairs of hosts: from a page's host to another that it links to, or that it is a subdomain of.

    ``pages`` has host and html. Links without a host stay within their own
    and give no edge. A subdomain counts as linked with its parent both ways
    if the parent has pages too.
    """
    out = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target")).withColumn("target", lower_ascii(F.col("target"))).distinct()
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"))
    under = parents.join(hosts.withColumnRenamed("host", "target"), "target").select("source", "target")
    back = under.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return out.unionByName(under).unionByName(back).where("source <> target and source <> '' and target <> ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, most_rounds: int = 300) -> DataFrame:
    """Trust and distrust of every host that either reaches: host, trust, distrust.

    ``seeds`` has host, allowed and blocked (how much each is known for); each
    kind starts with a total of 1. Distrust runs against the links. Rounds
    follow each other until the masses of all hosts together change by less than
    ``tolerance``; if they never do, that is an error.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target").union(links.select(F.lit("distrust"), F.col("target"), F.col("source")))
    fan = ways.groupBy("kind", "source").agg(F.count(F.lit(1)).alias("fan"))
    ways = written(ways.join(fan, ["kind", "source"]), "host_links")
    total = seeds.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    start = seeds.select(F.lit("trust").alias("kind"), "host", (F.col("allowed") / (total.allowed or 1)).alias("mass")).union(
        seeds.select(F.lit("distrust"), "host", F.col("blocked") / (total.blocked or 1))
    )
    start = written(start.where("mass > 0"), "host_seeds")
    now, moved, rounds = start, 1.0, 0
    while moved >= tolerance:
        if rounds >= most_rounds:
            raise RuntimeError(f"trust did not settle within {most_rounds} rounds")
        before = now
        for _ in range(ROUNDS_PER_TABLE):
            passed = ways.join(now.withColumnRenamed("host", "source"), ["kind", "source"]).select("kind", F.col("target").alias("host"), (damping * F.col("mass") / F.col("fan")).alias("mass"))
            kept = start.withColumn("mass", F.col("mass") * (1 - damping))
            now = passed.unionByName(kept).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        now, rounds = written(now, "host_mass"), rounds + ROUNDS_PER_TABLE
        change = now.unionByName(before.withColumn("mass", -F.col("mass"))).groupBy("kind", "host").agg(F.abs(F.sum("mass")).alias("change"))
        moved = change.agg(F.sum("change")).first()[0] or 0.0
    mass = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(mass("trust"), mass("distrust"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, margin: float = 0.15) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to ``pages`` (page_id, url, html).

    The longest fitting rule decides. The share of a host's pages that the
    rules allow or block is what it is known for. Without a rule, a host is blocked if its
    distrust exceeds its trust by more than ``margin`` times an average host's
    share; unknown hosts and pages without a host are allowed.

    Every row is judged, repeated ones and those without an id too. A null url
    has an empty host and path, and null html holds no links. Columns of the
    added names are replaced.
    """
    own = free_name(pages, "own_rule")
    named = pages.withColumns({"host": url_host(), "path": url_path()})
    named = named.withColumn(own, longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col(f"{own}.verdict")
    seeds = written(
        named.where("host <> ''").groupBy("host").agg(*[(F.count_if(verdict == kind) / F.count(F.lit(1))).alias(f"{kind}ed") for kind in ("allow", "block")]), "host_rules"
    )
    hosts = written(spread(host_links(named.select("host", "html")), seeds), "host_trust")
    average = 1 / max(1, seeds.count())
    doubted = F.col("distrust") - F.col("trust") > margin * average
    return named.drop("trust", "distrust").join(if_small(hosts), "host", "left").select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "trust", "distrust")],
        "host", "path", F.col(f"{own}.rule").alias("rule"),
        F.coalesce(verdict, F.when(doubted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the standing rules and the link graph of hosts."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet")).drop("url", "html")
