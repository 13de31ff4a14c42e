"""Exact Jaccard self-join of documents on their sets of word n-grams.

1. Equal sets are collapsed to one representative before any comparison.
2. Sets that are similar enough differ in at most D shingles. Cut into more
   than D parts by hash, at least one part is then the same in both, so it is
   enough to compare documents that agree on a part. Sizes are banded, and the
   number of parts follows the band.
3. Documents that agree on parts, directly or through others, are compared in
   tiles of bounded size, first on small bitmaps of their sets, whose bit
   counts bound each overlap from above. This sets apart documents that only
   share a passage.
4. What bitmaps still connect is compared in tiles again, now with the sorted
   shingle arrays, which verify each pair.
5. A group too large for one tile is cut into blocks. Each block is compared
   within itself, then a few members of each block's large clusters with those
   of other blocks. This connects its large clusters. What is left to find are
   links between documents of different clusters, which are compared only where
   they agree on a part. So the rows that move grow with the group, not with
   its square.

Nothing is sampled or capped: every pair above the threshold is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.buckets import by_owner, joined, runs
from sentiflow.llm.components import components
from sentiflow.llm.store import documents, if_small, written
from sentiflow.llm.textbytes import Hasher, mix, slices, words

BAND_RATIO = 1.6
# Tiles hold about this many documents and shingles at most.
TILE_ROWS, TILE_SHINGLES = 16384, 1 << 22
# The bitmap of a band's largest set takes at most a thirty-second of the space of its shingles.
BITMAP_SHARE = 32
# The highest bits of a part's key hold its band.
BAND_BITS = 6
# Part keys that a task gathers before it passes them on.
GATHER_KEYS = 1 << 21
# So many members of a block's cluster stand for it in other blocks, if it has at least so many documents.
ENVOYS, CLUSTER_ROWS = 8, 128


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, ASCII letters in lower case.

    A text with fewer than ``width`` words has its whole sequence as one
    shingle; one without words has none.
    """
    starts, ends, text = words(data, bounds)
    word = Hasher(data, fold_case=True).spans(starts, ends)
    n = len(bounds) - 1
    firsts = np.searchsorted(text, np.arange(n + 1))
    hashes = np.zeros(len(word), dtype=np.uint64)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        hashes[: len(word) - k] += word[k:] * factors[k]
    hashes = mix(hashes)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= width:
            own = np.sort(hashes[a : b - width + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif b > a:
            out.append(mix(np.array([np.sum(word[a:b] * factors[: b - a]) + np.uint64(b - a)], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def most_apart(a: int, b: int, percent: int) -> int:
    """How many shingles two sets of these sizes may have outside their intersection."""
    return (a + b) * (100 - percent) // (100 + percent)


class Bands:
    """Size bands and the number of parts that sets are cut into in each."""

    def __init__(self, percent: int) -> None:
        self.percent, self.edges, self.parts, self.spare = percent, [1], [], []

    def of(self, size: int) -> int:
        """The band of a set of this size; bands are built on demand and always the same."""
        while self.edges[-1] <= size:
            low = self.edges[-1]
            high = max(int(low * BAND_RATIO), -(-low * 100 // self.percent)) + 1
            apart = most_apart(high - 1, (high - 1) * 100 // self.percent, self.percent)
            self.edges.append(high)
            # With spare parts, sets need not be matched on their smallest parts, which agree by chance most often.
            self.spare.append(2 + apart // 8 if apart else 0)
            self.parts.append(apart + 1 + self.spare[-1])
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def near(self, size: int) -> set[int]:
        """Bands in which a set meets its partners: its own and that of its smallest partner."""
        return {self.of(size), self.of(-(-size * self.percent // 100))}

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each part of the set in each band; equal parts have equal keys.

        Up to ``spare`` parts are left out, all those below some size. Of the parts
        that two sets have in common, more than ``spare``, no more than one of the
        sets leaves out are then missing.
        """
        found = []
        for band in self.near(len(shingles)):
            parts = self.parts[band]
            part = (shingles >> np.uint64(33)) % np.uint64(parts)
            sums = np.zeros(parts, dtype=np.uint64)
            np.add.at(sums, part.astype(np.int64), mix(shingles ^ np.uint64(0x5BD1)))
            sizes = np.bincount(part.astype(np.int64), minlength=parts)
            kept = sizes >= np.partition(sizes, self.spare[band])[self.spare[band]]
            at = np.flatnonzero(kept).astype(np.uint64)
            own = mix(sums[kept] + mix(at + np.uint64(band << 32)))
            found.append((own >> np.uint64(BAND_BITS)) | np.uint64(band << (64 - BAND_BITS)))
        return np.concatenate(found)


def set_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, whole (16 bytes that equal sets share) and the part keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch, data, bounds in slices(batches):
            sets = shingle_sets(data, bounds, width)
            whole = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], dtype=np.uint64).tobytes() for s in sets]
            keys = [bands.keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "whole", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, whole binary, keys array<long>")


def hub_edges(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An edge from each document to the smallest one that shared keys lead to, and one entry to pass on for each key."""
    order = np.lexsort((docs, keys))
    heads = np.r_[True, np.diff(keys[order].view(np.int64)) != 0] if len(keys) else np.zeros(0, bool)
    first = order[heads]
    hubs = np.repeat(docs[first], np.diff(np.r_[np.flatnonzero(heads), len(keys)]))
    return *smallest_reached(docs[order], hubs), np.sort(first)


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest node that the edges (a, b) connect it with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        label = label[label]
    away = label != np.arange(len(nodes))
    return nodes[away], nodes[label[away]]


def _agreeing(parts: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all documents of ``parts`` (doc_id, keys) that have a key in common.

    Each task first connects the documents it reads and passes on one of them
    for each key, so a key that very many documents share stays small.
    """
    buckets = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            a, b, kept = hub_edges(keys, docs)
            keys, docs = keys[kept], docs[kept]
            bucket, (keys, docs) = by_owner((keys % np.uint64(buckets)).astype(np.int32), keys, docs)
            near, edges = by_owner((a % buckets).astype(np.int32), np.stack([a, b], axis=1))
            none = lambda n: [b""] * n
            columns = (keys + none(len(near)), docs + none(len(near)), none(len(bucket)) + edges[0])
            return pa.RecordBatch.from_arrays([pa.array(np.r_[bucket, near]), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", "keys", "docs", "edges"])

        keys, docs, held = [], [], 0
        for batch in batches:
            column = batch.column("keys")
            keys.append(column.flatten().to_numpy().view(np.uint64))
            docs.append(np.repeat(batch.column("doc_id").to_numpy(), np.diff(column.offsets.to_numpy())))
            held += len(keys[-1])
            if held >= GATHER_KEYS:
                yield dealt(np.concatenate(keys), np.concatenate(docs))
                keys, docs, held = [], [], 0
        if held:
            yield dealt(np.concatenate(keys), np.concatenate(docs))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in runs(batches, "bucket"):
            a, b, _ = hub_edges(joined(held, "keys", np.uint64), joined(held, "docs", np.int64))
            near = joined(held, "edges", np.int64).reshape(-1, 2)
            a, b = smallest_reached(np.r_[a, near[:, 0]], np.r_[b, near[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = parts.mapInArrow(deal, "bucket int, keys binary, docs binary, edges binary")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "a long, b long").distinct()


def bitmap(shingles: np.ndarray, largest: int) -> np.ndarray:
    """Parities of the hashed shingles of a set, in as many bits as suit sets of up to ``largest`` shingles.

    The bitmaps of two sets differ in no more bits than the sets have shingles
    apart, so their bit count bounds the overlap from above.
    """
    bits = 1 << max(6, largest.bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def linked_rows(ids: np.ndarray, sizes: np.ndarray, maps: np.ndarray, half: np.ndarray, known: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> tuple[list[int], list[int]]:
    """Pairs of ids that connect all linked rows of a tile: a spanning forest of the links.

    Rows are linked when their bitmaps allow for enough overlap and, where
    ``sets`` are given, when these overlap enough. Pairs already connected, in
    this tile or by the same number in ``known``, are not compared. ``half`` marks the two sides of a tile between two
    blocks; pairs within a block belong to its own tile unless all rows are on
    one side.
    """
    order = np.argsort(sizes, kind="stable")
    ids, sizes, maps, half = ids[order], sizes[order], maps[order], half[order]
    two_sided = half.any() and not half.all()
    group, left, right = np.unique(known[order], return_inverse=True)[1], [], []
    for i in range(len(ids) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        near = np.arange(i + 1, last)
        near = near[group[near] != group[i]]
        if two_sided:
            near = near[half[near] != half[i]]
        if not len(near):
            continue
        apart = np.bitwise_count(maps[near] ^ maps[i]).sum(axis=1)
        near = near[apart <= (sizes[near] + sizes[i]) * (100 - percent) // (100 + percent)]
        for j in near.tolist():
            if group[i] == group[j]:
                continue
            if sets is not None:
                both = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
                if 100 * both < percent * (int(sizes[i]) + int(sizes[j]) - both):
                    continue
            group[group == group[j]] = group[i]
            left.append(int(ids[i]))
            right.append(int(ids[j]))
    return left, right


def _tile_links(tiles: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links found in each tile; tiles arrive one after the other, sorted by their key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, held, half, sizes, known = None, [], [], [], [], []

        def close() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                sets = [np.frombuffer(h, dtype=np.uint64) for h in held]
                maps = np.stack([bitmap(s, max(sizes)) for s in sets] if exact else sets)
                a, b = linked_rows(np.array(ids), np.array(sizes), maps, np.array(half), np.array(known), percent, sets if exact else None)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("family", "band", "low", "high", "doc_id", "side", "size", "cluster")]
            for *own, doc, side, size, cluster, content in zip(*columns, batch.column("held")):
                if own != key:
                    yield from close()
                    key, ids, held, half, sizes, known = own, [], [], [], [], []
                ids.append(doc)
                held.append(content.as_buffer())
                half.append(bool(side))
                sizes.append(size)
                known.append(cluster)
        yield from close()

    return tiles.mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach: two documents are linked when 100 * intersection >= percent * union.
    Documents without text or words are linked with nothing. Rows that repeat
    an id count as one document; a row without an id gets the group of its text.
    """
    sets = written(set_keys(docs, width, percent), "shingle_keys")
    groups = sets.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = written(groups, "shingle_groups")
    firsts = groups.where("first is not null").select(F.col("first").alias("doc_id"))
    stars = _agreeing(sets.join(if_small(firsts), "doc_id", "left_semi").select("doc_id", "keys"))
    alike = written(_family_rows(docs, components(stars), width, percent, exact=False), "bitmaps")
    close = _connected(alike, sets, percent, exact=False)
    # The shingles of the few documents left are cheaper to compute twice than to store.
    links = _connected(_family_rows(docs, close, width, percent, exact=True), sets, percent, exact=True)

    same = groups.where("copies > 1").drop("copies")
    linked = links.select(F.col("node").alias("first"), "component")
    return (
        sets.drop("keys").join(same, ["whole", "n_shingles"], "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(linked, "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _family_rows(docs: DataFrame, families: DataFrame, width: int, percent: int, exact: bool) -> DataFrame:
    """family, band, doc_id, size and the shingles (``exact``) or else the bitmap of each document in each of its size bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch, data, bounds in slices(batches):
            rows = [(i, band, s) for i, s in enumerate(shingle_sets(data, bounds, width)) if len(s) for band in sorted(bands.near(len(s)))]
            at = pa.array([i for i, _, _ in rows], pa.int64())
            held = [(s if exact else bitmap(s, bands.edges[band + 1])).tobytes() for _, band, s in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("component").take(at), pa.array([b for _, b, _ in rows], pa.int32()), batch.column("doc_id").take(at), pa.array([len(s) for *_, s in rows], pa.int64()), pa.array(held, pa.binary())],
                ["family", "band", "doc_id", "size", "held"],
            )

    texts = docs.select("doc_id", "text").join(if_small(families.withColumnRenamed("node", "doc_id")), "doc_id")
    return texts.mapInArrow(run, "family long, band int, doc_id long, size long, held binary")


def _blocks(exact: bool) -> F.Column:
    """How many blocks a group of rows is cut into; bitmaps take little space, so they may stand for more shingles."""
    shingles = TILE_SHINGLES * (1 if exact else BITMAP_SHARE)
    return F.greatest(F.ceil(F.count(F.lit(1)) / TILE_ROWS), F.ceil(F.sum("size") / shingles)).cast("int")


def _block(count: str) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), count).cast("int")


def _tile_rows(rows: DataFrame, low: F.Column, high: F.Column, side: F.Column, cluster: str = "doc_id") -> DataFrame:
    """Rows for ``_tile_links``, with each tile's rows together."""
    keys = ["family", "band", "low", "high"]
    placed = rows.select("family", "band", low.alias("low"), high.alias("high"), side.alias("side"), "doc_id", "size", F.col(cluster).alias("cluster"), "held")
    return placed.repartition(*keys).sortWithinPartitions(*keys)


def _each(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _shared_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` once for each part on which documents of several clusters agree, with the part's key as ``family``."""
    parts = (
        sets.join(if_small(members.select("doc_id").distinct()), "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("family"))
        .withColumn("band", F.shiftrightunsigned("family", 64 - BAND_BITS).cast("int")).join(if_small(members), ["doc_id", "band"])
    )
    split = parts.groupBy("family").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high").select("family")
    return written(parts.join(if_small(written(split, "split_parts")), "family").distinct(), "shared_parts")


def _connected(rows: DataFrame, sets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """node and component of all linked documents among ``rows`` of families, bands and sets; ``sets`` has their part keys."""
    group = ["family", "band"]
    totals = written(rows.groupBy(*group).agg(_blocks(exact).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "tile_blocks")
    dealt = rows.join(if_small(totals), group).withColumn("block", _block("blocks"))
    links = written(_tile_links(_tile_rows(dealt, F.col("block"), F.col("block"), F.lit(False)), percent, exact), "block_links")
    if not totals.where("blocks > 1").head(1):
        return components(links)
    large = written(dealt.where("blocks > 1"), "large_groups")

    def clusters(found: DataFrame) -> DataFrame:
        """The rows of groups with several blocks, and the smallest document that each is connected with."""
        known = if_small(found.withColumnRenamed("node", "doc_id"))
        return large.join(known, "doc_id", "left").withColumn("cluster", F.coalesce("component", "doc_id")).drop("component")

    placed = clusters(components(links))
    own = Window.partitionBy(*group, "block", "cluster")
    envoys = (
        placed.select(*group, "block", "cluster", "doc_id").withColumn("members", F.count(F.lit(1)).over(own))
        .where(F.col("members") >= CLUSTER_ROWS).withColumn("nth", F.row_number().over(own.orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("nth") <= ENVOYS).select(*group, "doc_id").distinct()
    )
    envoys = written(placed.join(if_small(written(envoys, "envoys")), [*group, "doc_id"]).drop("blocks", "block"), "envoy_rows")
    dealt_envoys = envoys.join(if_small(envoys.groupBy(*group).agg(_blocks(exact).alias("blocks"))), group).withColumn("block", _block("blocks")).withColumn("other", _each("blocks"))
    pairs = _tile_rows(dealt_envoys, F.least("block", "other"), F.greatest("block", "other"), F.col("block") > F.col("other"), "cluster")
    links = links.union(written(_tile_links(pairs, percent, exact), "envoy_links"))

    found = components(links)
    members = written(clusters(found).select("doc_id", "band", "size", "cluster").distinct(), "members")
    shared = _shared_parts(members, sets)
    if not shared.head(1):
        return found
    sizes = written(shared.groupBy(*group).agg(_blocks(exact).alias("blocks")), "part_blocks")
    placed = written(shared.join(if_small(sizes), group).withColumn("block", _block("blocks")), "placed")
    counted = placed.groupBy(*group, "cluster").agg(F.count(F.lit(1)).alias("members"))
    main = written(counted.groupBy(*group).agg(F.max_by("cluster", F.struct("members", "cluster")).alias("main")), "main_clusters")
    outside = written(placed.join(if_small(main), group).where("cluster <> main").drop("main"), "outside")
    rest = written(outside.groupBy(*group).agg(_blocks(exact).alias("parts")), "outside_blocks")
    asking = outside.join(if_small(rest), group).withColumn("part", _block("parts")).withColumn("other", _each("blocks")).select(*placed.columns, "part", "other", F.lit(False).alias("asked"))
    asked = placed.join(if_small(rest), group).withColumn("part", _each("parts")).select(*placed.columns, "part", F.col("block").alias("other"), F.lit(True).alias("asked"))
    held = large.select("doc_id", "band", "held").dropDuplicates(["doc_id", "band"])
    last = _tile_rows(asking.union(asked).join(held, ["doc_id", "band"]), F.col("part"), F.col("other"), F.col("asked"), "cluster")
    return components(links.union(written(_tile_links(last, percent, exact), "outside_links")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return similar_documents(documents(spark, data_dir, "doc_id", "text"), width=3, percent=90)
