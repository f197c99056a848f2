"""Near-duplicate documents by weighted minimum hashing.

Texts are compared as weighted sets of five-word shingles, each weighing its
count in the text times a smoothed inverse document frequency. Improved consistent
weighted sampling draws ``BANDS`` x ``ROWS`` samples from each set; two sets
draw the same sample with the probability of their weighted Jaccard
similarity. Texts that agree in all samples of a band meet in a bucket, and
every link found there is verified by the exact similarity.

Equal texts are one node throughout, so copies cost nothing. The texts of a bucket
are compared exhaustively, in blocks of bounded size. A larger bucket is dealt at
random over several blocks, and three of its texts go into every block: the one
that shares most buckets with others, which is often what the others were copied from,
and one of each of two random groups. Such buckets are dealt anew, turn by turn, until a
turn links nothing new. That joins large groups at a cost that follows the number of texts.

Two texts that are alike only to each other seldom meet that way. So the texts of large
buckets that are still in different groups are then joined by prefix filtering: with all
shingles in one order, rare ones first, two similar texts have their first common
shingle near the start of both. Every pair that this allows is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import map_batches
from keelson.llm.components import components, saved
from keelson.llm.frequent import Frequent, cell_counts, cell_of, frequent_items
from keelson.llm.words import BASE, Items, distinct, shingles, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
# What one block of a bucket holds: texts, and bytes of text.
BLOCK_TEXTS = 256
BLOCK_BYTES = 8 << 20
# Shingles that are compared at once within a block.
COLUMNS = 4096
# Shingles in fewer documents than this share count as equally rare.
RARE = 0.01
RARE_WEIGHT = 1.5
# Rounding that sums of weights may have.
SLACK = 1e-6


def text_shingles(texts: pa.Array) -> tuple[Items, np.ndarray]:
    """Distinct five-word shingles of each text, and their counts."""
    return distinct(shingles(word_hashes(texts), SHINGLE))


def _distinct_shingles(texts: pa.Array) -> Items:
    return text_shingles(texts)[0]


def weights(hashes: np.ndarray, counts: np.ndarray, common: Frequent) -> np.ndarray:
    """Term frequency times smoothed IDF: 1 for a shingle in every document, up to ``RARE_WEIGHT``."""
    idf = np.full(len(hashes), RARE_WEIGHT)
    if len(common.hashes):
        at = np.searchsorted(common.hashes, hashes).clip(max=len(common.hashes) - 1)
        hit = common.hashes[at] == hashes
        share = common.documents[at[hit]] / common.total
        idf[hit] = 1 + (RARE_WEIGHT - 1) * np.log(1 / share) / math.log(1 / RARE)
    return counts * idf


class Sampler:
    """Consistent weighted samples; the random variates of a shingle come from tables by its hash."""

    def __init__(self) -> None:
        draw = np.random.default_rng(20)
        size = 1 << 16
        self.r = draw.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, size)).astype(np.float32)
        self.beta = draw.random(size, np.float32)

    def bands(self, items: Items, weight: np.ndarray) -> np.ndarray:
        """One 64-bit key per band for each text with shingles; 0 for the others."""
        filled = np.flatnonzero(np.diff(items.offsets))
        first = items.offsets[filled]
        out = np.zeros((len(items.offsets) - 1, BANDS), np.uint64)
        if not len(first):
            return out
        log_weight = np.log(weight).astype(np.float32)
        for band in range(BANDS):
            key = np.full(len(filled), band + 1, np.uint64)
            for row in range(ROWS):
                turn = (2 * (band * ROWS + row) + 1) * 0x9E3779B97F4A7C15 % (1 << 64)
                spun = items.hashes * np.uint64(turn)
                at = (spun >> np.uint64(48)).astype(np.int64)
                r, beta = self.r[at], self.beta[at]
                step = np.floor(log_weight / r + beta)
                value = self.log_c[at] - r * (step + 1 - beta)
                bits = value.view(np.uint32)
                # Float bits in an order that unsigned integers keep.
                ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
                name = ((spun >> np.uint64(8)) + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
                least = np.minimum.reduceat(ordered << np.uint64(32) | name, first)
                key = (key ^ (least & np.uint64(0xFFFFFFFF))) * np.uint64(0xD6E8FEB86659FD93)
                key ^= key >> np.uint64(32)
            out[filled, band] = key
        return out


def single_items(items: Items, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes where a shingle that occurs k times is k items, and the place of each one's shingle.

    The lesser of two counts is then what both texts hold.
    """
    at = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    return items.hashes[at] + nth.astype(np.uint64) * np.uint64(BASE), at


def prefixes(texts: pa.Array, common: Frequent, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash, weight before it and weight of the text, for the items that can be the first one shared with a similar text.

    Items stand in the order of ``held``, the document counts by cell. Those that only one text holds are left out.
    """
    items, counts = text_shingles(texts)
    hashes, at = single_items(items, counts)
    rows = items.rows()[at]
    weight = weights(items.hashes, np.ones(len(counts)), common)[at]
    texts_with = held[cell_of(items.hashes)][at]
    order = np.lexsort((hashes, texts_with, rows))
    hashes, rows, weight, texts_with = hashes[order], rows[order], weight[order], texts_with[order]
    total = np.bincount(rows, weight, len(texts))
    sums = np.cumsum(weight) - weight
    before = sums - sums[np.searchsorted(rows, rows)]
    kept = (before <= (1 - SIMILARITY) * total[rows] + SLACK) & (texts_with > 1)
    return rows[kept], hashes[kept], before[kept], total[rows[kept]]


def similarities(texts: pa.Array, common: Frequent) -> np.ndarray:
    """Exact weighted Jaccard similarity of every two of ``texts``; 0 for texts without words."""
    items, counts = text_shingles(texts)
    n = len(texts)
    hashes, at = single_items(items, counts)
    rows = items.rows()[at]
    weight = weights(items.hashes, np.ones(len(counts)), common)[at]
    total = np.bincount(rows, weight, n)
    order = np.argsort(hashes, kind="stable")
    hashes, rows, weight = hashes[order], rows[order], weight[order]
    again = hashes[1:] == hashes[:-1]
    held_twice = np.append(again, False) | np.insert(again, 0, False)[: len(hashes)]
    hashes, rows, weight = hashes[held_twice], rows[held_twice], weight[held_twice]
    column = np.cumsum(np.append(0, hashes[1:] != hashes[:-1]))[: len(hashes)]
    shared = np.zeros((n, n))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        holds = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - first)))
        holds[rows[part], column[part] - first] = 1
        weighted = holds.copy()
        weighted[rows[part], column[part] - first] = weight[part]
        shared += weighted @ holds.T
    # Shingles that only one text holds were left out above.
    np.fill_diagonal(shared, total)
    either = total[:, None] + total[None] - shared
    return np.divide(shared, either, out=np.zeros((n, n)), where=either > 0)


def merged_roots(texts: pa.Array, roots: pa.Array, common: Frequent) -> tuple[pa.Array, pa.Array]:
    """Groups that similar texts join: each such root, and the root of the group that it joins."""
    coded = roots.dictionary_encode()
    group = coded.indices.to_numpy()
    into = np.arange(len(coded.dictionary))
    if len(into) > 1:
        alike = similarities(texts, common) >= SIMILARITY - 1e-12
        while True:
            near = np.where(alike, into[group], len(into)).min(axis=1)
            lower = into.copy()
            np.minimum.at(lower, group, near)
            np.minimum.at(lower, into[group], near)
            lower = lower[lower]
            if (lower == into).all():
                break
            into = lower
    moved = np.flatnonzero(into != np.arange(len(into)))
    return coded.dictionary.take(pa.array(moved)), coded.dictionary.take(pa.array(into[moved]))


def _nodes(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("node"))


def _buckets(members: DataFrame) -> DataFrame:
    """``(key, blocks)`` of the buckets with several texts; of buckets with the same texts, one is left."""
    held = members.groupBy("key").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("bytes"),
        F.min("node").alias("low"),
        F.max("node").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("mark"),
    )
    one = held.where("n > 1").groupBy("n", "bytes", "low", "high", "mark").agg(F.min("key").alias("key"))
    return one.select("key", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES, F.lit(1))).cast("int").alias("blocks"))


def _dealt(members: DataFrame, large: DataFrame, turn: int) -> DataFrame:
    """``(key, block, node, root)``: ``members`` dealt over their buckets' blocks, with the leads of ``large`` buckets in each."""
    seed = F.lit(turn)
    drawn = F.struct(F.xxhash64("root", seed).alias("order"), F.xxhash64("node", seed).alias("place"), "node", "root")
    leads = large.groupBy("key").agg(
        F.first("blocks").alias("blocks"),
        F.max(F.struct("met", F.lit(0).alias("place"), "node", "root")).alias("central"),
        F.min(drawn).alias("one"),
        F.max(drawn).alias("other"),
    )
    leads = leads.where("one.root != other.root")
    lead = F.explode(F.array(*(F.struct(f"{c}.node", f"{c}.root") for c in ("central", "one", "other")))).alias("lead")
    leads = leads.select("key", "blocks", lead).select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "lead.*")
    block = F.pmod(F.xxhash64("node", "key", seed), "blocks").cast("int").alias("block")
    return members.select("key", block, "node", "root").union(leads).distinct()


def _merges(dealt: DataFrame, texts: DataFrame, common) -> DataFrame:
    """``(a, b)``: roots of groups that similar texts of a block join."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).combine_chunks()
        text, root = (block.column(c).combine_chunks() for c in ("text", "root"))
        a, b = merged_roots(text, root, common.value)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return dealt.join(texts, "node").select("key", "block", "root", "text").groupBy("key", "block").applyInArrow(compare, "a binary, b binary")


def _pairs_left(rest: DataFrame, texts: DataFrame, common) -> DataFrame:
    """``(key, block, node, root)``: blocks in which all similar texts of ``rest(node, root)`` with different roots meet."""
    rows = saved(rest.join(texts, "node").select("node", "root", "text"))
    held = rows.sparkSession.sparkContext.broadcast(cell_counts(rows, "text", _distinct_shingles)[0])

    def first_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        at, hashes, before, total = prefixes(batch.column("text"), common.value, held.value)
        node, root = (batch.column(c).take(pa.array(at)) for c in ("node", "root"))
        return pa.RecordBatch.from_pydict({"item": hashes.view(np.int64), "node": node, "root": root, "before": before, "total": total})

    items = saved(map_batches(rows, "text", first_items, "item long, node binary, root binary, before double, total double"))
    mixed = items.groupBy("item").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    items = saved(items.join(mixed.select("item"), "item"))
    # The smaller text's first common item lies within this part of it, which few texts with a hot item meet.
    starting = items.where(F.col("before") <= (1 - SIMILARITY) / (1 + SIMILARITY) * F.col("total") + SLACK)
    # Groups are paired first, so a large group's texts never meet each other.
    held_by = items.select("item", F.col("root").alias("other")).distinct()
    others = saved(starting.select("item", "root").distinct().join(held_by, "item").where("root != other"))
    a = starting.join(others, ["item", "root"]).alias("a")
    b = items.alias("b")
    # What two texts share lies behind their first common item in both, and makes up this part of both together.
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("a.total") + F.col("b.total")) - SLACK
    behind = F.least(F.col("a.total") - F.col("a.before"), F.col("b.total") - F.col("b.before"))
    smaller = F.struct("a.total", "a.node") < F.struct("b.total", "b.node")
    alike = (F.col("a.item") == F.col("b.item")) & (F.col("a.other") == F.col("b.root")) & smaller & (behind >= least)
    pairs = a.join(b, alike).select(F.col("a.node").alias("key"), F.col("a.root").alias("own"), "b.node", "b.root")
    pairs = saved(pairs.distinct())
    sizes = pairs.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    dealt = pairs.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    centres = dealt.select("key", "block", F.col("key").alias("node"), F.col("own").alias("root")).distinct()
    return dealt.select("key", "block", "node", "root").union(centres)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(node, group_id)`` for every distinct text of ``docs(doc_id, text)``.

    ``node`` is the text's MD5 digest and ``group_id`` the least ``doc_id`` of
    all documents connected to it by links of similarity 0.8 or more. Texts
    without words, null ones included, are alike only when equal.
    """
    rows = _nodes(docs)
    common = docs.sparkSession.sparkContext.broadcast(frequent_items(rows, "text", _distinct_shingles, RARE))
    samplers: list[Sampler] = []

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not samplers:
            samplers.append(Sampler())
        items, counts = text_shingles(batch.column("text"))
        keys = samplers[0].bands(items, weights(items.hashes, counts, common.value)).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
        size = pc.binary_length(batch.column("text")).cast(pa.int64())
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "node": batch.column("node"), "size": size, "keys": lists})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sampled = saved(map_batches(rows, "text", sample, f"doc_id {id_type}, node binary, size long, keys array<bigint>"))
    classes = sampled.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    members = saved(sampled.select("node", "size", F.explode("keys").alias("key")).where("key != 0").distinct())
    members = saved(members.join(_buckets(members), "key").select("key", "blocks", "node"))
    met = members.select("node").distinct().join(classes, "node")
    same_row = (rows["node"] == met["node"]) & rows["doc_id"].eqNullSafe(met["least_id"])
    texts = saved(rows.join(met, same_row).select(rows["node"], "text").dropDuplicates(["node"]))

    large = members.where("blocks > 1")
    central = large.groupBy("node").agg(F.sum("blocks").alias("met"))
    large = saved(large.join(central, "node"))
    start = _dealt(members.withColumn("root", F.col("node")), large.withColumn("root", F.col("node")), 0)
    links, turn = saved(_merges(start, texts, common)), 0
    roots = components(links)
    while not large.isEmpty():
        turn += 1
        held = saved(large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        several = held.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        found = saved(_merges(_dealt(held.join(several, "key", "left_semi"), held, turn), texts, common))
        if found.isEmpty():
            rest = held.join(several, "key", "left_semi").select("node", "root").distinct()
            found = saved(_merges(_pairs_left(rest, texts, common), texts, common))
            if not found.isEmpty():
                roots = components(links.union(found))
            break
        links = links.union(found)
        roots = components(links)
    named = classes.join(roots, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("least_id").alias("group_id"))
    return saved(named.join(least, "root").select("node", "group_id"))


def group_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, group_id)`` for every row: documents of one group are near duplicates of each other."""
    groups = near_duplicate_groups(docs)
    return _nodes(docs).drop("text").join(groups, "node").select("doc_id", "group_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group left: the one with the least ``doc_id``.

    Repeated rows of it leave one row. Where one id belongs to several texts
    of a group, each of these texts leaves one.
    """
    groups = near_duplicate_groups(docs).withColumnsRenamed({"node": "__node", "group_id": "__group"})
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.withColumn("__digest", digest)
    first = (rows["__digest"] == groups["__node"]) & rows["doc_id"].eqNullSafe(groups["__group"])
    return rows.join(groups, first).dropDuplicates(["__node"]).select(*docs.columns)
