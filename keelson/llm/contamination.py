"""Benchmark items that recur inside documents.

A SimHash fingerprint is made of every benchmark item and of item-sized windows
all along each document. A window is a candidate when its fingerprint is
within ``RADIUS`` bits of an item's. A multi-index finds these: two
fingerprints that close differ by at most ``RADIUS // 8`` bits in one of their
eight bytes, so a table per byte names every item that can match. Each
candidate is then verified by exact weighted Jaccard similarity of five-word
shingles, over all alignments up to the next window.

Window counters for eight bits are packed into one integer, so a fingerprint is
a difference of running sums and costs the same for any window size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches
from keelson.llm.words import Items, shingles, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
# Items looked for in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 20_000
# Byte counters hold windows of up to 127 words; longer items are found by parts of this size.
PART = 96
# A shingle of one item only weighs this much, one that very many items share weighs 1.
OWN_WEIGHT = 1.5
ONES = np.uint64(0x0101010101010101)
GATHER = np.uint64(0x0102040810204080)
_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)


def running_counts(hashes: np.ndarray) -> np.ndarray:
    """For each byte of a hash, running sums of its eight bits, packed one byte each."""
    parts = hashes.view(np.uint8).reshape(-1, 8)
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for lane in range(8):
        np.cumsum(_SPREAD[parts[:, lane]], out=sums[lane, 1:], dtype=np.uint64)
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of each window: a bit is set where more than half of the words have it."""
    ends = starts + sizes
    bias = (127 - sizes // 2).astype(np.uint64) * ONES
    out = np.empty((len(starts), 8), np.uint8)
    for lane in range(8):
        over = (sums[lane, ends] - sums[lane, starts] + bias) >> np.uint64(7) & ONES
        out[:, lane] = over * GATHER >> np.uint64(56)
    return out.view(np.uint64).ravel()


class Probe(NamedTuple):
    """An item, or a part of a long one, to look for with windows of its size."""

    item: int
    offset: int
    size: int
    fingerprint: int


class Benchmark:
    """The items' shingles, fingerprints by window size, and the tables of the multi-index."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        words = word_hashes(texts)
        runs = shingles(words, SHINGLE)
        self.counts = np.diff(words.offsets)
        self.shingles = [runs.hashes[a:b] for a, b in zip(runs.offsets, runs.offsets[1:], strict=False)]
        # A shingle that several items share says less about each, but an edited copy must still count as one.
        unique, held = np.unique(np.concatenate([np.unique(s) for s in self.shingles] or [runs.hashes]), return_counts=True)
        self.weight = dict(zip(unique.tolist(), (1 + (OWN_WEIGHT - 1) / held).tolist(), strict=True))
        sums = running_counts(words.hashes)
        probes = []
        for item, (start, count) in enumerate(zip(words.offsets.tolist(), self.counts.tolist(), strict=False)):
            cuts = math.ceil(count / PART)
            for cut in range(cuts):
                low, high = cut * count // cuts, (cut + 1) * count // cuts
                print_ = fingerprints(sums, np.array([start + low]), np.array([high - low]))
                probes.append(Probe(item, low, high - low, int(print_[0])))
        self.groups: list[tuple[int, list[Probe], np.ndarray]] = []
        probes.sort(key=lambda p: p.size)
        while probes:
            # Items up to an eighth longer than the shortest share its windows.
            group = [p for p in probes[:64] if p.size <= max(probes[0].size + 1, probes[0].size * 1.125)]
            probes = probes[len(group) :]
            self.groups.append((group[len(group) // 2].size, group, self._near(group)))

    @staticmethod
    def _near(group: list[Probe]) -> np.ndarray:
        """For each byte of a fingerprint and each value, the probes (as bits) that it may match."""
        values = np.arange(256, dtype=np.uint8)
        table = np.zeros((8, 256), np.uint64)
        for i, probe in enumerate(group):
            own = np.frombuffer(probe.fingerprint.to_bytes(8, "little"), np.uint8)
            close = np.bitwise_count(own[:, None] ^ values) <= RADIUS // 8
            table |= close.astype(np.uint64) << np.uint64(i)
        return table

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Exact weighted Jaccard similarity of an item and a run of shingles.

        Shingles that no item has weigh as much as the item's own do on average.
        """
        (a, n), (b, m) = (np.unique(x, return_counts=True) for x in (self.shingles[item], window))
        both, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        own = self._weight(a, n, 0.0)
        shared = self._weight(both, np.minimum(n[at], m[to]), 0.0)
        return shared / (own + self._weight(b, m, own / n.sum()) - shared)

    def _weight(self, hashes: np.ndarray, counts: np.ndarray, unknown: float) -> float:
        return sum(self.weight.get(h, unknown) * n for h, n in zip(hashes.tolist(), counts.tolist(), strict=True))

    def find(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word for each ``(text, item)`` that reaches ``SIMILARITY``."""
        words = word_hashes(texts)
        found: dict[tuple[int, int], tuple[float, int]] = {}
        if not len(words.hashes):
            return found
        runs, sums, counts = shingles(words, SHINGLE), running_counts(words.hashes), np.diff(words.offsets)
        for size, group, near in self.groups:
            step = max(1, size // 8)
            some = np.flatnonzero(counts >= SIMILARITY * size - 1)
            extra = np.maximum(counts[some] - size, 0)
            each = -(-extra // step) + 1
            turn = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            rows = np.repeat(some, each)
            starts = words.offsets[rows] + np.minimum(turn * step, np.repeat(extra, each))
            prints = fingerprints(sums, starts, np.minimum(size, counts[rows]))
            lanes = prints.view(np.uint8).reshape(-1, 8)
            maybe = near[0][lanes[:, 0]]
            for lane in range(1, 8):
                maybe |= near[lane][lanes[:, lane]]
            for i, probe in enumerate(group):
                at = np.flatnonzero(maybe & np.uint64(1 << i))
                at = at[np.bitwise_count(prints[at] ^ np.uint64(probe.fingerprint)) <= RADIUS]
                if len(at):
                    self._verify(probe, step, rows[at], starts[at] - words.offsets[rows[at]], runs, found)
        return found

    def _verify(self, probe: Probe, step: int, rows: np.ndarray, starts: np.ndarray, runs: Items, found: dict) -> None:
        own = np.sort(self.shingles[probe.item])
        length, first, last = len(own), runs.offsets[rows], runs.offsets[rows + 1]
        low = np.clip(first + starts - probe.offset - step, first, last)
        high = np.clip(first + starts - probe.offset + step + length, low, last)
        # Fewer common shingles than this cannot make the similarity, at any alignment.
        span = np.arange(length + 2 * step)
        for cut in range(0, len(rows), 4096):
            part = slice(cut, cut + 4096)
            at = low[part, None] + span
            inside = at < high[part, None]
            h = runs.hashes[np.minimum(at, len(runs.hashes) - 1)]
            hit = (own[np.searchsorted(own, h).clip(max=length - 1)] == h) & inside
            for k in np.flatnonzero(hit.sum(axis=1) >= SIMILARITY * len(np.unique(own)) * 0.5) + cut:
                key = (int(rows[k]), probe.item)
                for start in range(low[k], max(low[k] + 1, min(high[k], low[k] + 2 * step + 1))):
                    window = runs.hashes[start : min(start + length, last[k])]
                    alike = self.similarity(probe.item, window) if len(window) else 0.0
                    if alike >= SIMILARITY and alike > found.get(key, (0.0, 0))[0]:
                        found[key] = (alike, int(start - first[k]))


def _joined(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word)`` for every document that holds a benchmark item.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``. One row per
    row of ``docs`` and item, with the best place. Texts without words, null ones
    included, match nothing. Items of fewer than five words count as one shingle.
    """
    types = {"doc_id": docs.schema["doc_id"].dataType, "item_id": benchmark.schema["item_id"].dataType}
    out = ", ".join(f"{n} {t.simpleString()}" for n, t in types.items()) + ", similarity double, start_word int"
    schema = arrow_schema(out)
    rows = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("text is not null").dropDuplicates()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))

    def matches(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(part)
        held: list[Benchmark] = []

        def match(batch: pa.RecordBatch) -> pa.RecordBatch:
            if not held:
                held.append(Benchmark(*(_joined(c) for c in shared.value.columns)))
            found = held[0].find(batch.column("text"))
            pairs = list(found)
            return pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([d for d, _ in pairs], pa.int64())),
                    held[0].ids.take(pa.array([i for _, i in pairs], pa.int64())),
                    pa.array([s for s, _ in found.values()], pa.float64()),
                    pa.array([w for _, w in found.values()], pa.int32()),
                ],
                schema=schema,
            )

        return map_batches(rows, "text", match, out)

    result = matches(0)
    for number in range(1, passes):
        result = result.union(matches(number))
    return result
