"""I-Match fingerprints of documents over randomised lexicon subsets.

The lexicon is every term whose inverse document frequency lies in a band:
very common words say little and very rare ones are often slips. From it,
``FAMILIES`` families of ``LEVELS`` random subsets are drawn, each subset half as
large as the one before and within it. A fingerprint holds one hash for every subset:
that of all the text's distinct terms which the subset has.

Texts that share nearly all terms agree in large subsets, others only in small
ones. Two texts are compared, in each family, in the smallest subset that has a
term of either. They agree there about as often as they share a term, for texts
of any length.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches, pieces
from keelson.llm.frequent import frequent_items
from keelson.llm.words import Items, distinct, mixed, word_hashes
from keelson.operators.workers import ship_package

FAMILIES, LEVELS = 48, 10
# The band: terms in 1 of 500 to 1 of 8 documents.
LEAST_IDF, MOST_IDF = math.log(8), math.log(500)


def terms(texts: pa.Array) -> Items:
    """Distinct word hashes of each text."""
    return distinct(word_hashes(texts))[0]


def _draws(hashes: np.ndarray, family: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(family * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(32)).astype(np.uint32)


def _levels(hashes: np.ndarray, family: int) -> np.ndarray:
    """The smallest subset of a family that has each term; larger ones have it as well."""
    return np.minimum(32 - np.frexp(_draws(hashes, family).astype(np.float64))[1], LEVELS - 1).astype(np.int64)


def _values(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each term's hash, as numbers of which a float adds up millions without rounding."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64)


class Lexicon:
    """The terms of the band, with their place in every family of subsets."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.values = _values(self.hashes)
        self.levels = [_levels(self.hashes, f).astype(np.int8) for f in range(FAMILIES)]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Hashes by text, family and subset; 0 where a subset has no term of the text."""
        words = word_hashes(texts)
        rows = words.rows()
        near = np.flatnonzero(self.maybe[words.hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, words.hashes[near])
        hit = at < len(self.hashes)
        hit[hit] = self.hashes[at[hit]] == words.hashes[near][hit]
        found = np.unique(rows[near][hit] << 32 | at[hit])
        own, at = found >> 32, found & 0xFFFFFFFF
        # A text with no term in the band is told by all its words.
        rest = np.ones(len(texts), bool)
        rest[own] = False
        other = rest[rows]
        pairs = np.unique(np.stack((rows[other].astype(np.uint64), words.hashes[other])), axis=1)
        own = np.concatenate((own, pairs[0].astype(np.int64)))
        values = np.concatenate((self.values[at], _values(pairs[1])))
        out = np.zeros((len(texts), FAMILIES, LEVELS), np.uint16)
        for family in range(FAMILIES):
            level = np.concatenate((self.levels[family][at], _levels(pairs[1], family)))
            cells = np.bincount(own * LEVELS + level, values, len(texts) * LEVELS).reshape(-1, LEVELS)
            # A subset has the terms of all smaller ones.
            sums = cells[:, ::-1].cumsum(axis=1)[:, ::-1].astype(np.uint64)
            out[:, family] = np.where(sums > 0, np.maximum(mixed(sums) >> np.uint64(48), 1), 0)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of families in which each pair of fingerprints agrees, 0 to 1."""
    smallest = LEVELS - 1 - ((a != 0) | (b != 0))[:, :, ::-1].argmax(axis=2)[:, :, None]
    return (np.take_along_axis(a, smallest, 2) == np.take_along_axis(b, smallest, 2)).mean(axis=(1, 2))


def band_lexicon(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Hashes of the terms of ``docs`` in the band: at most 500 times a document's mean distinct terms."""
    found = frequent_items(docs, text, terms, math.exp(-MOST_IDF))
    return found.hashes[found.documents <= math.exp(-LEAST_IDF) * found.total]


def _spelled(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints.astype(">u2")]


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every whole text; equal texts have equal fingerprints."""
    shared = docs.sparkSession.sparkContext.broadcast(band_lexicon(docs, text))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = f"key {rows.schema['key'].dataType.simpleString()}, fingerprint string"
    schema = arrow_schema(out)
    held: list[Lexicon] = []

    def prints(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(Lexicon(shared.value))
        found = _spelled(held[0].fingerprints(batch.column("text")))
        return pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.string())], schema=schema)

    return map_batches(rows, "text", prints, out).withColumnRenamed("key", key)


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows ``(doc_id, text, guest)`` dealt by falling ``doc_id``, each partition sorted.

    The last row of a partition needs its successor, so the first row of the next
    partition comes along as a ``guest``; the overall first is the guest of the last.
    Cuts are quantiles of the ids, no more numbers than there are partitions.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    found = docs.agg(F.percentile_approx(place, [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(found or []))
    bounds = F.array(*(F.lit(c) for c in cuts)).cast("array<bigint>")
    part: Column = F.size(F.filter(bounds, lambda b: b < place))
    firsts = dict(docs.groupBy(part.alias("part")).agg(F.max(place)).collect())
    falling = sorted(firsts, reverse=True)
    before = {firsts[p]: falling[i - 1] for i, p in enumerate(falling)}
    host = F.lit(None).cast("int")
    if before:
        hosts = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        host = F.element_at(hosts, place)
    visits = F.filter(
        F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")), F.struct(host.alias("part"), F.lit(True).alias("guest"))),
        lambda v: v["part"].isNotNull(),
    )
    dealt = docs.select("doc_id", "text", F.explode(visits).alias("v")).select("doc_id", "text", "v.part", "v.guest")
    order = [F.col("guest"), F.col("doc_id").desc_nulls_last(), F.col("text")]
    return dealt.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions(*order).drop("part")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edited form has its last half replaced by the first half's length of the
    next document, by falling ``doc_id`` (after the last: the first). Rows with one
    id are taken by text; null ids come last; a null text is empty. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(band_lexicon(docs))
    out = (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    schema = arrow_schema(out)

    def compared(lexicon: Lexicon, rows: pa.RecordBatch) -> pa.RecordBatch:
        """All rows but the last, which is only the successor of the one before."""
        texts = rows.column("text").to_pylist()
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
        own = lexicon.fingerprints(rows.column("text"))
        changed = lexicon.fingerprints(pa.array(edited, pa.string()))
        columns = [
            rows.column("doc_id")[:-1],
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(_spelled(own[:-1]), pa.string()),
            pa.array(_spelled(changed), pa.string()),
            pa.array(likeness(own[:-1], changed)),
            pa.array(likeness(own[:-1], own[1:])),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, last = Lexicon(shared.value), None
        for batch in batches:
            for piece in pieces(batch, "text"):
                guests = int(np.count_nonzero(piece.column("guest").to_numpy(zero_copy_only=False)))
                # Of several rows with the same first id, the first guest is the successor.
                piece = piece.slice(0, piece.num_rows - guests + min(1, guests)).select(["doc_id", "text"])
                rows = pa.Table.from_batches([piece] if last is None else [last, piece]).combine_chunks().to_batches()[0]
                if rows.num_rows > 1:
                    yield compared(lexicon, rows)
                last = rows.slice(rows.num_rows - 1)
                if guests:
                    return

    return _in_order(docs).mapInArrow(run, out)
