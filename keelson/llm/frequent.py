"""Exact document counts of the frequent words or shingles of a corpus.

Rare items, nearly all of a vocabulary, are never shuffled. A first pass adds up
document counts in ``CELLS`` hash cells; an item in at least ``least`` of all
documents can only lie in a cell that reaches this sum. A second pass counts the
items of those cells exactly. No more than (mean distinct items of a document) /
``least`` items can be that frequent, so the result stays small at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import pieces
from keelson.llm.words import Items
from keelson.operators.workers import ship_package

CELLS = 1 << 20
SLICE = 1 << 14


class Frequent(NamedTuple):
    """Sorted ``hashes`` of the frequent items, the documents that hold each, and all documents."""

    hashes: np.ndarray
    documents: np.ndarray
    total: int


def cell_of(hashes: np.ndarray) -> np.ndarray:
    """The cell that counts each item."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def cell_counts(docs: DataFrame, text: str, items: Callable[[pa.Array], Items]) -> tuple[np.ndarray, int]:
    """For each cell the sum of its items' document counts, and the number of documents."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = items(piece.column("text"))
                sums += np.bincount(cell_of(found.hashes), minlength=CELLS)
                count += piece.num_rows
        if count:
            cuts = [sums[i : i + SLICE].astype("<i4").tobytes() for i in range(0, CELLS, SLICE)]
            yield pa.RecordBatch.from_pydict({"part": pa.array([*range(len(cuts)), -1], pa.int32()), "sums": [*cuts, count.to_bytes(8, "little")]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for sums in batch.column("sums").to_pylist():
                total = total + np.frombuffer(sums, "<i4" if key[0].as_py() >= 0 else "<i8").astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    summed = rows.mapInArrow(cells, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary")
    parts = {part: np.frombuffer(sums, "<i8") for part, sums in summed.collect()}
    total = int(parts.pop(-1)[0]) if parts else 0
    return np.concatenate([parts[i] for i in range(len(parts))] or [np.zeros(CELLS, np.int64)]), total


def frequent_items(docs: DataFrame, text: str, items: Callable[[pa.Array], Items], least: float) -> Frequent:
    """Items that occur in at least the share ``least`` of the rows of ``docs``.

    ``items`` gives the distinct hashes of each text of a batch. Null and empty
    texts count as documents; an empty table has no frequent item.
    """
    sums, total = cell_counts(docs, text, items)
    if not total:
        return Frequent(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    heavy = sums >= least * total
    rows = docs.select(F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(heavy))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for piece in pieces(batch, "text"):
                h = items(piece.column("text")).hashes
                found.append(h[wanted[cell_of(h)]])
            h, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": h.view(np.int64), "n": n.astype(np.int64)})

    counted = rows.mapInArrow(counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    result = counted.where(F.col("n") >= least * total).toArrow()
    h = result.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(h)
    return Frequent(h[order], result.column("n").to_numpy()[order], total)
