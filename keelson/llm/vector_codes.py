"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook.

Vectors become integers and are cut into equal parts; every part position has a
codebook of up to 64 entries, moved to the mean of their parts for some rounds.
The nearest entry is found by slicing: each coordinate's entries are sorted once,
with the set of the first ``i`` entries kept as a 64-bit mask for every ``i``. A
radius cuts a range from each coordinate; two masks give the set of entries in it,
and the sets of all coordinates are intersected. What is left holds every entry
within the radius, so the search ends as soon as the best of them is that near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keelson.llm.components import saved
from keelson.operators.workers import ship_package

PARTS = 16
ENTRIES = 64  # as many as a mask has bits
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 27  # keeps squared distances of long vectors within 64 bits
BLOCK = 1 << 13


class Codebook:
    """Entries of one part position, sliced by coordinate."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        none = np.zeros((1, entries.shape[1]), np.uint64)
        self.prefix = np.concatenate((none, np.bitwise_or.accumulate(bits, axis=0)))
        # About one entry lies this near if entries are spread evenly over their ranges.
        spread = (self.sorted[-1] - self.sorted[0]).max(initial=0)
        self.radius = int(spread * len(entries) ** (-1 / max(1, entries.shape[1])) / 2) + 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """The set of entries whose every coordinate is within ``radius`` of the part's."""
        found = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, side="right")
            found &= self.prefix[high, d] ^ self.prefix[low, d]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for every part, the lowest of equals, and its squared distance."""
        index = np.zeros(len(parts), np.int64)
        error = np.full(len(parts), np.iinfo(np.int64).max)
        radius = np.full(len(parts), self.radius, np.int64)
        open_rows = np.arange(len(parts))
        while len(open_rows):
            near = self.within(parts[open_rows], radius[open_rows])
            self._take_best(parts, open_rows, near, index, error)
            best = error[open_rows]
            far = best > radius[open_rows] ** 2
            # An entry outside the range may still beat one found in its corner, but
            # only within that one's distance.
            reach = np.ceil(np.sqrt(best[far].astype(float))).astype(np.int64) + 1
            open_rows, doubled = open_rows[far], radius[open_rows[far]] * 2
            radius[open_rows] = np.where(best[far] == np.iinfo(np.int64).max, doubled, reach)
        return index, error

    def _take_best(self, parts: np.ndarray, rows: np.ndarray, near: np.ndarray, index: np.ndarray, error: np.ndarray) -> None:
        error[rows] = np.iinfo(np.int64).max
        while True:
            some = near != 0
            rows, near = rows[some], near[some]
            if not len(rows):
                return
            lowest = near & (~near + np.uint64(1))
            entry = np.frexp(lowest.astype(float))[1] - 1
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = distance < error[rows]
            index[rows[better]], error[rows[better]] = entry[better], distance[better]
            near = near ^ lowest


def _usable(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with finite components only, all components scaled, and each row's first one."""
    filled = pc.fill_null(vectors, pa.scalar([], vectors.type))
    values = filled.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(filled).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    wrong = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    good = (wrong[starts[1:]] == wrong[starts[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.nan_to_num(np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)).astype(np.int64)
    return np.flatnonzero(good), scaled, starts


def _blocks(batch: pa.RecordBatch, column: str, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors of the usable rows; short vectors end in zeros."""
    rows, scaled, starts = _usable(batch.column(column))
    for i in range(0, len(rows), BLOCK):
        some = rows[i : i + BLOCK]
        lengths = starts[some + 1] - starts[some]
        at = np.arange(width)
        inside = at < lengths[:, None]
        vectors = np.zeros((len(some), width), np.int64)
        vectors[inside] = scaled[(starts[some][:, None] + at)[inside]]
        yield some, vectors


def _first_vectors(vectors: DataFrame, key: str, column: str) -> tuple[np.ndarray, int]:
    """The usable vectors of the least keys, and the width that holds all vectors in equal parts."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[tuple] = []
        longest = -1
        for batch in batches:
            rows, scaled, starts = _usable(batch.column("vector"))
            if not len(rows):
                continue
            longest = max(longest, int((starts[rows + 1] - starts[rows]).max()))
            keys = batch.column("key").take(pa.array(rows))
            order = pc.sort_indices(keys, null_placement="at_end").to_numpy()
            # Equal keys are ordered by their vectors, so all rows tied with the last place count.
            last = keys[int(order[min(ENTRIES, len(order)) - 1])]
            end = len(order) if not last.is_valid else min(len(order), int(pc.sum(pc.less_equal(keys, last)).as_py()))
            for i in order[:end]:
                key_value = keys[int(i)].as_py()
                cells = scaled[starts[rows[i]] : starts[rows[i] + 1]].tolist()
                least.append((key_value is None, key_value or 0, cells))
            least = sorted(least)[:ENTRIES]
        if least:
            columns = {
                "missing": pa.array([k[0] for k in least], pa.bool_()),
                "key": pa.array([k[1] for k in least], pa.int64()),
                "cells": pa.array([k[2] for k in least], pa.list_(pa.int64())),
                "longest": pa.array([longest] * len(least), pa.int32()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(column).alias("vector"))
    found = saved(rows.mapInArrow(first, "missing boolean, key long, cells array<long>, longest int"))
    longest = found.agg(F.max("longest")).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    least = found.orderBy("missing", "key", "cells").limit(ENTRIES).select("cells").collect()
    start = np.zeros((len(least), width), np.int64)
    for i, row in enumerate(least):
        start[i, : len(row.cells)] = row.cells
    return start, width


def _sums(vectors: DataFrame, column: str, books: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of each codebook, the sum of the parts nearest to it and their number."""
    size, entries = width // PARTS, len(books[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        total = np.zeros((PARTS, entries, size + 1), np.int64)
        for batch in batches:
            for _, cells in _blocks(batch, "vector", width):
                for p, book in enumerate(codebooks):
                    part = cells[:, p * size : (p + 1) * size]
                    index, _ = book.nearest(part)
                    np.add.at(total[p], index, np.column_stack((part, np.ones(len(part), np.int64))))
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "sums": [t.tobytes() for t in total]})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(entries * (size + 1), np.int64)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    schema = "part int, sums binary"
    rows = vectors.select(F.col(column).alias("vector")).mapInArrow(add_up, schema).groupBy("part").applyInArrow(merge, schema)
    total = np.stack([np.frombuffer(r.sums, np.int64).reshape(entries, size + 1) for r in sorted(rows.collect())])
    return total[..., :size], total[..., size]


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> list[np.ndarray]:
    """Integer codebooks of all part positions, from every usable vector; none if there is no such vector.

    They start as the parts of the vectors with the least keys. Each round
    adds up the parts nearest to every entry inside the tasks, so only sums move.
    """
    ship_package(vectors.sparkSession)
    start, width = _first_vectors(vectors, key, column)
    if not len(start):
        return []
    books = np.split(start, PARTS, axis=1)
    for _ in range(ROUNDS):
        sums, counts = _sums(vectors, column, books, width)
        books = [np.where(n[:, None] > 0, s // np.maximum(n, 1)[:, None], b) for s, n, b in zip(sums, counts, books)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], column: str = "embedding") -> DataFrame:
    """``vectors`` without ``column``, with ``code`` and ``error``, its squared distance from the vector.

    ``code`` has two hexadecimal digits for each part. Rows whose vector is null or
    holds a null, infinite or undefined component have no code and are left out. Repeated rows are
    kept. Vectors shorter than the codebooks end in zeros; components beyond 2^27 / 256
    count as that value. Columns already named like the new ones are replaced.
    """
    ship_package(vectors.sparkSession)
    keep = [f for f in vectors.schema.fields if f.name.lower() not in {column.lower(), "code", "error"}]
    schema = StructType([*keep, StructField("code", StringType()), StructField("error", LongType())])
    rows = vectors.select(*(F.col(f"`{f.name}`") for f in keep), F.col(column).alias("__vector"))
    if not books:
        return rows.where("false").select(*(f"`{f.name}`" for f in keep), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    width = sum(b.shape[1] for b in books)
    size = width // PARTS
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        for batch in batches:
            others = batch.select(range(len(keep)))
            for some, cells in _blocks(batch, "__vector", width):
                found = [book.nearest(cells[:, p * size : (p + 1) * size]) for p, book in enumerate(codebooks)]
                codes = digits[np.stack([index for index, _ in found], axis=1)]
                code = pa.array(np.ascontiguousarray(codes).view(f"<U{2 * PARTS}").ravel(), pa.string())
                error = pa.array(sum(distance for _, distance in found), pa.int64())
                taken = others.take(pa.array(some))
                yield pa.RecordBatch.from_arrays([*taken.columns, code, error], names=[*taken.schema.names, "code", "error"])

    return rows.mapInArrow(encode, schema)
