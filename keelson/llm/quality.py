"""A quality score for documents: kernel ridge regression on text statistics.

Each text becomes a few statistics of its characters and words. Random Fourier
features approximate a Gaussian kernel over them, so a kernel regression is a
linear one. Its normal equations are summed partition by partition on all labelled
rows, solved once, and the scores are calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches
from keelson.llm.components import saved
from keelson.llm.words import located_words, text_bytes
from keelson.operators.workers import ship_package

FEATURES = 192
WIDTH = 0.35
RIDGE = 1e-3
BINS = 500
LAGS = 4
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r\n", "line": b"\n",
          "stop": b".,;:?'\"()-", "bar": b"|"}


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: size, shares of kinds of characters, word length, repetition; each about 0 to 1."""
    plain = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = text_bytes(texts)
    words, starts, ends = located_words(data, offsets)
    _, bounds, raw = plain.buffers()
    at = np.frombuffer(bounds, np.int64)[plain.offset : plain.offset + len(plain) + 1]
    raw = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    size = np.maximum(np.diff(at), 1)

    def share(hit: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(hit, dtype=np.int64)))
        return np.sqrt((sums[bounds[1:]] - sums[bounds[:-1]]) / of)

    columns = [np.log1p(np.diff(at)) / 12]
    other = np.ones(256, bool)
    other[128:] = False
    other[[*range(97, 123)]] = False
    for letters in _KINDS.values():
        kind = np.zeros(256, bool)
        kind[list(letters)] = True
        other &= ~kind
        columns.append(share(kind[raw], at, size))
    columns.append(share(other[raw], at, size))
    count = np.maximum(np.diff(words.offsets), 1)
    length = np.concatenate(([0], np.cumsum(ends - starts)))
    columns.append((length[words.offsets[1:]] - length[words.offsets[:-1]]) / count / 20)
    for lag in range(1, LAGS + 1):
        again = np.zeros(len(words.hashes), bool)
        again[lag:] = words.hashes[lag:] == words.hashes[:-lag]
        columns.append(share(again, words.offsets, count))
    # Distinct words among up to 64 cells: low where a text says little, whatever its length.
    cells = np.unique(words.rows() << 6 | (words.hashes >> np.uint64(58)).astype(np.int64))
    columns.append(np.bincount(cells >> 6, minlength=len(count)) / np.minimum(count, 64))
    return np.stack(columns, axis=1)


def kernel_features(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel of width ``WIDTH``, and a constant."""
    draw = np.random.default_rng(6)
    turns = draw.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
    shift = draw.random(FEATURES) * 2 * np.pi
    waves = np.cos(stats @ turns + shift) * np.sqrt(2 / FEATURES)
    return np.hstack((waves, np.ones((len(stats), 1))))


class Model(NamedTuple):
    """Ridge weights, and the calibration curve from raw values to probabilities."""

    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = kernel_features(stats) @ self.weights
        return np.interp(raw, self.values, self.chances) if len(self.values) else np.full(len(stats), 0.5)


def isotonic(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence to ``means`` by weighted squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for n, mean in zip(counts.tolist(), means.tolist(), strict=True):
        pools.append([n, mean, 1])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            m, other, k = pools.pop()
            n0, mean0, k0 = pools[-1]
            pools[-1] = [n0 + m, (n0 * mean0 + m * other) / (n0 + m), k0 + k]
    return np.repeat([p[1] for p in pools], [int(p[2]) for p in pools])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def fit(labelled: DataFrame) -> Model:
    """Train on all rows of ``labelled(stats, label)``, ``label`` 0 or 1; no rows give a constant 0.5."""
    ship_package(labelled.sparkSession)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = kernel_features(_matrix(batch.column("stats")))
                total = total + x.T @ np.column_stack((x, batch.column("label").to_numpy(zero_copy_only=False)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": [r.tobytes() for r in total]})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(s) for batch in batches for s in batch.column("sums").to_pylist())
        yield pa.RecordBatch.from_pydict({"row": pa.array([key[0].as_py()], pa.int32()), "sums": [total.tobytes()]})

    schema = "row int, sums binary"
    rows = labelled.mapInArrow(equations, schema).groupBy("row").applyInArrow(add, schema).collect()
    if not rows:
        return Model(np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))
    sums = np.stack([np.frombuffer(r.sums) for r in sorted(rows, key=lambda r: r.row)])
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * sums[-1, -2] * np.eye(len(sums)), sums[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = kernel_features(_matrix(batch.column("stats"))) @ weights
                yield pa.RecordBatch.from_pydict({"value": values, "label": batch.column("label").cast(pa.int32())})

    bins = labelled.mapInArrow(raw, "value double, label int").groupBy(F.round(F.col("value") * BINS).alias("bin"))
    curve = sorted(bins.agg(F.count("*").alias("n"), F.avg("label").alias("mean"), F.avg("value").alias("value")).collect(), key=lambda r: r.bin)
    counts, means, values = (np.array([r[c] for r in curve], float) for c in ("n", "mean", "value"))
    return Model(weights, values, isotonic(counts, means))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: how likely its label is 1, from 0 to 1.

    Learns from ``labels(doc_id, label)``; rows with a null are left out, and
    a document labelled twice counts twice. A null text is scored as an empty one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = statistics(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, stats.size + 1, stats.shape[1]), pa.int32()), pa.array(stats.ravel()))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "stats": lists})

    measured = saved(map_batches(docs.select("doc_id", "text"), "text", measure, f"doc_id {id_type}, stats array<double>"))
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    model = fit(saved(measured.join(known, "doc_id").select("stats", "label")))
    out = f"doc_id {id_type}, score double"
    schema = arrow_schema(out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.score(_matrix(batch.column("stats"))))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], schema=schema)

    return measured.mapInArrow(score, out)
