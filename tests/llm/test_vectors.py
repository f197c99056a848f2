"""Vector codes against an exhaustive version in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np

from keelson.llm import vector_codes
from keelson.llm.queries import vector_codes_by_label


def plain_codes(rows):
    """Codes, errors and codebooks of ``(id, vector)`` rows, every entry tried for every part."""
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 16
    parts = [[v[p * size : (p + 1) * size] for _, v in kept] for p in range(16)]
    books = [list(column[:64]) for column in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for column, book in zip(parts, books):
            groups = {}
            for x in column:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            for i, members in groups.items():
                book[i] = [sum(c) // len(members) for c in zip(*members)]
    found = {}
    for n, (i, _) in enumerate(kept):
        best = [nearest(column[n], book) for column, book in zip(parts, books)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best))
    return found, books


def vectors(n, seed, size=32):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([rng.gauss(0, 0.2), 0.0, 0.25]) for _ in range(size)]) for i in range(n)]
    rows[3] = (3, None)
    rows[5] = (5, [None] + rows[5][1][1:])
    rows[7] = (7, [math.nan] + rows[7][1][1:])
    rows[8] = (8, [-math.inf] + rows[8][1][1:])
    rows[20] = (20, rows[10][1])
    rows[21] = (21, [30.0] * size)
    return rows


def test_codes_equal_exhaustive_search(spark, tmp_path):
    rows = vectors(400, 4)
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 2) for i, v in rows], "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = {r.vec_id: r.embedding for r in table.collect()}
    expected, _ = plain_codes(stored.items())
    got = vector_codes_by_label(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == expected
    labels = {i: None if i % 3 else i % 2 for i, _ in rows}
    sums = {}
    for i, (_, error) in expected.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)


def test_sliced_search_finds_the_lowest_nearest_entry():
    rng = np.random.default_rng(1)
    for entries, spread in ((1, 5), (7, 3), (64, 4), (64, 4000)):
        book = rng.integers(-spread, spread, (entries, 4))
        parts = rng.integers(-3 * spread, 3 * spread, (500, 4))
        distance = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        index, error = vector_codes.Codebook(book).nearest(parts)
        assert (index == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<double>, Code string, extra int"
    empty = spark.createDataFrame([], schema)
    assert vector_codes.fit_codebooks(empty) == []
    assert vector_codes.encode_vectors(empty, []).collect() == []
    rows = [(1, [0.5] * 20, "x", 1), (1, [0.5] * 20, "x", 1), (None, [1e300] * 20, None, None), (2, [], "y", 2), (3, [0.1] * 7, "z", 3)]
    table = spark.createDataFrame(rows, schema)
    books = vector_codes.fit_codebooks(table)
    coded = vector_codes.encode_vectors(table, books)
    assert coded.columns == ["vec_id", "extra", "code", "error"]
    assert sorted((r.extra or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 0)]
