"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from keelson.llm import spelling
from keelson.llm.queries import spelling_variants


def edited(word):
    """All words one deletion away, and patterns that words one replacement away share."""
    return {word[:i] + word[i + 1 :] for i in range(len(word))}, {word[:i] + "\0" + word[i + 1 :] for i in range(len(word))}


def near(a, b):
    (less, same), (b_less, b_same) = edited(a), edited(b)
    return a != b and (b in less or a in b_less or bool(same & b_same))


def plain_variants(counts):
    rows = {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(w, v))
        best = others[0] if others and -others[0][0] >= 2 * n else None
        rows[w] = [best and best[1], w, n, len(others), best and -best[0]]
    for w, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


def some_words(n, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé×") for _ in range(rng.randint(3, 7))) for _ in range(n)}
    return {w: rng.choice([3, 3, 5, 6, 12, 30, 100]) for w in words} | {"listen": 9, "silent": 9, "x" * 300: 3, "x" * 299: 6, "": 1}


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 10])
def test_variants_equal_comparing_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    counts = some_words(500, 2)
    words = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(words).collect()}
    assert got == plain_variants(counts)


def test_words_of_documents(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["Harbour", "harbor", "straße", "ÉCOLE", "sailing", "sailings", "of", "nigh×t", "keeper"]
    texts = [" ".join(rng.choices(vocabulary, k=150)) + "," for _ in range(40)] + [None, "", "12 %"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word if h % 97 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert len(kept) > 7
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark, str(tmp_path)).collect()}
    assert got == plain_variants(kept)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n int")).collect() == []
