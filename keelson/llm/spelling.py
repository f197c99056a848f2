"""Words grouped with their spelling variants: words that differ by one letter.

Letters of a word are counted in a vector. Inserting or deleting a letter changes one
count by one, replacing one changes two: at most one count rises and one falls. Near words are thus
found by range searches in k-d trees over these vectors, one for each word length, which
skip every branch whose box lies further away; the order of letters is then checked.

The upper levels of a tree deal its words to cells, with boxes placed by a sample. A word is stored in
one cell and searched for in every cell that its range meets, so each task holds a cell,
and the sample changes the cells' sizes but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import saved
from keelson.operators.workers import ship_package

LETTERS = 32  # counts of a to z, and of all other characters in six groups
CELL_WORDS = 1 << 14
SAMPLE = 1 << 16
LEAF = 24
PAIRS = 1 << 18
FOUND = "word string, n_near long, near_n long, near string"


class Words(NamedTuple):
    """Words of one length: their letters, letter counts and occurrences."""

    text: np.ndarray
    letters: np.ndarray
    counts: np.ndarray
    n: np.ndarray

    def take(self, rows: np.ndarray) -> Words:
        return Words(*(column[rows] for column in self))


class Split(NamedTuple):
    """Cells of a tree: words with up to ``most`` of ``letter`` lie in ``low``, others in ``high``."""

    letter: int
    most: int
    low: Split | int
    high: Split | int


def words_of(texts: list[str], n: np.ndarray) -> Words:
    """``texts``, all of one length, with their letter counts."""
    text = np.array(texts, dtype=object)
    size = len(texts[0])
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), size)
    plain = (letters >= 97) & (letters < 123)
    place = np.where(plain, letters - np.uint32(97), 26 + letters % (LETTERS - 26)).astype(np.int64)
    flat = np.bincount((np.arange(len(texts))[:, None] * LETTERS + place).ravel(), minlength=len(texts) * LETTERS)
    return Words(text, letters, flat.reshape(len(texts), LETTERS).astype(np.int32), n)


def _in_range(counts: np.ndarray, low: np.ndarray, high: np.ndarray, shorter: bool) -> np.ndarray:
    """Which words may have a near word in the box from ``low`` to ``high``.

    Near words of the same length have one letter more and one less, ``shorter`` ones one less only.
    """
    fall = np.maximum(counts - high, 0).sum(axis=1) <= 1
    return fall & (np.maximum(low - counts, 0).sum(axis=1) <= (0 if shorter else 1))


def _median_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part these words most evenly; none if all counts are equal."""
    middle = np.sort(counts, axis=0)[(len(counts) - 1) // 2]
    below = np.stack(((counts <= middle).sum(axis=0), (counts < middle).sum(axis=0)))
    balance = np.minimum(below, len(counts) - below)
    side, letter = np.unravel_index(balance.argmax(), balance.shape)
    return (int(letter), int(middle[letter] - side)) if balance[side, letter] else None


def plan_cells(counts: np.ndarray, cells: int, first: int = 0) -> tuple[Split | int, int]:
    """A tree that deals words like those sampled to about ``cells`` cells, and the next free cell number."""
    split = _median_split(counts) if cells > 1 and len(counts) > 1 else None
    if split is None:
        return first, first + 1
    left = counts[:, split[0]] <= split[1]
    low, following = plan_cells(counts[left], cells // 2, first)
    high, following = plan_cells(counts[~left], cells - cells // 2, following)
    return Split(*split, low, high), following


def _cells_met(tree: Split | int, counts: np.ndarray, shorter: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Every cell with the words whose range meets its box."""
    widest = np.iinfo(np.int32).max
    stack = [(tree, np.arange(len(counts)), np.zeros(LETTERS, np.int64), np.full(LETTERS, widest, np.int64))]
    while stack:
        node, rows, low, high = stack.pop()
        rows = rows[_in_range(counts[rows], low, high, shorter)]
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        below, above = high.copy(), low.copy()
        below[node.letter], above[node.letter] = node.most, node.most + 1
        stack += [(node.low, rows, low, below), (node.high, rows, above, high)]


def _home_cells(tree: Split | int, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every cell with the words that lie in it."""
    stack = [(tree, np.arange(len(counts)))]
    while stack:
        node, rows = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        left = counts[rows, node.letter] <= node.most
        stack += [(node.low, rows[left]), (node.high, rows[~left])]


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` becomes that of ``b`` by replacing a letter, or by deleting one if it is longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    one = np.ones((len(a), 1), bool)
    head = np.argmax(np.concatenate((a[:, :-1] != b, one), axis=1), axis=1)
    tail = np.argmax(np.concatenate(((a[:, 1:] != b)[:, ::-1], one), axis=1), axis=1)
    return head + tail >= b.shape[1]


def near_pairs(asked: Words, stored: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of all near words among ``asked`` and ``stored``, whose words are as long or one letter shorter."""
    shorter = asked.letters.shape[1] > stored.letters.shape[1]
    stack = [(np.arange(len(asked.n)), np.arange(len(stored.n)))]
    while stack:
        a, s = stack.pop()
        box = stored.counts[s]
        a = a[_in_range(asked.counts[a], box.min(axis=0), box.max(axis=0), shorter)]
        if not len(a):
            continue
        split = _median_split(box) if len(s) > LEAF else None
        if split is not None:
            left = box[:, split[0]] <= split[1]
            stack += [(a, s[left]), (a, s[~left])]
            continue
        # A leaf, or any number of words with the same letters: all are compared, some at a time.
        for j in range(0, len(s), PAIRS):
            step = max(1, PAIRS // len(s[j : j + PAIRS]))
            for i in range(0, len(a), step):
                x, y = (m.ravel() for m in np.meshgrid(a[i : i + step], s[j : j + PAIRS], indexing="ij"))
                apart = np.abs(asked.counts[x] - stored.counts[y]).sum(axis=1) <= (1 if shorter else 2)
                x, y = x[apart], y[apart]
                fits = one_letter_apart(asked.letters[x], stored.letters[y])
                if fits.any():
                    yield x[fits], y[fits]


class _Best:
    """The number of near words of each word, and the most frequent of them."""

    def __init__(self, words: Words) -> None:
        self.words = words
        self.found = np.zeros(len(words.n), np.int64)
        self.n = np.full(len(words.n), -1, np.int64)
        self.near = np.full(len(words.n), None, object)

    def add(self, rows: np.ndarray, near: Words) -> None:
        order = np.lexsort((near.text, -near.n, rows))
        rows = rows[order]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        at, n, text = rows[first], near.n[order[first]], near.text[order[first]]
        self.found[at] += np.diff(np.append(first, len(rows)))
        better = n > self.n[at]
        tied = n == self.n[at]
        better[tied] = text[tied] < self.near[at[tied]]
        self.n[at[better]], self.near[at[better]] = n[better], text[better]

    def batch(self) -> pa.RecordBatch:
        some = np.flatnonzero(self.found)
        return pa.RecordBatch.from_pydict({
            "word": pa.array(self.words.text[some], pa.string()), "n_near": pa.array(self.found[some]),
            "near_n": pa.array(self.n[some]), "near": pa.array(self.near[some], pa.string()),
        })


def _search_cell(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words between those stored in a cell and those searched for in it."""
    table = pa.Table.from_batches(list(batches))
    role, word, n = table.column("role").to_numpy(), np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    if not (role == 0).any():
        return
    stored = words_of(word[role == 0].tolist(), n[role == 0])
    for asked_role in (1, 2):
        some = role == asked_role
        if not some.any():
            continue
        asked = words_of(word[some].tolist(), n[some])
        of_asked, of_stored = _Best(asked), _Best(stored)
        for a, s in near_pairs(asked, stored):
            of_asked.add(a, stored.take(s))
            if asked_role == 2:  # words of two lengths meet once only, so both are told
                order = np.argsort(s, kind="stable")
                of_stored.add(s[order], asked.take(a[order]))
        yield of_asked.batch()
        yield of_stored.batch()


def _trees(words: DataFrame) -> dict[int, Split | int]:
    """How the words of each length that has very many are dealt to cells."""
    lengths = words.groupBy(F.length("word").alias("size")).count().where(F.col("count") > CELL_WORDS)
    many = {r["size"]: r["count"] for r in lengths.collect()}
    if not many:
        return {}
    sample = words.where(F.length("word").isin(list(many))).orderBy(F.xxhash64("word")).limit(SAMPLE)
    by_length: dict[int, list[str]] = {}
    for row in sample.select("word").collect():
        by_length.setdefault(len(row.word), []).append(row.word)
    return {
        size: plan_cells(words_of(some, np.zeros(len(some))).counts, -(-many[size] // CELL_WORDS))[0]
        for size, some in by_length.items()
    }


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for each of the distinct ``words(word, n)`` that has near words.

    ``near`` is the most frequent near word, the first in code-point order if several are.
    """
    ship_package(words.sparkSession)
    trees = _trees(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column("word").to_pylist(), object)
            sizes = np.array([len(t) for t in texts], np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                counts = words_of(texts[rows].tolist(), rows).counts
                own, less = trees.get(int(size), 0), trees.get(int(size) - 1, 0)
                dealt = [(size, 0, c, r) for c, r in _home_cells(own, counts)]
                dealt += [(size, 1, c, r) for c, r in _cells_met(own, counts, False)]
                dealt += [(size - 1, 2, c, r) for c, r in _cells_met(less, counts, True)]
                for length, role, cell, some in dealt:
                    there = batch.take(pa.array(rows[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), v, np.int32)) for v in (length, cell, role)] + there.columns,
                        names=["size", "cell", "role", "word", "n"],
                    )

    dealt = words.select("word", "n").mapInArrow(deal, "size int, cell int, role int, word string, n long")
    found = dealt.groupBy("size", "cell").applyInArrow(_search_cell, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near"))


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Join each of the distinct ``words(word, n)`` with the form it is probably a variant of.

    ``form`` is a word's most frequent near word, if that is at least ``ratio`` (over 1) times as
    frequent, and ``form_n`` its frequency. ``root`` is where following forms ends. ``n_near`` counts near words. A word
    without a form is its own root. Ties go to the first word in code-point order.
    Null words are left out and empty ones have no letter to differ by but are kept; no words give no rows.
    """
    words = words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = saved(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(is_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        )
    )
    # Every step to a form multiplies the frequency, so chains are short; each round halves them.
    steps = formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
