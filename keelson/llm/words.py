"""Words of whole batches of texts as 64-bit hashes, found with array arithmetic.

A word is a run of ASCII letters and digits and of characters outside ASCII,
lower-cased. Punctuation and white space part words. Text in a script without
spaces thus forms long words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SEGMENT = 1 << 19
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Items(NamedTuple):
    """Hashes of all texts in a row; text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, factor in enumerate((BASE, INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the lower-cased texts, and where each text starts; null counts as empty."""
    low = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    _, ends, data = low.buffers()
    offsets = np.frombuffer(ends, np.int64)[low.offset : low.offset + len(low) + 1]
    if data is None or not len(low):
        return np.zeros(0, np.uint8), np.zeros(len(low) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> Items:
    """Hash of every word of every text, in order."""
    return located_words(*text_bytes(texts))[0]


def located_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Items, np.ndarray, np.ndarray]:
    """Word hashes of the texts that ``text_bytes`` gave, and where each word starts and ends."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Items(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)), none, none
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SEGMENT, side="right")))
        high = ends[last - 1]
        power, inverse = _powers(high - low)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data[low:high] * power[: high - low], dtype=np.uint64)))
        s = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[s]) * inverse[s]
        first = last
    return Items(mixed(hashes), np.searchsorted(starts, offsets)), starts, ends


def shingles(words: Items, size: int) -> Items:
    """Hash of every run of ``size`` words; a shorter text with words has one run of them all."""
    n = len(words.hashes)
    counts = np.diff(words.offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        more = np.minimum(at + i, max(n - 1, 0))
        total = total * np.uint64(BASE) + np.where(i < length, words.hashes[more], np.uint64(i + 1))
    return Items(mixed(total), offsets)


def distinct(items: Items) -> tuple[Items, np.ndarray]:
    """Each text's distinct hashes, sorted, and how often each occurs."""
    rows = items.rows()
    order = np.lexsort((items.hashes, rows))
    h, r = items.hashes[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(h)))
    return Items(h[at], np.searchsorted(r[at], np.arange(len(items.offsets)))), counts
