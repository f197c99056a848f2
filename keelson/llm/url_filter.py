"""Exact URL lists as a cascade of Bloom filters.

The first filter encodes the listed keys. Keys of the corpus that pass it though
they are not listed go into a second filter, listed keys that pass that one into
a third, and so on until a level lets nothing wrong pass. As every key of the
corpus took part, membership is exact for all of them, and a key is judged
by byte look-ups in a few constants: no join, no shuffle of the pages.

The first filter is sized so that about as many keys pass wrongly as are
listed. All levels together thus hold some bytes per listed key, however large
the corpus is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """One filter: ``slots`` has a byte for each slot, 1 where a key was put."""

    number: int
    hashes: int
    slots: bytes

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(j)), F.lit(len(self.slots))) for j in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        found = F.lit(True)
        for at in self.positions(key):
            found = found & (F.substring(F.lit(self.slots), at.cast("int") + 1, F.lit(1)) == F.lit(b"\x01"))
        return found


def _encode(keys: DataFrame, count: int, number: int, wrong: float) -> Level:
    hashes = max(1, round(-math.log2(wrong)))
    empty = Level(number, hashes, bytes(max(8, math.ceil(count * hashes / math.log(2)))))
    slots = bytearray(empty.slots)
    for (at,) in keys.select(F.explode(F.array(*empty.positions(F.col("key"))))).distinct().toLocalIterator():
        slots[at] = 1
    return Level(number, hashes, bytes(slots))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all others in ``universe``.

    Both frames have one string column, ``key``; null keys and repeats count for
    nothing. An empty list gives no level, and then nothing is a member.
    """
    listed = listed.where(F.col("key").isNotNull()).distinct()
    others = universe.where(F.col("key").isNotNull())
    size = others.agg(F.approx_count_distinct("key")).first()[0]
    inside, wrong_side = listed, others.join(listed, "key", "left_anti")
    levels: list[Level] = []
    count = inside.count()
    wrong = min(0.5, count / max(size, 1) * math.sqrt(0.5)) if count else 0.5
    while count:
        level = _encode(inside, count, len(levels), wrong)
        levels.append(level)
        # Whatever passed on the other side is what the next level encodes.
        inside, wrong_side = wrong_side.where(level.passes(F.col("key"))).distinct(), inside
        count, wrong = inside.count(), 0.5
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether ``key``, one of the corpus's keys, is listed: the first level it fails decides."""
    verdict = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        verdict = F.when(level.passes(key), verdict).otherwise(F.lit(level.number % 2 == 1))
    return F.when(key.isNull(), F.lit(False)).otherwise(verdict)


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    # The locale of lower() would also change letters outside A-Z.
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key a rule that fits ``host`` and ``path`` could have, the longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.filter(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(lengths, reverse=True))),
        lambda p: p.isNotNull(),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that fits the URL, and its ``verdict``.

    The rules' keys are listed in a cascade over all keys that the pages' URLs
    could match. URLs on no list get a null rule and ``otherwise``. Rows stay
    one for one; columns already named like the new ones are replaced.
    """
    new = {"host", "path", "rule", "verdict"}
    host, path = url_parts(F.col("__url"))
    keep = [c for c in pages.columns if c.lower() not in new]
    parts = pages.select(*keep, F.col(url).alias("__url")).select(*keep, host.alias("host"), path.alias("path"))
    lengths = sorted({len(r.path) for r in rules})
    spark = pages.sparkSession
    keys = _rule_keys(F.col("host"), F.col("path"), lengths) if rules else F.array().cast("array<string>")
    universe = parts.select("host", F.substring("path", 1, max(lengths, default=0)).alias("path")).distinct()
    listed = spark.createDataFrame([(r.host + r.path,) for r in rules], "key string")
    levels = build_cascade(listed, universe.select(F.explode(keys).alias("key")))
    fits = F.filter(keys, lambda k: is_listed(k, levels))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    verdict = F.lit(otherwise)
    for r in rules:
        verdict = F.when(F.col("rule") == r.host + r.path, F.lit(r.verdict)).otherwise(verdict)
    return parts.select(*keep, "host", "path", longest.alias("rule")).withColumn("verdict", verdict)
