"""Text helpers used by validation and document cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review score: optional minus, one digit, optionally a point and one digit,
# with surrounding blanks ignored.
SCORE_PATTERN = r"^\s*(-?[0-9](\.[0-9])?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_length(c: Column | str) -> Column:
    """Number of Unicode characters, blanks included."""
    return F.char_length(_col(c))


def too_long(c: Column | str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters; nulls never are."""
    c = _col(c)
    return c.isNotNull() & (F.char_length(c) > F.lit(limit))


def parse_score(c: Column | str) -> Column:
    """A score text such as ``' 4.5 '`` as ``decimal(2,1)``; null if it does not fit."""
    c = _col(c)
    return F.when(c.rlike(SCORE_PATTERN), F.regexp_extract(c, SCORE_PATTERN, 1).cast("decimal(2,1)"))


def is_bad_score(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~c.rlike(SCORE_PATTERN)


def normalize_key(c: Column | str) -> Column:
    """Document key clean-up: blanks become ``_``; ``.``, ``(`` and ``)`` are dropped."""
    return F.translate(_col(c), " .()", "_")
