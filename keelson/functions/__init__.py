"""Column expressions applied to whole tables."""

from keelson.functions.dates import DAY_PATTERN, is_bad_day, parse_day
from keelson.functions.text import (
    SCORE_PATTERN,
    char_length,
    is_bad_score,
    normalize_key,
    parse_score,
    too_long,
)

__all__ = [
    "DAY_PATTERN",
    "SCORE_PATTERN",
    "char_length",
    "is_bad_day",
    "is_bad_score",
    "normalize_key",
    "parse_day",
    "parse_score",
    "too_long",
]
