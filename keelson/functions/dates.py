"""Day parsing for the club's year/month/day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then month and day of one or two digits, nothing else.
DAY_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Text like ``2021/7/4`` or ``2021/07/04`` to a midnight ``timestamp_ntz``.

    Anything that is not exactly year/month/day, or is not a real calendar
    date (``2021/2/30``), gives null; so does a null input.
    """
    c = _col(c)
    # The pattern fixes the digit counts, the cast rejects impossible dates. It is many times
    # faster than a date parser, but would take the year 0000, which no calendar has.
    real = c.rlike(DAY_PATTERN) & ~c.startswith("0000")
    return F.when(real, F.replace(c, F.lit("/"), F.lit("-")).try_cast("date").cast("timestamp_ntz"))


def is_bad_day(c: Column | str) -> Column:
    """True for non-null text that ``parse_day`` cannot turn into a date."""
    c = _col(c)
    return c.isNotNull() & parse_day(c).isNull()
