"""Declared schemas and table specs of the rental club and the stored crawl.

Raw schemas describe the feeds as they arrive (days and scores still text).
Specs carry the keys, foreign keys and declared text lengths that the
validation jobs enforce and joins follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "sailors": _struct(
        ("sid", LongType()), ("sname", StringType()), ("rating", IntegerType()), ("age", IntegerType())
    ),
    "boats": _struct(
        ("bid", LongType()), ("bname", StringType()), ("color", StringType()), ("length", IntegerType())
    ),
    "reserves": _struct(
        ("rsrvid", LongType()),
        ("sid", LongType()),
        ("bid", LongType()),
        ("day", StringType()),
        ("recorded_at", TimestampNTZType()),
    ),
    "reviews": _struct(
        ("rsrvid", LongType()), ("contents", StringType()), ("rating", StringType()), ("day", StringType())
    ),
    "crawl_seeds": _struct(
        ("site_id", LongType()), ("root_url", StringType()), ("added_at", TimestampNTZType())
    ),
    "site_pages": _struct(
        ("page_id", LongType()),
        ("url", StringType()),
        ("fetched_at", TimestampNTZType()),
        ("status", IntegerType()),
        ("content_type", StringType()),
        ("html", StringType()),
    ),
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


# Declared lengths: names and colours hold 20 characters, review text 160.
SPECS: dict[str, TableSpec] = {
    "sailors": TableSpec("sailors", ("sid",), {"sname": 20}),
    "boats": TableSpec("boats", ("bid",), {"bname": 20, "color": 20}),
    "reserves": TableSpec(
        "reserves",
        ("rsrvid",),
        {},
        (ForeignKey("sid", "sailors", "sid"), ForeignKey("bid", "boats", "bid")),
    ),
    "reviews": TableSpec(
        "reviews",
        ("rsrvid", "contents", "rating", "day"),
        {"contents": 160},
        (ForeignKey("rsrvid", "reserves", "rsrvid"),),
    ),
}

# Parents before children: the order tables are written in.
LOAD_ORDER = ("sailors", "boats", "reserves", "reviews")

DOCUMENT_SCHEMA = _struct(
    ("site_id", LongType()),
    ("category_url", StringType()),
    ("listing_url", StringType()),
    ("pos", IntegerType()),
    ("item_url", StringType()),
    ("doc", MapType(StringType(), StringType(), True)),
    ("error", StringType()),
)

__all__ = [
    "DOCUMENT_SCHEMA",
    "ForeignKey",
    "LOAD_ORDER",
    "RAW_SCHEMAS",
    "SPECS",
    "TableSpec",
]
