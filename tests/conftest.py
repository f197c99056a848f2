"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from keelson.config import apply_recommended_conf

TABLES = ("sailors", "boats", "reserves", "reviews", "crawl_seeds", "site_pages")


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``odd`` ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keelson-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.00001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def as_bag(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
