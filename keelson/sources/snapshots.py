"""Versioned table sets: several tables replaced together, or not at all.

Parquet folders have no multi-table transaction. A load therefore writes all
its tables into a fresh version folder and, only once every write has
succeeded, records the version in ``_commits``. Readers take the newest
committed version, so a failed or interrupted load leaves the previous state
visible and a rerun simply commits a new, identical version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """Version names sort by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, version: str, table: str) -> str:
    return f"{base}/versions/{version}/{table}"


def write_version(
    spark: SparkSession,
    base: str,
    frames: dict[str, DataFrame],
    order: Iterable[str] | None = None,
) -> str:
    """Write every frame into a new version folder, then commit that version."""
    version = new_version()
    for name in order or frames:
        frames[name].write.mode("overwrite").parquet(version_path(base, version, name))
    commit_version(spark, base, version)
    return version


def commit_version(spark: SparkSession, base: str, version: str) -> None:
    """Make a fully written version visible to readers."""
    spark.range(0, 1, 1, 1).select(F.lit(version).alias("committed")).write.mode("overwrite").parquet(
        f"{base}/_commits/{version}"
    )


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version under ``base``, or None if nothing was committed."""
    try:
        row = spark.read.parquet(f"{base}/_commits/*").agg(F.max("committed")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def read_version(spark: SparkSession, base: str, table: str, version: str | None = None) -> DataFrame:
    """Read ``table`` of the given (default: newest committed) version."""
    version = version or latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(version_path(base, version, table))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))
