"""Reading the raw feeds and the stored crawl with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.schema import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table ``<base>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and keeps types stable across files;
    filters and projections applied later still reach the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}
