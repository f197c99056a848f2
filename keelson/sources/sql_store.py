"""Typed rental tables in an external SQL store, through Spark's JDBC source and sink.

Reads are split into parallel range scans on a numeric key whose bounds are
asked of the database itself (one small aggregate query), so no task reads
the whole table. Writes go parents first, replacing earlier contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.schema import LOAD_ORDER, SPECS


def read_sql(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with ``key`` the read is split into ``partitions`` key ranges."""
    props = dict(properties or {})
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )


def write_sql(
    df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict[str, str] | None = None
) -> None:
    """Write ``df`` to ``table`` in batched inserts, one connection per partition."""
    props = {"batchsize": "10000", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def export_rental_tables(frames: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Write the typed tables parents first (sailors, boats, then reserves, then reviews)."""
    for name in LOAD_ORDER:
        write_sql(frames[name], url, name, "overwrite", properties)


def import_rental_tables(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, partitions: int = 64
) -> dict[str, DataFrame]:
    """Read the typed tables back, range-partitioned on their first key column."""
    return {
        name: read_sql(spark, url, name, SPECS[name].key[0], partitions, properties) for name in LOAD_ORDER
    }
