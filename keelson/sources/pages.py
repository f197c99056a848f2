"""Stored page files as the crawl's fetch table.

A crawl saved as files (one page per file) becomes a ``site_pages``-shaped
frame: the file path is the URL key, the bytes are decoded with the charset
the pages were served in, and the file time stands for the fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(
    spark: SparkSession,
    path: str,
    charset: str = "UTF-8",
    url_prefix: str | None = None,
    strip_prefix: str | None = None,
) -> DataFrame:
    """``(page_id, url, fetched_at, status, content_type, html)`` from page files under ``path``.

    ``url`` is the file path with ``strip_prefix`` replaced by ``url_prefix``
    when both are given. Decoding happens in the JVM (``decode``), so pages
    never pass through Python just to become text.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    url = F.col("path")
    if strip_prefix is not None and url_prefix is not None:
        url = F.concat(F.lit(url_prefix), F.expr(f"substring(path, {len(strip_prefix) + 1})"))
    return files.select(
        F.xxhash64("path", "modificationTime").alias("page_id"),
        url.alias("url"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"),
        F.lit(f"text/html; charset={charset.lower()}").alias("content_type"),
        F.decode("content", charset).alias("html"),
    )
