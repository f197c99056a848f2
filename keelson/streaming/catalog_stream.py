"""Keeping extracted product documents current while page fetches arrive.

``site_pages`` is read as a stream. Each micro-batch parses its successful
fetches (once each) and merges them into a table of parsed pages, where the newest
fetch of a URL is its current page, so a failed later fetch changes nothing and a newer good one replaces
the old.

The stored documents keep the listing entry they were made from, and so serve as the index
from a product page to its entries: a batch of product pages rebuilds the documents of
those products alone. Only when a home or listing page comes or changes are links
followed anew, and then new or changed entries are built as well. Documents and
the links behind them are committed together as a new version, so a restart at any point
converges to the same output.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import input_key, stream_path
from keelson.operators.html import parse_pages
from keelson.plans import catalog as cat
from keelson.schema import DOCUMENT_SCHEMA, RAW_SCHEMAS
from keelson.sources.snapshots import latest_version, read_version, write_version
from keelson.sources.tables import read_table
from keelson.sources.upserts import upsert


ENTRY = ["site_id", "category_url", "listing_url", "pos", "title", "item_url"]
STORED = [*DOCUMENT_SCHEMA.fieldNames(), "title"]


def entry_documents(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """The document of each listing entry, with the entry's title."""
    ids = pages.select(F.col("url").alias("item_url"), F.col("page_id").alias("product_page_id"))
    return cat.product_documents(cat.Crawl(None, pages, None), entries.join(ids, "item_url", "left"), keep_title=True)


def refreshed_documents(stored: DataFrame, touched: DataFrame, pages: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``stored`` documents with those rebuilt whose product page is among the ``touched`` URLs.

    ``entries`` are the listing entries after links were followed anew: documents of entries
    no longer among them go, and those of new ones are built. Without it the entries are as stored.
    """
    products = touched.select(F.col("url").alias("item_url"))
    kept = stored.join(products, "item_url", "left_anti")
    if entries is None:
        stale = stored.select(*ENTRY).join(products, "item_url", "left_semi")
    else:
        now, then = entries.select(*ENTRY).alias("now"), kept.alias("then")
        same = reduce(and_, (F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}")) for c in ENTRY))
        stale = now.join(then, same, "left_anti")
        kept = then.join(now, same, "left_semi")
    return kept.select(*STORED).unionByName(entry_documents(stale, pages).select(*STORED))


def links_changed(touched: DataFrame, pages: DataFrame, seeds: DataFrame, chains: DataFrame) -> bool:
    """Whether a touched page is a home page, lists or leads to entries, or did so when ``chains`` was made."""
    leads = pages.where(F.col("entries").isNotNull() | F.col("next_url").isNotNull()).select("url")
    linking = leads.unionByName(seeds.select(F.col("root_url").alias("url"))).unionByName(chains.select("url"))
    return not touched.join(linking, "url", "left_semi").isEmpty()


def run_catalog_stream(
    spark: SparkSession,
    seeds: DataFrame,
    fetches: DataFrame,
    root: str,
    checkpoint: str,
) -> DataFrame:
    """Consume the available fetches, keep the documents current, return the latest documents."""
    docs_root = f"{root}/documents"
    sites = seeds.select("site_id", "root_url").distinct()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(cat.successful(batch))
        touched = good.select("url").where(F.col("url").isNotNull()).distinct()
        pages = upsert(spark, f"{root}/pages", parse_pages(good), "url", ("fetched_at", "page_id"))
        version = latest_version(spark, docs_root)
        if version is None:
            stored = spark.createDataFrame([], DOCUMENT_SCHEMA).withColumn("title", F.lit(None).cast("string"))
            follow = True
        else:
            stored, chains, known = (read_version(spark, docs_root, t, version) for t in ("documents", "chains", "sites"))
            follow = not sites.exceptAll(known).isEmpty() or not known.exceptAll(sites).isEmpty()
            follow = follow or links_changed(touched, pages, sites, chains)
        entries = None
        if follow:
            crawl = cat.Crawl(seeds, pages, None)
            chains = crawl.chains = cat.category_page_chains(crawl)
            entries = cat.listing_product_pairs(crawl)
        docs = refreshed_documents(stored, touched, pages, entries)
        write_version(spark, docs_root, {"documents": docs, "chains": chains, "sites": sites})

    query = (
        fetches.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if latest_version(spark, docs_root) is None:
        return spark.createDataFrame([], DOCUMENT_SCHEMA)
    return read_version(spark, docs_root, "documents").select(*DOCUMENT_SCHEMA.fieldNames())


def page_fetch_stream(
    spark: SparkSession, folder: str, files: str = "site_pages.parque[t]", files_per_batch: int | None = None
) -> DataFrame:
    """Page fetches as a stream: Parquet files or folders named like ``files`` in ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["site_pages"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{files}")


def extract_catalog_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream page fetches and keep the extracted product documents current; return the documents."""
    root = stream_path(spark, "catalog_stream", input_key(base))
    return run_catalog_stream(
        spark,
        read_table(spark, base, "crawl_seeds"),
        page_fetch_stream(spark, base),
        root,
        f"{root}/_checkpoint",
    )
