"""Runnable catalogue jobs: each takes ``(spark, base)``, ``base`` holding ``crawl_seeds`` and ``site_pages``.

The stored pages are parsed once per session, and again when fetches were added;
the parsed current pages are written to the shared folder; every job reads those.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import input_key, input_state, work_path
from keelson.operators.html import parse_pages
from keelson.plans import catalog as cat
from keelson.plans import catalog_reports as reports
from keelson.schema import DOCUMENT_SCHEMA
from keelson.sources.snapshots import read_version, write_version
from keelson.sources.tables import read_table
from keelson.sources.upserts import upsert, winners

_PARSED: dict[tuple[str, str], str] = {}
_CHAINS: dict[tuple[str, str], str] = {}


def fetch_index(site_pages: DataFrame) -> DataFrame:
    """Every fetch without its body: what status checks need."""
    return site_pages.select("page_id", "url", "fetched_at", "status", F.col("html").isNull().alias("no_body"))


def _crawl_key(spark: SparkSession, base: str) -> tuple[str, str]:
    """The session and the present state of the stored crawl."""
    tables = [f"{base.rstrip('/')}/{name}.parquet" for name in ("crawl_seeds", "site_pages")]
    return str(id(spark._jsparkSession)), input_state(spark, *tables)


def crawl(spark: SparkSession, base: str, with_chains: bool = False) -> cat.Crawl:
    """Seeds, parsed current pages and the fetch index of the crawl under ``base``.

    With ``with_chains`` the category page chains are computed too (once per
    session and state of the crawl) for the jobs that follow pagination.
    """
    key = _crawl_key(spark, base)
    site_pages = read_table(spark, base, "site_pages")
    if key not in _PARSED:
        # A folder of its own, so concurrent sessions never overwrite each other.
        path = work_path(spark, "parsed_pages", input_key(base), uuid.uuid4().hex)
        cat.current_pages(site_pages).write.mode("overwrite").parquet(path)
        _PARSED[key] = path
    pages = spark.read.parquet(_PARSED[key])
    c = cat.Crawl(read_table(spark, base, "crawl_seeds"), pages, fetch_index(site_pages))
    if not with_chains:
        return c
    if key not in _CHAINS:
        path = work_path(spark, "chains", input_key(base), uuid.uuid4().hex)
        cat.category_page_chains(c).write.mode("overwrite").parquet(path)
        _CHAINS[key] = path
    c.chains = spark.read.parquet(_CHAINS[key])
    return c


def latest_page_fetches(spark: SparkSession, base: str) -> DataFrame:
    """The newest successful fetch of each URL, with its HTML."""
    return cat.latest_page_fetches(read_table(spark, base, "site_pages"))


def product_changes(spark: SparkSession, base: str) -> DataFrame:
    """Product pages whose two newest successful fetches differ in price or stock."""
    return cat.product_changes(read_table(spark, base, "site_pages"))


def fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """URLs whose newest fetch failed, with the time of their newest good fetch."""
    return cat.fetch_health(fetch_index(read_table(spark, base, "site_pages")))


def _job(fn, with_chains: bool = False):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(crawl(spark, base, with_chains))

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


page_links_resolved = _job(cat.page_links_resolved)
page_title_texts = _job(cat.page_title_texts)
category_links = _job(cat.category_links)
listing_entries = _job(cat.listing_entries)
listing_next_links = _job(cat.listing_next_links)
category_page_chains = _job(cat.category_page_chains, with_chains=True)
pager_cycles = _job(cat.pager_cycles, with_chains=True)
listing_product_pairs = _job(cat.listing_product_pairs, with_chains=True)
product_descriptions = _job(cat.product_descriptions)
product_attribute_tables = _job(cat.product_attribute_tables)
product_star_ratings = _job(cat.product_star_ratings)
document_key_collisions = _job(cat.document_key_collisions)
product_documents = _job(cat.product_documents, with_chains=True)
dead_product_links = _job(cat.dead_product_links, with_chains=True)
products_listed_twice = _job(cat.products_listed_twice, with_chains=True)
category_chain_lengths = _job(cat.category_chain_lengths, with_chains=True)
_REACHABLE: dict[tuple[str, str], str] = {}


def reachable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages reachable from each seed's home page, with their least link distance."""
    key = _crawl_key(spark, base)
    if key not in _REACHABLE:
        path = work_path(spark, "reachable", input_key(base), uuid.uuid4().hex)
        cat.reachable_pages(crawl(spark, base, with_chains=True)).write.parquet(path)
        _REACHABLE[key] = path
    return spark.read.parquet(_REACHABLE[key])


def unreachable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Current pages under a seed's root URL that no chain of links from its home page reaches."""
    return cat.unreachable_pages(crawl(spark, base), reachable_pages(spark, base))


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the documents dataset, replacing the previous run's output.

    ``fmt`` is ``parquet`` (the document as a map column) or ``json`` (one
    JSON object per line, the document nested under ``doc``).
    """
    cols = docs.select(*DOCUMENT_SCHEMA.fieldNames())
    if fmt == "json":
        cols.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    else:
        cols.write.mode("overwrite").parquet(path)


def extract_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole extraction: walk every seed's categories and pages, write one document per entry.

    The output folder is replaced as a whole, so a stopped run that is
    restarted leaves neither duplicates nor gaps.
    """
    out = out or work_path(spark, "documents", input_key(base))
    write_documents(cat.product_documents(crawl(spark, base, with_chains=True)), out)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(out)


def merge_into_store(spark: SparkSession, docs: DataFrame, pages: DataFrame, store: str) -> DataFrame:
    """Upsert good documents into the store keyed by item_url; the newest product page wins.

    Among several entries of one product the least (category_url,
    listing_url, pos) gives the document. Merging the same crawl again, or crawls in
    fetch-time order, leaves one row per product holding the newest successful page. The same
    page may give another document once its listing has changed: the one merged last stays.
    """
    return upsert(spark, store, documents_by_product(docs, pages), "item_url", ("fetched_at", "page_id"))


def documents_by_product(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The good document of each product, with the id and time of its page."""
    good = docs.where(F.col("error").isNull())
    return (
        good.groupBy("item_url")
        .agg(
            F.min_by(
                F.struct(F.col("doc"), F.col("product_page_id").alias("page_id")),
                F.struct("category_url", "listing_url", "pos"),
            ).alias("d")
        )
        .select("item_url", "d.doc", "d.page_id")
        .join(pages.select("page_id", "fetched_at"), "page_id")
        .select("item_url", "doc", "page_id", "fetched_at")
    )


def merge_product_documents(spark: SparkSession, base: str) -> DataFrame:
    """Upsert good product documents into the store keyed by item_url; return the store."""
    c = crawl(spark, base, with_chains=True)
    store = work_path(spark, "merged_documents", input_key(base))
    return merge_into_store(spark, cat.product_documents(c, keep_page_id=True), c.pages, store).select("item_url", "doc", "page_id")


def typed_products(spark: SparkSession, base: str) -> DataFrame:
    """The current product documents as a typed table, which replaces the previous run's."""
    # A version of its own, as a reader may still hold the one before.
    target = work_path(spark, "typed_products", input_key(base))
    version = write_version(spark, target, {"products": reports.typed_products(merge_product_documents(spark, base))})
    return read_version(spark, target, "products", version)


def category_price_report(spark: SparkSession, base: str) -> DataFrame:
    """Products, prices, stock and stars of every category with products."""
    return reports.category_price_report(listing_product_pairs(spark, base), typed_products(spark, base))


REFRESHED_FROM = datetime(2025, 11, 24)


def refresh_catalog(spark: SparkSession, seeds: DataFrame, site_pages: DataFrame, cut: datetime, target: str) -> DataFrame:
    """Extract the catalogue without and with the fetches since ``cut``, and report what they changed.

    Every fetch is parsed once. Both extractions are written as versions of the documents at
    ``target``, where the second one stays the current one.
    """
    path = work_path(spark, "parsed_fetches", uuid.uuid4().hex)
    parse_pages(site_pages.where(cat.successful(site_pages))).write.parquet(path)
    parsed = spark.read.parquet(path)
    versions = []
    for fetches in (parsed.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz")), parsed):
        pages = saved_pages(spark, winners(fetches, "url", ("fetched_at", "page_id")))
        docs = cat.product_documents(cat.Crawl(seeds, pages, None), keep_page_id=True)
        version = write_version(spark, target, {"documents": documents_by_product(docs, pages)})
        versions.append(read_version(spark, target, "documents", version))
    return reports.changed_products(*versions)


def saved_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` written to the shared folder, as several joins read them."""
    path = work_path(spark, "current_pages", uuid.uuid4().hex)
    pages.write.parquet(path)
    return spark.read.parquet(path)


def catalog_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Products that the fetches since the last refresh added, removed or changed."""
    seeds, site_pages = read_table(spark, base, "crawl_seeds"), read_table(spark, base, "site_pages")
    return refresh_catalog(spark, seeds, site_pages, REFRESHED_FROM, work_path(spark, "refreshed_documents", input_key(base)))


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Home pages and linked pages of each site that have no good copy yet, for the next crawl."""
    return reports.crawl_frontier(crawl(spark, base), reachable_pages(spark, base))


def site_page_ranks(spark: SparkSession, base: str) -> DataFrame:
    """The rank of every reachable page among its site's pages, by the links between them."""
    reachable = reachable_pages(spark, base).select("site_id", "url")
    return reports.site_page_ranks(crawl(spark, base), reachable)
