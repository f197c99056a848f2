"""Catalogue extraction over a stored crawl.

Input is ``crawl_seeds(site_id, root_url, added_at)`` and the fetches
``site_pages(page_id, url, fetched_at, status, content_type, html)``. Every
successful fetch is parsed once (``parse_pages``); the newest successful
fetch of a URL is its *current* page, and all link following, pagination and
document building happens on those parsed rows with joins:

home page → category links (skipping the first "everything" link) → listing
chains (next-page links, stopped at repeats) → listing entries → product
pages → one cleaned document per entry, with an error instead of a document
when the product page is missing or broken.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import normalize_key
from keelson.operators.graph import follow_chains, least_distances
from keelson.operators.html import PARSED_PAGE_SCHEMA, parse_pages
from keelson.operators.relational import by_key


def successful(fetches: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def _newest() -> Column:
    return F.struct("fetched_at", "page_id")


def current_pages(site_pages: DataFrame) -> DataFrame:
    """Parse every successful fetch, then keep the newest per URL (ties to the larger page_id).

    Parsing happens before the reduction so that only compact parsed rows,
    never raw HTML, are shuffled.
    """
    parsed = parse_pages(site_pages.where(successful(site_pages)))
    cols = PARSED_PAGE_SCHEMA.fieldNames()
    return (
        parsed.groupBy("url")
        .agg(F.max_by(F.struct(*cols), _newest()).alias("p"))
        .select("p.*")
    )


@dataclass
class Crawl:
    seeds: DataFrame
    pages: DataFrame  # parsed current pages, one row per URL
    fetches: DataFrame  # every fetch, without its body
    chains: DataFrame | None = None  # category_page_chains, when already computed


def latest_page_fetches(site_pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each URL, with its HTML."""
    ok = site_pages.where(successful(site_pages))
    return (
        ok.groupBy("url")
        .agg(F.max_by(F.struct("page_id", "fetched_at", "html"), _newest()).alias("p"))
        .select("url", "p.page_id", "p.fetched_at", "p.html")
    )


def latest_fetch_status(fetches: DataFrame) -> DataFrame:
    """Per URL: status of the newest fetch and the time of the newest good one."""
    good = (F.col("status") == 200) & ~F.col("no_body")
    return fetches.groupBy("url").agg(
        F.max_by(F.struct("status", "fetched_at", "no_body"), _newest()).alias("last"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_ok_at"),
    )


def fetch_health(fetches: DataFrame) -> DataFrame:
    """URLs whose newest fetch failed, with the time of their newest good fetch."""
    last = latest_fetch_status(fetches)
    return last.where((F.col("last.status") != 200) | F.col("last.no_body")).select(
        "url", F.col("last.status").alias("status"), F.col("last.fetched_at").alias("fetched_at"), "last_ok_at"
    )


def page_links_resolved(c: Crawl) -> DataFrame:
    """Every link of every current page in document order, resolved to an absolute URL."""
    return c.pages.select("url", F.posexplode("links").alias("pos", "l")).select(
        "url", F.col("pos").cast("int").alias("pos"), "l.href", F.col("l.target").alias("target_url")
    )


def page_title_texts(c: Crawl) -> DataFrame:
    """The title text of every current page (null without a title element)."""
    return c.pages.select("url", "title")


def _home_pages(c: Crawl) -> DataFrame:
    return c.seeds.join(c.pages, c.seeds.root_url == c.pages.url, "inner")


def category_links(c: Crawl) -> DataFrame:
    """Category URLs on each seed's home page, skipping the first 'everything' link."""
    return (
        _home_pages(c)
        .select("site_id", F.posexplode("side_links").alias("pos", "category_url"))
        .where(F.col("pos") >= 1)
        .select("site_id", F.col("pos").cast("int").alias("pos"), "category_url")
    )


def listing_entries(c: Crawl) -> DataFrame:
    """Product entries of every listing page: link title and resolved product URL."""
    return (
        c.pages.where(F.col("entries").isNotNull())
        .select("url", F.posexplode("entries").alias("pos", "e"))
        .select("url", F.col("pos").cast("int").alias("pos"), "e.title", "e.item_url")
    )


def listing_next_links(c: Crawl) -> DataFrame:
    """For each listing page, the resolved next-page URL, or null on the last page."""
    return c.pages.where(F.col("has_row_list")).select("url", "next_url")


def _page_ids(c: Crawl) -> DataFrame:
    return c.pages.select("url", "page_id")


def category_page_chains(c: Crawl) -> DataFrame:
    """All pages of each category, following next links until the chain ends or repeats."""
    if c.chains is not None:
        return c.chains
    # Pages go by their ids on the way, which are far smaller than URLs.
    starts = (
        category_links(c)
        .select("site_id", "category_url")
        .distinct()
        .join(by_key(_page_ids(c).select(F.col("url").alias("category_url"), F.col("page_id").alias("chain"))), "category_url")
    )
    edges = (
        c.pages.where(F.col("has_row_list") & F.col("next_url").isNotNull())
        .select(F.col("page_id").alias("src"), "next_url")
        .join(by_key(_page_ids(c).select(F.col("url").alias("next_url"), F.col("page_id").alias("dst"))), "next_url")
        .select("src", "dst")
    )
    chains = follow_chains(c.pages.sparkSession, starts.select("chain", F.col("chain").alias("url")), edges)
    return (
        chains.withColumnRenamed("url", "page_id")
        .join(starts, "chain")
        .join(by_key(_page_ids(c)), "page_id")
        .select("site_id", "category_url", "url", "page_no")
    )


def pager_cycles(c: Crawl, chains: DataFrame | None = None) -> DataFrame:
    """Category chains whose last page links back to a page already in the chain."""
    chains = chains if chains is not None else category_page_chains(c)
    last = chains.groupBy("site_id", "category_url").agg(F.max("page_no").alias("page_no"))
    last_pages = chains.join(last, ["site_id", "category_url", "page_no"]).join(listing_next_links(c), "url")
    back = chains.select("site_id", "category_url", F.col("url").alias("to_url"), F.col("page_no").alias("to_page_no"))
    return last_pages.join(
        back,
        (last_pages.site_id == back.site_id)
        & (last_pages.category_url == back.category_url)
        & (last_pages.next_url == back.to_url),
    ).select(last_pages.site_id, last_pages.category_url, F.col("url").alias("from_url"), "to_url", "to_page_no")


def listing_product_pairs(c: Crawl, chains: DataFrame | None = None) -> DataFrame:
    """Each reachable listing entry with the page_id of its stored product page (null when dead)."""
    chains = chains if chains is not None else category_page_chains(c)
    entries = listing_entries(c).withColumnRenamed("url", "listing_url")
    products = _page_ids(c).select(F.col("url").alias("item_url"), F.col("page_id").alias("product_page_id"))
    return (
        chains.select("site_id", "category_url", F.col("url").alias("listing_url"))
        .join(entries, "listing_url", "inner")
        .join(products, "item_url", "left")
        .select("site_id", "category_url", "listing_url", "pos", "title", "item_url", "product_page_id")
    )


def _product_pages(c: Crawl) -> DataFrame:
    return c.pages.where(F.col("is_product"))


def product_descriptions(c: Crawl) -> DataFrame:
    """The optional description text of every product page."""
    return _product_pages(c).select("url", "description")


def product_attribute_tables(c: Crawl) -> DataFrame:
    """Header and value of each row of every product page's information table."""
    return (
        _product_pages(c)
        .where(F.col("has_table"))
        .select("url", F.posexplode("table_rows").alias("pos", "r"))
        .select("url", F.col("pos").cast("int").alias("pos"), "r.header", "r.value")
    )


def product_star_ratings(c: Crawl) -> DataFrame:
    """Whether each product page has the stock paragraph, and its star-rating word."""
    return _product_pages(c).select("url", "has_stock", "stars")


def document_key_collisions(c: Crawl) -> DataFrame:
    """Product pages whose table writes one (renamed) document key more than once, with the last value."""
    rows = product_attribute_tables(c).where(F.col("header").isNotNull())
    return (
        rows.groupBy("url", normalize_key("header").alias("key"))
        .agg(F.count(F.lit(1)).alias("writes"), F.max_by("value", "pos").alias("last_value"))
        .where(F.col("writes") >= 2)
    )


# Keys the cleaning step always writes, in the order it writes them.
STOCK_KEY = "Availability"
PRICE_KEYS = ("Price (excl. tax)", "Price (incl. tax)", "Tax")
STOCK_PATTERN = r"In stock \((.*) available\)"

_ENTRY = "array<struct<k:string,v:string>>"


def _entry(k: Column, v: Column) -> Column:
    return F.struct(k.alias("k"), v.alias("v"))


def document_writes() -> Column:
    """The document's writes in order: Title, Description if any, table rows, Stars."""
    return F.concat(
        F.array(_entry(F.lit("Title"), F.col("title"))),
        F.when(F.col("description").isNull(), F.array().cast(_ENTRY)).otherwise(
            F.array(_entry(F.lit("Description"), F.col("description")))
        ),
        F.transform("table_rows", lambda r: _entry(r["header"], r["value"])),
        F.array(_entry(F.lit("Stars"), F.col("stars"))),
    )


def cleaned_entries(writes: Column) -> Column:
    """Keys in first-write order with their last-written value, cleaned and renamed.

    The stock key and the three price keys are always present: stock keeps
    the count inside its sentence (null if none), prices lose their first
    character ('' when absent). Renamed keys may collide; see ``document_map``.
    """
    keys = F.array_distinct(
        F.concat(F.transform(writes, lambda w: w["k"]), F.array(*[F.lit(k) for k in (STOCK_KEY, *PRICE_KEYS)]))
    )

    def last(k: Column) -> Column:
        return F.try_element_at(F.filter(writes, lambda w: w["k"] == k), F.lit(-1))["v"]

    def cleaned(k: Column) -> Column:
        v = last(k)
        return (
            F.when(k == F.lit(STOCK_KEY), F.when(v.rlike(STOCK_PATTERN), F.regexp_extract(v, STOCK_PATTERN, 1)))
            .when(k.isin(*PRICE_KEYS), F.coalesce(F.substring(v, 2, 1 << 30), F.lit("")))
            .otherwise(v)
        )

    return F.transform(keys, lambda k: _entry(normalize_key(k), cleaned(k)))


def document_map(entries: Column) -> Column:
    """Build the map; of colliding renamed keys the later-written one wins."""
    names = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    return F.map_from_entries(
        F.transform(names, lambda n: _entry(n, F.try_element_at(F.filter(entries, lambda e: e["k"] == n), F.lit(-1))["v"]))
    )


def _error() -> Column:
    bad_row = F.exists("table_rows", lambda r: r["header"].isNull() | r["value"].isNull())
    return (
        F.when(F.col("product_page_id").isNull(), F.lit("no stored product page"))
        .when(~F.col("is_product"), F.lit("no product_page article"))
        .when(~F.col("has_table"), F.lit("no information table"))
        .when(bad_row, F.lit("table row without th or td"))
        .when(~F.col("has_stock"), F.lit("no stock paragraph"))
    )


def product_documents(c: Crawl, pairs: DataFrame | None = None, keep_page_id: bool = False, keep_title: bool = False) -> DataFrame:
    """One row per reachable listing entry: its cleaned document, or an error saying what is broken."""
    pairs = pairs if pairs is not None else listing_product_pairs(c)
    details = c.pages.select(
        F.col("page_id").alias("product_page_id"),
        "is_product", "description", "has_table", "table_rows", "has_stock", "stars",
    )
    joined = pairs.join(details, "product_page_id", "left").withColumn("error", _error())
    staged = joined.withColumn("_writes", F.when(F.col("error").isNull(), document_writes()))
    staged = staged.withColumn("_entries", cleaned_entries(F.col("_writes")))
    extra = ["product_page_id"] * keep_page_id + ["title"] * keep_title
    return staged.select(
        "site_id",
        "category_url",
        "listing_url",
        "pos",
        "item_url",
        F.when(F.col("error").isNull(), document_map(F.col("_entries"))).alias("doc"),
        "error",
        *extra,
    )


def dead_product_links(c: Crawl, pairs: DataFrame | None = None) -> DataFrame:
    """Reachable entries whose product page has no current fetch, with the last status seen."""
    pairs = pairs if pairs is not None else listing_product_pairs(c)
    last = latest_fetch_status(c.fetches).select(F.col("url").alias("item_url"), F.col("last.status").alias("last_status"))
    return (
        pairs.where(F.col("item_url").isNotNull() & F.col("product_page_id").isNull())
        .join(last, "item_url", "left")
        .select("site_id", "category_url", "listing_url", "pos", "item_url", "last_status")
    )


def products_listed_twice(c: Crawl, pairs: DataFrame | None = None) -> DataFrame:
    """Products in two or more reachable listing entries, with entry and category counts."""
    pairs = pairs if pairs is not None else listing_product_pairs(c)
    return (
        pairs.where(F.col("item_url").isNotNull())
        .groupBy("site_id", "item_url")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("category_url").alias("categories"))
        .where(F.col("entries") >= 2)
    )


def _strip_fragment(c: Column) -> Column:
    return F.regexp_replace(c, "#.*$", "")


def links_between(c: Crawl) -> DataFrame:
    """The links from current pages to current pages as page ids ``(src, dst)``; fragments are ignored."""
    ids = _page_ids(c).select(F.col("url").alias("target"), F.col("page_id").alias("dst"))
    targets = c.pages.select(F.col("page_id").alias("src"), F.explode("links.target").alias("target"))
    return targets.withColumn("target", _strip_fragment(F.col("target"))).join(by_key(ids), "target").select("src", "dst")


def chain_shortcuts(chains: DataFrame) -> DataFrame:
    """Edges from each page of ``chains(category_url, page_id, page_no)`` to the page ``2^k`` next-links further, weighted ``2^k``.

    Each stands for a real path of that many links, so adding them to the
    link graph leaves every least distance unchanged while letting a search
    cross a long pagination chain in a logarithmic number of rounds.
    """
    lengths = chains.groupBy("category_url").agg(F.max("page_no").alias("_len"))
    powers = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.pow(F.lit(2), k).cast("int"))
    a = chains.join(lengths, "category_url").select(
        "category_url",
        F.col("page_id").alias("src"),
        "page_no",
        F.explode(F.filter(powers, lambda s: F.col("page_no") + s <= F.col("_len"))).alias("w"),
    )
    b = by_key(chains.select("category_url", F.col("page_id").alias("dst"), F.col("page_no").alias("_to")))
    return a.join(b, (a.category_url == b.category_url) & (a.page_no + a.w == b._to)).select(
        "src", "dst", F.col("w").cast("long").alias("w")
    )


def reachable_pages(c: Crawl) -> DataFrame:
    """Stored pages reachable from each seed's home page, with their least link distance."""
    # Pages go by their ids during the search, as each round holds and passes on many of them.
    roots = _home_pages(c).select(F.col("site_id").alias("group"), F.col("page_id").alias("url"))
    links = links_between(c).withColumn("w", F.lit(1).cast("long"))
    chains = category_page_chains(c).join(by_key(_page_ids(c)), "url")
    found = least_distances(c.pages.sparkSession, roots, links.unionByName(chain_shortcuts(chains)))
    return (
        found.withColumnRenamed("url", "page_id")
        .join(by_key(_page_ids(c)), "page_id")
        .select(F.col("group").alias("site_id"), "url", F.col("depth").cast("int").alias("depth"))
    )


def unreachable_pages(c: Crawl, reachable: DataFrame | None = None) -> DataFrame:
    """Current pages under a seed's root URL that no chain of links from its home page reaches."""
    reachable = reachable if reachable is not None else reachable_pages(c)
    # Roots are matched as equal prefixes; they have few lengths, as sites are few.
    sizes = [n for (n,) in c.seeds.select(F.length("root_url")).distinct().collect() if n is not None]
    prefixes = F.array(*(F.when(F.length("url") >= n, F.substring("url", 1, n)) for n in sizes)).cast("array<string>")
    under_root = (
        c.pages.select("url", F.explode(prefixes).alias("root_url"))
        .join(c.seeds.select("site_id", "root_url"), "root_url")
        .select("site_id", "url")
    )
    return under_root.join(by_key(reachable.select("site_id", "url")), ["site_id", "url"], "left_anti")


def category_chain_lengths(c: Crawl) -> DataFrame:
    """Per category chain: pages, listing entries, and whether it ends by looping back.

    A pagination health report: very long chains, chains without entries and
    chains whose last page links back into the chain stand out.
    """
    chains = category_page_chains(c)
    sizes = c.pages.select("url", F.coalesce(F.size("entries"), F.lit(0)).alias("_entries"))
    loops = pager_cycles(c, chains).select("site_id", "category_url", F.lit(True).alias("ends_in_loop"))
    return (
        chains.join(sizes, "url", "left")
        .groupBy("site_id", "category_url")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("_entries").cast("bigint").alias("entries"))
        .join(loops, ["site_id", "category_url"], "left")
        .select(
            "site_id",
            "category_url",
            "pages",
            "entries",
            F.coalesce("ends_in_loop", F.lit(False)).alias("ends_in_loop"),
        )
    )


PRICE_KEY = "Price (incl. tax)"


def _table_value(rows: Column, header: str) -> Column:
    """The last value written under ``header`` in a page's information table."""
    return F.try_element_at(F.filter(rows, lambda r: r["header"] == F.lit(header)), F.lit(-1))["value"]


def product_changes(site_pages: DataFrame) -> DataFrame:
    """Product pages whose two newest successful fetches differ in price or stock.

    For catalogue monitoring: each product URL's newest and second-newest
    good fetch (by fetch time, ties to the larger page_id), with the price
    including tax and the stock text of each, where either changed.
    """
    parsed = parse_pages(site_pages.where(successful(site_pages))).where(F.col("is_product"))
    facts = parsed.select(
        "url",
        "page_id",
        "fetched_at",
        _table_value(F.col("table_rows"), PRICE_KEY).alias("price"),
        _table_value(F.col("table_rows"), STOCK_KEY).alias("stock"),
    )
    value = F.struct("page_id", "fetched_at", "price", "stock")
    newest = facts.groupBy("url").agg(F.max_by(value, _newest()).alias("new"))
    older = facts.join(newest, "url").where(
        F.struct("fetched_at", "page_id") < F.struct("new.fetched_at", "new.page_id")
    )
    previous = older.groupBy("url").agg(F.max_by(value, _newest()).alias("old"))
    return (
        newest.join(previous, "url")
        .where(~F.col("old.price").eqNullSafe(F.col("new.price")) | ~F.col("old.stock").eqNullSafe(F.col("new.stock")))
        .select(
            "url",
            F.col("old.page_id").alias("old_page_id"),
            F.col("new.page_id").alias("new_page_id"),
            F.col("old.price").alias("old_price"),
            F.col("new.price").alias("new_price"),
            F.col("old.stock").alias("old_stock"),
            F.col("new.stock").alias("new_stock"),
        )
    )
