"""The catalogue stream converges to the batch extraction however fetches arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keelson.plans import catalog_jobs as jobs
from keelson.sources.tables import read_table
from keelson.streaming.catalog_stream import ENTRY, entry_documents, page_fetch_stream, refreshed_documents, run_catalog_stream
from tests.conftest import as_bag, data_dir, norm


def rows(df):
    return as_bag([tuple(norm(x) for x in r) for r in df.collect()])


def test_stream_matches_batch_after_restarts(spark, tmp_path):
    base = data_dir("sf0.001")
    want = rows(jobs.extract_catalog(spark, base, str(tmp_path / "batch")))
    fetches = read_table(spark, base, "site_pages").orderBy(F.rand(3))
    pieces = fetches.randomSplit([1.0, 1.0, 1.0], seed=4)
    incoming = tmp_path / "incoming"
    os.makedirs(incoming)
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))
    seeds = read_table(spark, base, "crawl_seeds")
    root, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def arrive(i):
        src = tmp_path / f"staged{i}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(src / f, incoming / f"part{i}-{f}")

    # The newest pieces arrive first: later fetches of a URL may precede older ones.
    arrive(2)
    run_catalog_stream(spark, seeds, page_fetch_stream(spark, str(incoming), "*.parquet", 1), root, ckpt)
    arrive(0)
    arrive(1)
    got = run_catalog_stream(spark, seeds, page_fetch_stream(spark, str(incoming), "*.parquet", 1), root, ckpt)
    assert rows(got) == want


def test_only_touched_products_and_new_entries_are_rebuilt(spark):
    crawl = jobs.crawl(spark, data_dir("sf0.001"), with_chains=True)
    entries = jobs.cat.listing_product_pairs(crawl).select(*ENTRY)
    fresh = entry_documents(entries, crawl.pages)
    want = rows(fresh.select("category_url", "listing_url", "pos", "doc", "error"))
    products = [r.item_url for r in fresh.where("error IS NULL").select("item_url").distinct().orderBy("item_url").limit(2).collect()]
    # Stored documents carry a mark that a rebuilt one loses.
    stored = fresh.withColumn("error", F.lit("as stored"))
    touched = spark.createDataFrame([(products[0],)], "url string")

    same_links = refreshed_documents(stored, touched, crawl.pages)
    assert same_links.count() == len(want)
    rebuilt = same_links.where("error IS NULL OR error != 'as stored'")
    assert {r.item_url for r in rebuilt.collect()} == {products[0]}

    # One product was not listed before, and one stored entry is no longer listed.
    before = stored.where(F.col("item_url").isNull() | (F.col("item_url") != products[1]))
    gone = before.limit(1).withColumn("listing_url", F.lit("no longer listed"))
    relinked = refreshed_documents(before.unionByName(gone), touched, crawl.pages, entries)
    assert relinked.count() == len(want)
    assert {r.item_url for r in relinked.where("error IS NULL OR error != 'as stored'").collect()} == set(products)
