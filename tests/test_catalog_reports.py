"""Typed products and category comparisons on hand-made documents."""

from __future__ import annotations

from decimal import Decimal

from keelson.plans import catalog_jobs
from tests.conftest import data_dir

DOCS = "item_url string, doc map<string,string>"


def test_every_stored_product_is_typed(spark):
    base = data_dir("sf0.001")
    products = catalog_jobs.typed_products(spark, base)
    assert products.count() == catalog_jobs.merge_product_documents(spark, base).count() > 0
    assert products.where("price_incl_tax is not null").count() > 0
    report = catalog_jobs.category_price_report(spark, base)
    assert report.where("products > 0 and min_price <= mean_price and mean_price <= max_price").count() == report.count() > 0
