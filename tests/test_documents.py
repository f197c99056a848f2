"""Product documents built from made-up catalogue pages.

All page markup, titles and prices here are invented for the tests.
"""

from __future__ import annotations

from keelson.operators.html import PARSED_PAGE_SCHEMA, page_fields
from keelson.plans import catalog as cat

ROOT = "http://t.example/"


def product(rows, stock=True, stars="Two", desc=None):
    parts = ["<article class='product_page'><div>"]
    if stock:
        parts.append("<p class='instock availability'>x</p>")
    if stars:
        parts.append(f"<p class='star-rating {stars}'></p>")
    parts.append("</div>")
    if desc is not None:
        parts.append(f"<div id='product_description'></div><p>{desc}</p>")
    parts.append("<table>" + "".join(f"<tr><th>{h}</th><td>{v}</td></tr>" for h, v in rows) + "</table></article>")
    return "".join(parts)


PAGES = {
    ROOT: "<body><div class='side_categories'><a href='all.html'>All</a><a href='c1.html'>C1</a></div></body>",
    ROOT + "c1.html": (
        "<body><section><ol class='row'>"
        + "".join(
            f"<article class='product_pod'><h3><a href='p{i}.html' title='Book {i}'>b</a></h3></article>"
            for i in range(1, 6)
        )
        + "</ol><div></div></section></body>"
    ),
    ROOT + "p1.html": product(
        [("UPC", "u1"), ("Price (excl. tax)", "£10.00"), ("Price (incl. tax)", "Â£12.00"), ("Availability", "In stock (7 available)")],
        desc="Nice",
    ),
    ROOT + "p2.html": product([("UPC", "u2"), ("Tax", "£1"), ("Tax", "£2"), ("Price excl tax", "zzz"), ("Price (excl. tax)", "£3")], stars=None),
    ROOT + "p3.html": product([("UPC", "u3"), ("Availability", "Out of stock")]),
    ROOT + "p4.html": "<article class='product_page'><table><tr><td>no th</td></tr></table><p class='instock availability'></p></article>",
}


def crawl(spark):
    rows = []
    for i, (url, html) in enumerate(PAGES.items()):
        f = page_fields(url, html)
        f.update(page_id=i + 1, url=url, fetched_at=None)
        rows.append(f)
    pages = spark.createDataFrame(rows, PARSED_PAGE_SCHEMA)
    seeds = spark.createDataFrame([(1, ROOT, None)], "site_id bigint, root_url string, added_at timestamp_ntz")
    return cat.Crawl(seeds, pages, None)


def test_documents_clean_and_collide(spark):
    docs = {r.item_url.rsplit("/", 1)[1]: r for r in cat.product_documents(crawl(spark)).collect()}
    d1 = docs["p1.html"].doc
    assert d1 == {
        "Title": "Book 1",
        "Description": "Nice",
        "UPC": "u1",
        "Price_excl_tax": "10.00",
        "Price_incl_tax": "£12.00",
        "Availability": "7",
        "Stars": "Two",
        "Tax": "",
    }
    d2 = docs["p2.html"].doc
    # 'Price excl tax' and 'Price (excl. tax)' collide after renaming; the later-written key wins.
    assert d2["Price_excl_tax"] == "3"
    assert d2["Tax"] == "2" and d2["Stars"] is None and d2["Availability"] is None
    assert docs["p3.html"].doc["Availability"] is None
    assert docs["p4.html"].doc is None and docs["p4.html"].error is not None
    assert docs["p5.html"].doc is None and docs["p5.html"].error == "no stored product page"


def test_key_collisions(spark):
    rows = {(r.url.rsplit("/", 1)[1], r.key): (r.writes, r.last_value) for r in cat.document_key_collisions(crawl(spark)).collect()}
    assert rows == {("p2.html", "Tax"): (2, "£2"), ("p2.html", "Price_excl_tax"): (2, "£3")}
