"""Page files as fetches, and the documents sink, on small made-up inputs."""

from __future__ import annotations

from keelson.plans import catalog
from keelson.plans.catalog_jobs import write_documents
from keelson.schema import DOCUMENT_SCHEMA
from keelson.sources.pages import read_page_files


def test_page_files_decode_with_their_charset(spark, tmp_path):
    # A made-up product page; the price sign is what a wrong decoding mangles.
    html = "<article class='product_page'><p class='instock availability'>x</p><table><tr><th>Tax</th><td>£1.50</td></tr></table></article>"
    folder = tmp_path / "site"
    folder.mkdir()
    (folder / "p.html").write_bytes(html.encode("utf-8"))
    right = read_page_files(spark, str(folder), "UTF-8", "http://shop.example/", str(folder) + "/")
    wrong = read_page_files(spark, str(folder), "ISO-8859-1")
    r = right.collect()[0]
    assert r.url.endswith("/p.html") and r.status == 200
    assert "£1.50" in r.html
    assert "Â£1.50" in wrong.collect()[0].html
    parsed = catalog.current_pages(right).collect()[0]
    assert parsed.table_rows[0].value == "£1.50"


def test_documents_round_trip_as_json_and_parquet(spark, tmp_path):
    rows = [
        (1, "c", "l", 0, "i", {"Title": "T", "Stars": None}, None),
        (1, "c", "l", 1, None, None, "no stored product page"),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    for fmt in ("parquet", "json"):
        out = str(tmp_path / fmt)
        write_documents(df, out, fmt)
        write_documents(df, out, fmt)
        back = spark.read.schema(DOCUMENT_SCHEMA).format(fmt).load(out)
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_parser_survives_awkward_web_pages(spark):
    import os

    from pyspark.sql import functions as F

    from keelson.operators.html import select_elements

    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    n = pages.count()
    titles = select_elements(pages, "title").where("pos = 0")
    assert titles.count() == n
    assert titles.where(F.col("text") == "").count() == 0
    links = select_elements(pages, "a", attr="href")
    assert links.where(~F.col("attrs")["href"].startswith("/")).count() == 0
    assert links.select("url").distinct().count() > 0
