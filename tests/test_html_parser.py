"""Per-page field extraction on small hand-written pages (all markup made up for the tests)."""

from __future__ import annotations

import gc

import pyarrow as pa

from keelson.operators.html import PIECE_BYTES, Element, _parse_batches, page_fields, parse_html

BASE = "http://shop.example/cat/list/index.html?x=1#top"


def test_lenient_markup_and_text():
    doc = parse_html(
        "<html><head><title> Tea &amp; <b>Cake</b> </title></head>"
        "<body><p>one<p>two<!-- hidden --><br>three</p></span><script>var a='</p>';</script></body>"
    )
    assert doc.find("title").text() == "Tea &Cake"
    body = doc.find("body")
    assert "hidden" not in body.text()
    assert body.text() == "onetwothree"


def test_links_resolved_with_dot_segments_and_fragment():
    html = '<a href="../../x/./y.html#frag">a</a><a name="no-href">b</a><a href=" sp ">c</a><a href="/é">d</a>'
    f = page_fields(BASE, html)
    assert [l["href"] for l in f["links"]] == ["../../x/./y.html#frag", " sp ", "/é"]
    assert f["links"][0]["target"] == "http://shop.example/x/y.html#frag"
    assert f["links"][2]["target"] == "http://shop.example/é"


def test_side_categories_and_listing():
    html = (
        '<body><div class="side_categories nav"><a href="all/index.html">All</a>'
        '<a href="a/index.html">A</a><a>no href</a><a href="b/index.html">B</a></div>'
        '<ol class="row"><li><article class="product_pod"><h3><a href="../p1/index.html" title="P &amp; 1">P</a></h3></article></li>'
        '<li><article class="product_pod"><h3>no link</h3></article></li>'
        '<li><article class="product_pod other"><h3><a href="p3.html">no title</a></h3></article></li></ol></body>'
    )
    f = page_fields("http://s.example/c/index.html", html)
    assert f["side_links"] == [
        "http://s.example/c/all/index.html",
        "http://s.example/c/a/index.html",
        "http://s.example/c/b/index.html",
    ]
    assert f["entries"] == [
        {"title": "P & 1", "item_url": "http://s.example/p1/index.html"},
        {"title": None, "item_url": None},
        {"title": None, "item_url": "http://s.example/c/p3.html"},
    ]


def test_not_a_listing_when_first_ol_has_no_pods():
    html = "<body><ol><li>x</li></ol><ol><article class='product_pod'><h3><a href='a'>t</a></h3></article></ol></body>"
    assert page_fields(BASE, html)["entries"] is None


def test_pager_next_link_skips_text_and_comments():
    html = (
        "<section><div><ol class='row'><li>x</li></ol>\n <!-- c -->\n"
        "<div><ul class='pager'><li class='current'>1</li><li class='next'><a href='page-2.html'>next</a></li></ul></div>"
        "</div></section>"
    )
    f = page_fields("http://s.example/c/index.html", html)
    assert f["has_row_list"] is True
    assert f["next_url"] == "http://s.example/c/page-2.html"
    last = page_fields(BASE, "<section><ol class='row'></ol><div><ul class='pager'></ul></div></section>")
    assert last["has_row_list"] is True and last["next_url"] is None
    assert page_fields(BASE, "<section><ol></ol></section>")["has_row_list"] is False


def test_product_parts():
    html = (
        "<article class='product_page'><div>"
        "<p class='instock availability'>\n In stock (3 available)\n</p>\n"
        "<p class='star-rating Four'><i></i></p></div>"
        "<div id='product_description'><h2>Description</h2></div>\n<p> Long <em>text</em> here </p>"
        "<table><tr><th>UPC</th><td>abc</td></tr><tr><td>no header</td></tr>"
        "<tr><th>Tax</th><td>Â£1.00</td></tr></table></article>"
    )
    f = page_fields(BASE, html)
    assert f["is_product"] and f["has_stock"] and f["has_table"]
    assert f["stars"] == "Four"
    assert f["description"] == "Longtexthere"
    assert f["table_rows"] == [
        {"header": "UPC", "value": "abc"},
        {"header": None, "value": "no header"},
        {"header": "Tax", "value": "Â£1.00"},
    ]


def test_missing_stars_and_description():
    html = "<article class='product_page'><p class='instock availability'>x</p><div>no stars</div><table></table></article>"
    f = page_fields(BASE, html)
    assert f["has_stock"] and f["stars"] is None and f["description"] is None and f["table_rows"] == []
    g = page_fields(BASE, "<article class='product_page'><p class='availability'>x</p></article>")
    assert g["has_stock"] is False and g["has_table"] is False and g["table_rows"] is None


def test_large_batches_are_parsed_in_bounded_pieces():
    page = "<title>t</title>" + "x" * (PIECE_BYTES // 4)
    html = [page] * 10 + [None, page * 9, page]
    rows = {"page_id": list(range(13)), "url": [BASE] * 13, "fetched_at": [None] * 13, "html": html}
    batch = pa.RecordBatch.from_pydict(rows, schema=pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("html", pa.string())]
    ))
    out = list(_parse_batches(iter([batch])))
    assert [i for b in out for i in b.column("page_id").to_pylist()] == list(range(13))
    assert max(b.num_rows for b in out) <= 4


def test_a_page_leaves_no_tree_for_the_cycle_collector():
    gc.collect()
    gc.disable()
    try:
        page_fields(BASE, "<body><ol><li><a href='x'>x</a><br></li></ol><p>open")
        assert not [o for o in gc.get_objects() if isinstance(o, Element)]
    finally:
        gc.enable()
