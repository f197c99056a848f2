"""One lenient parse per stored page, on the executors, into compact fields.

Pages are parsed with the standard library's ``html.parser`` into a small
element tree that tolerates what real pages do: unclosed and stray end tags
(an end tag closes the nearest open element of that name, or is ignored),
void elements, comments and character references. Each page yields one row
of the fields the catalogue jobs need (links, title, listing entries, pager,
product parts), so the raw HTML is read once and never shuffled.

The per-page code is a small helper; everything around it (choosing current
fetches, following links, building documents) is done with Spark joins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit, urlunsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound command frame image isindex keygen menuitem nextid spacer".split()
)
# Text inside these elements is not part of an element's text.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class Element:
    """An element of a page; ``page`` lists all of them in document order, descendants right after their element."""

    __slots__ = ("tag", "attrs", "children", "parent", "page", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent
        self.page: list[Element] = [] if parent is None else parent.page
        self.page.append(self)
        self.start = len(self.page)
        self.end: int | None = None

    def close(self) -> None:
        """Say that the elements so far are all that lie inside this one or before it."""
        self.end = len(self.page)

    def release(self) -> None:
        """Take the page's tree apart, so that its memory is free at once and not only when cycles are collected."""
        for el in self.page:
            el.parent = None
            el.children = []
        self.page.clear()

    # -- navigation ---------------------------------------------------------
    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (self excluded)."""
        return iter(self.page[self.start : self.end])

    def find(self, tag: str, cls: str | None = None, **attrs: str | bool) -> Element | None:
        for el in self.find_all(tag, cls, **attrs):
            return el
        return None

    def find_all(self, tag: str, cls: str | None = None, **attrs: str | bool) -> Iterator[Element]:
        for el in self.iter():
            if el.tag == tag and el.matches(cls, **attrs):
                yield el

    def matches(self, cls: str | None = None, **attrs: str | bool) -> bool:
        if cls is not None and cls not in self.classes():
            return False
        for name, want in attrs.items():
            have = self.attrs.get(name)
            if want is True:
                if have is None:
                    return False
            elif have != want:
                return False
        return True

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def class_string(self) -> str:
        return " ".join(self.classes())

    def next_element(self) -> Element | None:
        """The next sibling that is an element (text and comments skipped)."""
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in sibs[i + 1 :]:
            if isinstance(c, Element):
                return c
        return None

    def text(self) -> str:
        """Text pieces, each stripped, joined with no separator."""
        out: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                piece = node.strip()
                if piece:
                    out.append(piece)
            elif node.tag not in NON_TEXT_ELEMENTS:
                stack.extend(reversed(node.children))
        return "".join(out)


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        # Whether markup came since the last text, which then starts a new piece.
        self.cut = True

    def updatepos(self, i, j):
        """Line numbers are not needed, and counting them takes time."""
        return j

    def _attrs(self, attrs: list[tuple[str, str | None]]) -> dict[str, str]:
        out: dict[str, str] = {}
        for k, v in attrs:
            out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        self.cut = True
        el = Element(tag, self._attrs(attrs), self.open[-1])
        self.open[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)
        else:
            el.close()

    def handle_startendtag(self, tag, attrs):
        self.cut = True
        el = Element(tag, self._attrs(attrs), self.open[-1])
        self.open[-1].children.append(el)
        el.close()

    def handle_endtag(self, tag):
        self.cut = True
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                for el in self.open[i:]:
                    el.close()
                del self.open[i:]
                return

    def handle_comment(self, data):
        self.cut = True

    def handle_data(self, data):
        # The parser hands over "a < b" in three parts, which are one text.
        pieces = self.open[-1].children
        if self.cut or not pieces:
            pieces.append(data)
        else:
            pieces[-1] += data
        self.cut = False


def parse_html(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _resolve(base: str, href: str) -> str | None:
    """The absolute URL of a link, without dot segments; None where it is malformed."""
    try:
        target = urljoin(base, href)
        parts = urlsplit(target)
    except ValueError:
        return None
    if "/." in parts.path and parts.netloc and not parts.path.startswith("//"):
        return urljoin(f"{parts.scheme}://{parts.netloc}/", urlunsplit(("", "", *parts[2:])))
    return target


def page_fields(url: str, html: str) -> dict:
    """All catalogue fields of one page (see ``PARSED_PAGE_SCHEMA``)."""
    doc = parse_html(html)
    title_el = doc.find("title")
    links = [
        {"href": a.attrs["href"], "target": _resolve(url, a.attrs["href"])}
        for a in doc.find_all("a", href=True)
    ]
    side = doc.find("div", "side_categories")
    side_links = (
        None if side is None else [_resolve(url, a.attrs["href"]) for a in side.find_all("a", href=True)]
    )

    entries = None
    body = doc.find("body")
    first_ol = body.find("ol") if body is not None else None
    if first_ol is not None:
        pods = list(first_ol.find_all("article", "product_pod"))
        if pods:
            entries = []
            for pod in pods:
                h3 = pod.find("h3")
                a = h3.find("a", href=True) if h3 is not None else None
                if a is None:
                    entries.append({"title": None, "item_url": None})
                else:
                    entries.append({"title": a.attrs.get("title"), "item_url": _resolve(url, a.attrs["href"])})

    has_row_list, next_url = False, None
    section = doc.find("section")
    row_ol = section.find("ol", "row") if section is not None else None
    if row_ol is not None:
        has_row_list = True
        after = row_ol.next_element()
        pager = after.find("ul", "pager") if after is not None else None
        nxt = pager.find("li", "next") if pager is not None else None
        a = nxt.find("a", href=True) if nxt is not None else None
        if a is not None:
            next_url = _resolve(url, a.attrs["href"])

    product = doc.find("article", "product_page")
    description = rows = None
    has_table = has_stock = False
    stars = None
    if product is not None:
        marker = product.find("div", id="product_description")
        after = marker.next_element() if marker is not None else None
        description = after.text() if after is not None else None
        table = product.find("table")
        if table is not None:
            has_table = True
            rows = []
            for tr in table.find_all("tr"):
                th, td = tr.find("th"), tr.find("td")
                rows.append(
                    {
                        "header": th.text() if th is not None else None,
                        "value": td.text() if td is not None else None,
                    }
                )
        stock = next(
            (p for p in product.find_all("p") if p.class_string() == "instock availability"), None
        )
        if stock is not None:
            has_stock = True
            after = stock.next_element()
            if after is not None and after.tag == "p":
                cls = after.class_string()
                if cls.startswith("star-rating "):
                    stars = cls[len("star-rating ") :]
    fields = {
        "title": title_el.text() if title_el is not None else None,
        "links": links,
        "side_links": side_links,
        "entries": entries,
        "has_row_list": has_row_list,
        "next_url": next_url,
        "is_product": product is not None,
        "description": description,
        "has_table": has_table,
        "table_rows": rows,
        "has_stock": has_stock,
        "stars": stars,
    }
    doc.release()
    return fields


PARSED_FIELDS = StructType(
    [
        StructField("title", StringType()),
        StructField(
            "links",
            ArrayType(StructType([StructField("href", StringType()), StructField("target", StringType())])),
        ),
        StructField("side_links", ArrayType(StringType())),
        StructField(
            "entries",
            ArrayType(StructType([StructField("title", StringType()), StructField("item_url", StringType())])),
        ),
        StructField("has_row_list", BooleanType()),
        StructField("next_url", StringType()),
        StructField("is_product", BooleanType()),
        StructField("description", StringType()),
        StructField("has_table", BooleanType()),
        StructField(
            "table_rows",
            ArrayType(StructType([StructField("header", StringType()), StructField("value", StringType())])),
        ),
        StructField("has_stock", BooleanType()),
        StructField("stars", StringType()),
    ]
)

PARSED_PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        *PARSED_FIELDS.fields,
    ]
)


# HTML parsed between two results: trees and fields are many times its size.
PIECE_BYTES = 1 << 18


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of pages with about ``PIECE_BYTES`` of HTML (one page at least)."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
        if i > start and size + (length or 0) > PIECE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(PARSED_PAGE_SCHEMA)
    for piece in (p for batch in batches for p in _pieces(batch)):
        cols = piece.to_pydict()
        out = []
        for pid, url, at, html in zip(cols["page_id"], cols["url"], cols["fetched_at"], cols["html"]):
            row = page_fields(url, html or "")
            row.update(page_id=pid, url=url, fetched_at=at)
            out.append(row)
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``(page_id, url, fetched_at, html)`` rows into ``PARSED_PAGE_SCHEMA`` rows.

    Runs as a ``mapInArrow`` stage right after the scan. This module is
    shipped to the Python workers by value, so executors need no installed copy.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = pages.select("page_id", "url", "fetched_at", "html")
    return rows.mapInArrow(_parse_batches, PARSED_PAGE_SCHEMA)


__all__ = ["ELEMENT_SCHEMA", "PARSED_PAGE_SCHEMA", "Element", "page_fields", "parse_html", "parse_pages", "select_elements"]


ELEMENT_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("pos", IntegerType()),
        StructField("tag", StringType()),
        StructField("text", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
    ]
)


def _element_batches(tag: str, cls: str | None, element_id: str | None, attr: str | None):
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(ELEMENT_SCHEMA)
    wanted = {}
    if element_id is not None:
        wanted["id"] = element_id
    if attr is not None:
        wanted[attr] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in _pieces(batch)):
            cols = piece.to_pydict()
            out = []
            for url, html in zip(cols["url"], cols["html"]):
                doc = parse_html(html or "")
                for pos, el in enumerate(doc.find_all(tag, cls, **wanted)):
                    out.append(
                        {"url": url, "pos": pos, "tag": el.tag, "text": el.text(), "attrs": list(el.attrs.items())}
                    )
                doc.release()
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


def select_elements(
    pages: DataFrame,
    tag: str,
    cls: str | None = None,
    element_id: str | None = None,
    attr: str | None = None,
) -> DataFrame:
    """Every element of ``tag`` (optionally with class ``cls``, id ``element_id``,
    or an ``attr`` attribute) in each page of ``pages(url, html)``, in document order.

    Returns ``(url, pos, tag, text, attrs)``; ``text`` is the element text
    (pieces stripped and joined) and ``attrs`` its decoded attributes.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = pages.select("url", "html")
    return rows.mapInArrow(_element_batches(tag, cls, element_id, attr), ELEMENT_SCHEMA)
