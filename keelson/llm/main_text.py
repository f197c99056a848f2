"""The main text of web pages, found with a site style tree.

The pages of one host are laid over each other: elements with the same path of
tags and classes form one node of the host's tree. A node's importance is the
entropy, over the pages that have it, of what it says (content) and of how it is
built (presentation). Menus, notices and footers say the same on every page and
score near 0; articles score near 1. Each page loses the text of the nodes that are
unimportant on its host.

What is left may lie in ``<article>`` or ``<main>`` elements and outside them. The
part with the most text over all pages of this layout is the main text, so a teaser
card marked as an article does not win over the story beside it. Tags and class
names are evidence that needs no other page, so a host with a single page is
read as well.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Set
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches
from keelson.llm.components import saved

CONTENT_SHARE = 0.9
# Below this importance, and on so many pages of its host, a node is dropped. Inside an article
# the tags speak for it, so it must say the same nearly everywhere and on more pages.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 3
LEAST_IN_ARTICLE, LEAST_PAGES_IN_ARTICLE = 0.05, 5
# Text in an article counts so many times when it is weighed against the text outside.
ARTICLE_WEIGHT = 4
# Read as browsers do: a quote opens a value only after an equals sign, and a tag left open takes all up
# to the next ">". No part is read twice, whatever is left open.
TAG = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--(?:>|.*?-->|.*)|[!?/][^>]*+>?)""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?+""")
# Elements whose content is no text of the page, with the tag that ends each.
HIDDEN = {t: re.compile(rf"</{t}\b[^>]*+>?", re.I) for t in ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "title")}
VOID = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "col", "area", "base", "embed", "track", "param"}
INLINE = {"a", "b", "i", "em", "strong", "span", "u", "s", "small", "sub", "sup", "code", "mark", "abbr", "cite", "q",
          "font", "time", "label", "tt", "kbd", "samp", "var", "big", "del", "ins", "bdi", "bdo", "data", "dfn"}
# Roles that are not the article's text, by tag or by a word of a class, id or role.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "head", "header", "button", "select", "dialog", "menu"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "sidebar", "menu", "nav",
               "navigation", "navbar", "breadcrumb", "breadcrumbs", "footer", "notice", "cookie", "cookies", "consent",
               "comment", "comments", "respond", "replies", "share", "social", "related", "newsletter", "subscribe",
               "popup", "modal", "login", "search", "widget", "pagination", "pager", "masthead", "complementary"}
ARTICLE_TAGS = {"article", "main"}


class Block(NamedTuple):
    """A run of text between block borders."""

    # Its node in the host's tree.
    node: int
    text: str
    # Whether tags or names tell that it is no part of the main text.
    aside: bool
    # The node of the outermost article around it, 0 outside.
    root: int


class _Element(NamedTuple):
    tag: str
    node: int
    aside: bool
    root: int
    # The innermost doubtful element around it, by number.
    doubt: int


def _stable(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tags(html: str) -> Iterator[tuple[str, str, str, bool]]:
    """``(text before, tag, attributes, closing)`` for every tag, then the text after the last with an empty tag."""
    at, endless = 0, set()
    while m := TAG.search(html, at):
        text, at, tag = html[at : m.start()], m.end(), (m[2] or "").lower()
        if tag in HIDDEN and not m[1] and not m[3].endswith("/") and tag not in endless:
            end = HIDDEN[tag].search(html, at)
            if end:
                at = end.end()
            elif tag in ("script", "style"):
                at = len(html)
            else:
                endless.add(tag)
        yield text, "" if tag in HIDDEN else tag, m[3] or "", bool(m[1])
    yield html[at:], "", "", False


def _names(attributes: str) -> str:
    """Class, id and role of an element; numbers in them, which often count pages or posts, are all alike."""
    found = (a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))
    return re.sub(r"[0-9]+", "0", " ".join(found).lower())


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are taken as browsers do, roughly.

    A form, or an element whose name tells of an aside, is none if it holds more text of its own than
    all that stands outside such elements: it then wraps the page or its article.
    """
    stack = [_Element("", 0, False, 0, 0)]
    open_tags: Counter[str] = Counter()
    blocks: list[Block] = []
    # The doubtful element around each doubtful one and around each block.
    outer, around = [0], []
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            blocks.append(Block(top.node, text, top.aside, top.root))
            around.append(top.doubt)

    for text, tag, attributes, closing in _tags(html):
        parts.append(text)
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            parts.append(" ")
            continue
        close_block()
        if closing:
            while open_tags[tag]:
                last = stack.pop().tag
                open_tags[last] -= 1
                if last == tag:
                    break
            continue
        # A paragraph or heading ends where the next block element starts.
        if stack[-1].tag == "p" or tag == "li" and stack[-1].tag == "li":
            open_tags[stack.pop().tag] -= 1
        _, parent, aside, root, doubt = stack[-1]
        names = _names(attributes) if attributes else ""
        node = _stable(f"{parent} {tag} {names}")
        # An article may have a header of its own, with its title.
        lost = tag in ASIDE_TAGS and not (tag == "header" and root)
        if tag == "form" or not lost and names and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", names)):
            lost = False
            outer.append(doubt)
            doubt = len(outer) - 1
        stack.append(_Element(tag, node, aside or lost, root or (node if tag in ARTICLE_TAGS else 0), doubt))
        open_tags[tag] += 1
    close_block()
    own = {0: 0}
    for block, doubt in zip(blocks, around, strict=True):
        if not block.aside:
            own[doubt] = own.get(doubt, 0) + len(block.text)
    # Text outside all doubtful elements comes first, so it wins a tie.
    doubt = max(own, key=own.__getitem__)
    wrappers = {0}
    while doubt:
        wrappers.add(doubt)
        doubt = outer[doubt]
    return [b._replace(aside=b.aside or d not in wrappers) for b, d in zip(blocks, around, strict=True)]


def _layout(blocks: list[Block]) -> int:
    """A name for the articles that a page has, alike for pages built alike."""
    return _stable(repr(sorted({b.root for b in blocks})))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def _entropy(counts: DataFrame, name: str) -> DataFrame:
    """Entropy of each node's values, 0 where all pages agree to 1 where all differ."""
    sums = counts.groupBy("host", "node").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"))
    return sums.select("host", "node", "m", F.when(F.col("m") > 1, 1 - F.col("s") / F.col("m") / F.log("m")).otherwise(1.0).alias(name))


def _page_nodes(html: str) -> list[tuple]:
    """``(layout, root, node, content, presentation, chars, page)`` for every node of a page with text of its own."""
    blocks = [b for b in read_blocks(html) if not b.aside]
    texts: dict[tuple[int, int], list[str]] = {}
    for b in blocks:
        texts.setdefault((b.root, b.node), []).append(b.text)
    layout, page = _layout(blocks), _stable("\n".join(b.text for b in blocks))
    return [(layout, *at, _stable(" ".join(t)), len(t), sum(map(len, t)), page) for at, t in texts.items()]


def style_trees(pages: DataFrame) -> DataFrame:
    """``(host, nodes, layouts)``: each host's unimportant nodes, and where pages of each layout have their main text.

    Pages with equal texts count once, so copies of an article don't make it look like a notice. Only
    digests and lengths are shuffled, spread by page, so a host with most of the pages is no burden for one task.
    """
    rows = pages.select(_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    out = "host string, layout bigint, root bigint, node bigint, content bigint, presentation bigint, chars bigint, page bigint"
    schema = arrow_schema(out)

    def nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True)
        found = [(host, *node) for host, html in pairs for node in _page_nodes(html)]
        columns = zip(*found, strict=True) if found else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    seen = map_batches(rows, "html", nodes, out).distinct()
    counts = saved(seen.groupBy(*(c for c in seen.columns if c != "page")).agg(F.count("*").alias("n")))
    content = _entropy(counts.groupBy("host", "node", "content").agg(F.sum("n").alias("n")), "content")
    presentation = _entropy(counts.groupBy("host", "node", "presentation").agg(F.sum("n").alias("n")), "presentation")
    both = content.join(presentation.drop("m"), ["host", "node"])
    importance = (CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.col("presentation")).alias("importance")
    inside = F.col("root") != 0
    low = counts.select("host", "node", "root").distinct().join(both.select("host", "node", "m", importance), ["host", "node"]).where(
        (F.col("m") >= F.when(inside, LEAST_PAGES_IN_ARTICLE).otherwise(LEAST_PAGES))
        & (F.col("importance") < F.when(inside, LEAST_IN_ARTICLE).otherwise(LEAST_IMPORTANCE))
    )
    low = saved(low.select("host", "node"))
    sizes = counts.join(low, ["host", "node"], "left_anti").groupBy("host", "layout", "root").agg(F.sum(F.col("n") * F.col("chars")).alias("size"))
    weighed = F.struct(F.col("size") * F.when(inside, ARTICLE_WEIGHT).otherwise(1), inside, "root")
    main = sizes.groupBy("host", "layout").agg(F.max_by("root", weighed).alias("root"))
    layouts = main.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("layout", "root"))).alias("layouts"))
    return low.groupBy("host").agg(F.collect_set("node").alias("nodes")).join(layouts, "host", "full")


def main_text(html: str, unimportant: Set[int] = frozenset(), layouts: Mapping[int, int] | None = None) -> str:
    """The page's text without its unimportant nodes, blocks parted by an empty line.

    ``layouts`` says in which article (0: outside) pages of a layout have their main text; a page of no
    known layout is weighed by itself. An article that its whole host repeats stays.
    """
    blocks = [b for b in read_blocks(html) if not b.aside]
    root = (layouts or {}).get(_layout(blocks))
    if root is None:
        sizes: Counter[int] = Counter()
        for b in blocks:
            if b.node not in unimportant:
                sizes[b.root] += len(b.text) * (ARTICLE_WEIGHT if b.root else 1)
        root = max(sizes, key=lambda r: (sizes[r], r != 0, r), default=0)
    blocks = [b for b in blocks if b.root == root]
    kept = [b.text for b in blocks if b.node not in unimportant]
    return "\n\n".join(kept or [b.text for b in blocks if root])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages(page_id, url, html)``.

    A null html gives an empty text, and so does a page without main text. Repeated rows are all
    returned. Whole pages are read, in time proportional to their length.
    """
    trees = saved(style_trees(pages))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host(F.col("url")).alias("host"))
    rows = rows.join(trees, "host", "left").select("page_id", "url", "html", "nodes", "layouts")
    out = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("html", "nodes", "layouts")), strict=True)
        texts = pa.array([main_text(html, set(nodes or ()), dict(layouts or ())) for html, nodes, layouts in rows], pa.string())
        return pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts})

    return map_batches(rows, "html", extract, out)
