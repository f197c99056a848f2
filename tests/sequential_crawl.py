"""A plain-Python, one-page-at-a-time walk of a stored crawl, used as the brute-force check.

It follows the same rules as the Spark jobs one page and one link at a time
(as a sequential crawler would), using the same per-page field extraction.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque

import pyarrow.parquet as pq

from keelson.operators.html import page_fields

STOCK = re.compile(r"In stock \((.*) available\)")
PRICES = ("Price (excl. tax)", "Price (incl. tax)", "Tax")


def load(base: str):
    seeds = pq.read_table(f"{base}/crawl_seeds.parquet").to_pylist()
    fetches = pq.read_table(f"{base}/site_pages.parquet").to_pylist()
    return seeds, fetches


def newest(rows):
    return max(rows, key=lambda r: (r["fetched_at"], r["page_id"]))


def current(fetches):
    by_url = defaultdict(list)
    for f in fetches:
        if f["status"] == 200 and f["html"] is not None:
            by_url[f["url"]].append(f)
    out = {}
    for url, rows in by_url.items():
        top = newest(rows)
        fields = page_fields(url, top["html"])
        fields.update(page_id=top["page_id"], fetched_at=top["fetched_at"], html=top["html"])
        out[url] = fields
    return out


def category_links(seeds, pages):
    out = []
    for s in seeds:
        home = pages.get(s["root_url"])
        if home is None or home["side_links"] is None:
            continue
        for pos, target in enumerate(home["side_links"]):
            if pos >= 1:
                out.append((s["site_id"], pos, target))
    return out


def chains(seeds, pages):
    out = []
    starts = sorted({(site, url) for site, _, url in category_links(seeds, pages)})
    for site, cat in starts:
        if cat not in pages:
            continue
        seen, page, n = set(), cat, 0
        while page is not None and page in pages and page not in seen:
            n += 1
            seen.add(page)
            out.append((site, cat, page, n))
            p = pages[page]
            page = p["next_url"] if p["has_row_list"] else None
    return out


def pairs(seeds, pages):
    out = []
    for site, cat, url, _ in chains(seeds, pages):
        for pos, e in enumerate(pages[url]["entries"] or []):
            item = e["item_url"]
            pid = pages[item]["page_id"] if item is not None and item in pages else None
            out.append((site, cat, url, pos, e["title"], item, pid))
    return out


def document(title, p):
    if not p["is_product"]:
        return None
    if not p["has_table"] or any(r["header"] is None or r["value"] is None for r in p["table_rows"]):
        return None
    if not p["has_stock"]:
        return None
    d = defaultdict(str)
    d["Title"] = title
    if p["description"] is not None:
        d["Description"] = p["description"]
    for r in p["table_rows"]:
        d[r["header"]] = r["value"]
    d["Stars"] = p["stars"]
    m = STOCK.search(d["Availability"])
    d["Availability"] = m.group(1) if m else None
    for k in PRICES:
        d[k] = d[k][1:]
    return {k.replace(" ", "_").replace(".", "").replace("(", "").replace(")", ""): v for k, v in d.items()}


def documents(seeds, pages):
    by_id = {p["page_id"]: p for p in pages.values()}
    out = []
    for site, cat, url, pos, title, item, pid in pairs(seeds, pages):
        doc = document(title, by_id[pid]) if pid is not None else None
        out.append((site, cat, url, pos, item, doc, doc is None))
    return out


def reachable(seeds, pages):
    out = []
    for s in seeds:
        root = s["root_url"]
        if root not in pages:
            continue
        depth = {root: 0}
        queue = deque([root])
        while queue:
            u = queue.popleft()
            for link in pages[u]["links"]:
                v = link["target"].split("#", 1)[0]
                if v in pages and v not in depth:
                    depth[v] = depth[u] + 1
                    queue.append(v)
        out.extend((s["site_id"], u, d) for u, d in depth.items())
    return out
