"""Catalogue jobs against a sequential plain-Python walk of the same stored crawl."""

from __future__ import annotations

import pytest

from keelson.plans import catalog_jobs as jobs
from tests import sequential_crawl as ref
from tests.conftest import as_bag, data_dir, norm

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def world(request):
    base = data_dir(request.param)
    seeds, fetches = ref.load(base)
    return base, seeds, ref.current(fetches), fetches


def bag(rows):
    return as_bag([tuple(norm(x) for x in r) for r in rows])


def test_current_fetches(spark, world):
    base, _, pages, _ = world
    got = bag(jobs.latest_page_fetches(spark, base).collect())
    want = bag((u, p["page_id"], p["fetched_at"], p["html"]) for u, p in pages.items())
    assert got == want


def test_titles_and_links(spark, world):
    base, _, pages, _ = world
    assert bag(jobs.page_title_texts(spark, base).collect()) == bag((u, p["title"]) for u, p in pages.items())
    want = [(u, i, l["href"], l["target"]) for u, p in pages.items() for i, l in enumerate(p["links"])]
    assert bag(jobs.page_links_resolved(spark, base).collect()) == bag(want)


def test_category_links(spark, world):
    base, seeds, pages, _ = world
    assert bag(jobs.category_links(spark, base).collect()) == bag(ref.category_links(seeds, pages))


def test_chains(spark, world):
    base, seeds, pages, _ = world
    got = jobs.category_page_chains(spark, base).collect()
    assert bag(got) == bag(ref.chains(seeds, pages))


def test_listing_product_pairs(spark, world):
    base, seeds, pages, _ = world
    got = jobs.listing_product_pairs(spark, base).collect()
    assert bag(got) == bag(ref.pairs(seeds, pages))


def test_documents(spark, world):
    base, seeds, pages, _ = world
    got = [
        (r.site_id, r.category_url, r.listing_url, r.pos, r.item_url, r.doc, r.error is not None)
        for r in jobs.product_documents(spark, base).collect()
    ]
    assert bag(got) == bag(ref.documents(seeds, pages))
    assert all((r[5] is None) == r[6] for r in got)


def test_reachable(spark, world):
    base, seeds, pages, _ = world
    assert bag(jobs.reachable_pages(spark, base).collect()) == bag(ref.reachable(seeds, pages))


def test_unreachable(spark, world):
    base, seeds, pages, _ = world
    reached = {(s, u) for s, u, _ in ref.reachable(seeds, pages)}
    want = [
        (s["site_id"], u)
        for s in seeds
        for u in pages
        if u.startswith(s["root_url"]) and (s["site_id"], u) not in reached
    ]
    assert bag(jobs.unreachable_pages(spark, base).collect()) == bag(want)


def test_pager_cycles(spark, world):
    base, seeds, pages, _ = world
    chain = ref.chains(seeds, pages)
    last = {}
    for site, cat, url, n in chain:
        if n > last.get(cat, (0, None))[0]:
            last[cat] = (n, url, site)
    want = []
    for cat, (n, url, site) in last.items():
        nxt = pages[url]["next_url"] if pages[url]["has_row_list"] else None
        hits = [m for s, c, u, m in chain if c == cat and u == nxt]
        if hits:
            want.append((site, cat, url, nxt, hits[0]))
    assert bag(jobs.pager_cycles(spark, base).collect()) == bag(want)


def test_products_listed_twice(spark, world):
    base, seeds, pages, _ = world
    groups = {}
    for site, cat, _, _, _, item, _ in ref.pairs(seeds, pages):
        if item is not None:
            groups.setdefault((site, item), []).append(cat)
    want = [(s, i, len(c), len(set(c))) for (s, i), c in groups.items() if len(c) >= 2]
    assert bag(jobs.products_listed_twice(spark, base).collect()) == bag(want)


def test_dead_links(spark, world):
    base, seeds, pages, fetches = world
    by_url = {}
    for f in fetches:
        by_url.setdefault(f["url"], []).append(f)
    want = [
        (site, cat, url, pos, item, ref.newest(by_url[item])["status"] if item in by_url else None)
        for site, cat, url, pos, _, item, pid in ref.pairs(seeds, pages)
        if item is not None and pid is None
    ]
    assert bag(jobs.dead_product_links(spark, base).collect()) == bag(want)


def test_category_chain_lengths(spark, world):
    base, seeds, pages, _ = world
    chain = ref.chains(seeds, pages)
    stats = {}
    for site, cat, url, n in chain:
        pages_, entries, last = stats.get((site, cat), (0, 0, (0, None)))
        stats[(site, cat)] = (pages_ + 1, entries + len(pages[url]["entries"] or []), max(last, (n, url)))
    want = []
    members = {}
    for site, cat, url, _ in chain:
        members.setdefault(cat, set()).add(url)
    for (site, cat), (n, e, (_, last)) in stats.items():
        p = pages[last]
        nxt = p["next_url"] if p["has_row_list"] else None
        want.append((site, cat, n, e, nxt in members[cat]))
    assert bag(jobs.category_chain_lengths(spark, base).collect()) == bag(want)


def test_select_elements_agrees_with_links(spark, world):
    from keelson.operators.html import select_elements
    from keelson.plans import catalog as cat

    base, _, pages, _ = world
    from keelson.sources.tables import read_table

    current = cat.latest_page_fetches(read_table(spark, base, "site_pages"))
    got = bag(
        (r.url, r.pos, r.attrs["href"])
        for r in select_elements(current, "a", attr="href").collect()
    )
    want = bag((u, i, l["href"]) for u, p in pages.items() for i, l in enumerate(p["links"]))
    assert got == want
    titles = {r.url: r.text for r in select_elements(current, "title").where("pos = 0").collect()}
    assert titles == {u: p["title"] for u, p in pages.items() if p["title"] is not None}


def test_fetch_health(spark, world):
    base, _, _, fetches = world
    by_url = {}
    for f in fetches:
        by_url.setdefault(f["url"], []).append(f)
    want = []
    for url, rows in by_url.items():
        last = ref.newest(rows)
        if last["status"] != 200 or last["html"] is None:
            good = [r for r in rows if r["status"] == 200 and r["html"] is not None]
            want.append((url, last["status"], last["fetched_at"], ref.newest(good)["fetched_at"] if good else None))
    assert bag(jobs.fetch_health(spark, base).collect()) == bag(want)


def test_document_key_collisions(spark, world):
    base, _, pages, _ = world
    want = []
    for url, p in pages.items():
        if not p["is_product"] or not p["has_table"]:
            continue
        seen = {}
        for r in p["table_rows"]:
            if r["header"] is None:
                continue
            k = r["header"].replace(" ", "_").replace(".", "").replace("(", "").replace(")", "")
            n, _ = seen.get(k, (0, None))
            seen[k] = (n + 1, r["value"])
        want.extend((url, k, n, v) for k, (n, v) in seen.items() if n >= 2)
    assert bag(jobs.document_key_collisions(spark, base).collect()) == bag(want)


def test_merge_product_documents_is_idempotent(spark, world, tmp_path):
    from keelson.plans import catalog as cat

    base, seeds, pages, _ = world
    c = jobs.crawl(spark, base, with_chains=True)
    docs = cat.product_documents(c, keep_page_id=True)
    store = str(tmp_path / "store")
    first = bag(jobs.merge_into_store(spark, docs, c.pages, store).collect())
    again = bag(jobs.merge_into_store(spark, docs, c.pages, store).collect())
    assert first == again
    best = {}
    for site, category, url, pos, item, doc, failed in ref.documents(seeds, pages):
        if not failed and (item not in best or (category, url, pos) < best[item][0]):
            best[item] = ((category, url, pos), doc)
    got = {r[0]: r for r in first}
    assert set(got) == set(best)
    for item, (_, doc) in best.items():
        assert got[item][1] == tuple(sorted(doc.items())) and got[item][2] == pages[item]["page_id"]


def test_product_changes(spark, world):
    base, _, _, fetches = world
    by_url = {}
    for f in fetches:
        if f["status"] == 200 and f["html"] is not None:
            fields = ref.page_fields(f["url"], f["html"])
            if fields["is_product"]:
                by_url.setdefault(f["url"], []).append((f, fields))

    def last(rows, header):
        vals = [r["value"] for r in rows or [] if r["header"] == header]
        return vals[-1] if vals else None

    want = []
    for url, items in by_url.items():
        if len(items) < 2:
            continue
        items.sort(key=lambda x: (x[0]["fetched_at"], x[0]["page_id"]))
        (old, fo), (new, fn) = items[-2], items[-1]
        a = (last(fo["table_rows"], "Price (incl. tax)"), last(fo["table_rows"], "Availability"))
        b = (last(fn["table_rows"], "Price (incl. tax)"), last(fn["table_rows"], "Availability"))
        if a != b:
            want.append((url, old["page_id"], new["page_id"], a[0], b[0], a[1], b[1]))
    assert bag(jobs.product_changes(spark, base).collect()) == bag(want)
