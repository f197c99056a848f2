"""Page ranks, what to fetch next and catalogue changes against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from keelson.operators.ranks import page_ranks
from keelson.plans import catalog_jobs as jobs
from keelson.sources.tables import read_table
from tests.conftest import data_dir


def solved(nodes, links):
    """Exact ranks of one group's pages."""
    place = {n: i for i, n in enumerate(nodes)}
    out = defaultdict(set)
    for a, b in links:
        if a != b and a in place and b in place:
            out[a].add(b)
    m = np.zeros((len(nodes), len(nodes)))
    for n in nodes:
        for to in out[n] or nodes:
            m[place[to], place[n]] = 0.85 / len(out[n] or nodes)
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - m, np.full(len(nodes), 0.15 / len(nodes)))))


def test_ranks_of_awkward_graphs(spark):
    groups = {
        1: ([1], [(1, 1)]),
        2: ([10, 11, 12, 13], [(10, 11), (11, 10), (12, 13)]),  # pairs that link back and forth, and a dead end
        3: (list(range(100, 140)), [(i, i + 1) for i in range(100, 139)]),  # one long chain
        4: (list(range(200, 230)), [(200, i) for i in range(201, 230)] + [(i, 200) for i in range(201, 230)] * 2 + [(201, 1)]),
    }
    nodes = spark.createDataFrame([(g, n) for g, (ns, _) in groups.items() for n in ns], "group long, node long")
    links = spark.createDataFrame([e for _, es in groups.values() for e in es], "node long, to long")
    got = {(r.group, r.node): r.rank for r in page_ranks(spark, nodes, links).collect()}
    want = {(g, n): rank for g, (ns, es) in groups.items() for n, rank in solved(ns, es).items()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-3) for k in want)


def test_site_ranks_and_frontier(spark):
    base = data_dir("sf0.001")
    links = [(r.url, r.target_url.split("#")[0]) for r in jobs.page_links_resolved(spark, base).collect() if r.target_url]
    depth = {(r.site_id, r.url): r.depth for r in jobs.reachable_pages(spark, base).collect()}
    ranks = {(r.site_id, r.url): r.rank for r in jobs.site_page_ranks(spark, base).collect()}
    assert ranks.keys() == depth.keys()
    for site in {s for s, _ in depth}:
        want = solved([u for s, u in depth if s == site], links)
        assert all(ranks[site, u] == pytest.approx(rank, rel=1e-3) for u, rank in want.items())

    fetches = defaultdict(list)
    for r in read_table(spark, base, "site_pages").select("url", "fetched_at", "page_id", "status", "html").collect():
        fetches[r.url].append((r.fetched_at, r.page_id, r.status, r.html is not None))
    current = {u for u, rows in fetches.items() if any(status == 200 and body for *_, status, body in rows)}
    want = {}
    for seed in read_table(spark, base, "crawl_seeds").collect():
        pages = defaultdict(set)
        for a, b in links:
            if (seed.site_id, a) in depth and b.startswith(seed.root_url) and b not in current:
                pages[b].add(a)
        for url, sources in pages.items():
            want[seed.site_id, url] = (1 + min(depth[seed.site_id, a] for a in sources), len(sources))
        if seed.root_url not in current:
            want[seed.site_id, seed.root_url] = (0, 0)
    got = {(r.site_id, r.url): r for r in jobs.crawl_frontier(spark, base).collect()}
    assert {k: (r.depth, r.referrers) for k, r in got.items()} == want
    for (_, url), r in got.items():
        assert (r.fetches, r.last_status) == (len(fetches[url]), max(fetches[url])[2] if fetches[url] else None)


def test_refresh_reports_what_new_fetches_changed(spark, tmp_path):
    base = data_dir("sf0.001")
    seeds, pages = read_table(spark, base, "crawl_seeds"), read_table(spark, base, "site_pages")
    cut = jobs.REFRESHED_FROM

    def documents(fetches, name):
        fetches.write.parquet(str(tmp_path / name / "site_pages.parquet"))
        seeds.write.parquet(str(tmp_path / name / "crawl_seeds.parquet"))
        return {r.item_url: (r.doc, r.page_id) for r in jobs.merge_product_documents(spark, str(tmp_path / name)).collect()}

    old = documents(pages.where(pages.fetched_at < str(cut)), "before")
    new = documents(pages, "after")
    want = {}
    for url in old.keys() | new.keys():
        (a, i), (b, j) = old.get(url, (None, None)), new.get(url, (None, None))
        if a != b:
            keys = sorted(k for k in a.keys() | b.keys() if (k in a, a.get(k)) != (k in b, b.get(k))) if a and b else []
            want[url] = ("added" if a is None else "removed" if b is None else "changed", keys, i, j)
    got = jobs.refresh_catalog(spark, seeds, pages, cut, str(tmp_path / "documents"))
    assert {r.item_url: tuple(r)[1:] for r in got.collect()} == want and want
    assert jobs.refresh_catalog(spark, seeds, pages, datetime(2026, 1, 1), str(tmp_path / "documents")).isEmpty()
