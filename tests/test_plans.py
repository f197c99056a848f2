"""Physical plans: no nested loops or cartesian products, no Python in relational jobs,
projections reach the scan, and raw HTML is never shuffled."""

from __future__ import annotations

import pytest

from keelson.operators.graph import least_distances
from keelson.plans import catalog, catalog_jobs, rental_jobs
from keelson.plans.rental_load import check_reserves
from keelson.sources.tables import read_table
from tests.conftest import data_dir

RELATIONAL = [
    "reservations_per_boat",
    "sailors_all_red_boats",
    "sailors_all_boats_per_colour",
    "sailors_only_red_boats",
    "most_reserved_boats",
    "sailors_never_red_boat",
    "youngest_sailors_per_rating",
    "top_renters_per_boat",
    "unreviewed_reservations",
    "unreviewed_sailor_boat_pairs",
    "top_boats_per_colour",
    "boat_review_summary",
    "orphan_reservations",
    "key_violations_reserves",
]


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_plan_shape(spark, name):
    plan = executed(getattr(rental_jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInArrow"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    df = rental_jobs.key_violations_reserves(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "recorded_at" in plan
    df2 = rental_jobs.domain_violations_sailors(spark, data_dir("sf0.001"))
    plan2 = df2._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sid:bigint,sname:string>" in plan2 or "struct<sid:bigint,sname:string>" in plan2


def test_html_never_shuffled(spark):
    site_pages = read_table(spark, data_dir("sf0.001"), "site_pages")
    plan = executed(catalog.current_pages(site_pages))
    # In the top-down tree no exchange sits below the parse: only parsed fields are shuffled.
    parse_at = plan.find("MapInArrow")
    assert parse_at != -1 and "Exchange" in plan[:parse_at]
    assert plan.find("Exchange", parse_at) == -1


def test_catalogue_plans_have_no_nested_loops(spark):
    base = data_dir("sf0.001")
    for fn in (catalog_jobs.product_documents, catalog_jobs.unreachable_pages, catalog_jobs.dead_product_links):
        plan = executed(fn(spark, base))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_checked_reservations_are_shuffled_by_id_only(spark):
    raw = spark.createDataFrame(
        [(1, 7, 3, "2021/7/4", None), (2, 8, 3, "2021/7/4", None), (3, 7, 4, "2021/7/4", None)],
        "rsrvid bigint, sid bigint, bid bigint, day string, recorded_at timestamp_ntz",
    )
    kept = []

    def keep(df):
        kept.append(sorted(tuple(r) for r in df.collect()))
        return spark.createDataFrame(kept[-1], df.schema)

    sailors, boats = spark.createDataFrame([(7,)], "sid bigint"), spark.createDataFrame([(3,)], "bid bigint")
    rows = check_reserves(raw, sailors, boats, keep).rows
    assert kept == [[(8,)], [(4,)]]
    assert {r.rsrvid: r._reason for r in rows.collect()} == {1: None, 2: "orphan", 3: "orphan"}
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def crawl_of(spark, site: str = "http://a.example/") -> catalog.Crawl:
    """A home page that links to one stored page and one missing page, and a page that nothing links to."""
    links = f"array(named_struct('href', 'x', 'target', '{site}p1'), named_struct('href', 'y', 'target', '{site}gone#top'))"
    pages = spark.range(3).selectExpr(
        "id AS page_id", f"concat('{site}', if(id = 0, '', concat('p', id))) AS url", f"if(id = 0, {links}, array()) AS links",
        "CAST(NULL AS array<string>) AS side_links", "false AS has_row_list", "CAST(NULL AS string) AS next_url",
        "CAST(NULL AS array<struct<title:string,item_url:string>>) AS entries",
    )
    fetches = pages.selectExpr("page_id", "url", "timestamp_ntz'2025-07-04' AS fetched_at", "200 AS status", "false AS no_body")
    return catalog.Crawl(spark.createDataFrame([(1, site)], "site_id bigint, root_url string"), pages, fetches)


def test_reachable_pages_are_not_sent_whole_to_every_task(spark):
    reachable = spark.createDataFrame([(1, "http://a.example/"), (1, "http://a.example/p1")], "site_id bigint, url string")
    left = catalog.unreachable_pages(crawl_of(spark), reachable)
    assert [tuple(r) for r in left.collect()] == [(1, "http://a.example/p2")]
    joins = [line for line in executed(left).splitlines() if "LeftAnti" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_links_are_followed_by_page_id(spark, monkeypatch):
    """URLs would make every round of the search many times larger."""
    searched = []

    def distances(spark, roots, edges):
        searched.extend([dict(roots.dtypes)["url"], dict(edges.dtypes)["src"], dict(edges.dtypes)["dst"]])
        return least_distances(spark, roots, edges)

    monkeypatch.setattr(catalog, "least_distances", distances)
    found = catalog.reachable_pages(crawl_of(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "http://a.example/", 0), (1, "http://a.example/p1", 1)]
    assert searched == ["bigint"] * 3
