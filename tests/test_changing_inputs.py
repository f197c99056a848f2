"""Tables stored as folders, inputs that change within a session, and pages written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators.html import page_fields, parse_html
from keelson.plans import catalog as cat
from keelson.plans import catalog_jobs, rental_jobs
from keelson.schema import RAW_SCHEMAS
from keelson.streaming import catalog_stream, reservations

AT = dt.datetime(2025, 11, 2, 3)


def store(spark, base, name, rows, mode="overwrite"):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode(mode).parquet(f"{base}/{name}.parquet")


def booking(number, sid=1, day="2024/1/2", at=AT):
    return (number, sid, 1, day, at)


@pytest.fixture
def club(spark, tmp_path):
    base = str(tmp_path)
    store(spark, base, "sailors", [(1, "Ann", 5, 30)])
    store(spark, base, "boats", [(1, "Skiff", "red", 20)])
    store(spark, base, "reserves", [booking(100)])
    store(spark, base, "reviews", [])
    return base


def test_streams_read_tables_stored_as_folders(spark, club):
    store(spark, club, "reserves", [booking(101)], "append")
    assert reservations.reservations_stream_load(spark, club).count() == 2
    assert [r.reservations for r in reservations.daily_reservations_stream(spark, club).collect()] == [2]


def test_late_versions_win_in_any_time_zone(spark, club):
    # 02:45 does not exist in New York on this day, and 03:15 comes after it.
    early, late = dt.datetime(2024, 3, 10, 2, 45), dt.datetime(2024, 3, 10, 3, 15)
    store(spark, club, "reserves", [booking(100, day="2024/1/1", at=early), booking(100, day="2024/1/2", at=late)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        counts = reservations.daily_reservations_stream(spark, club).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.day.day for r in counts] == [2]


def test_upsert_keeps_rows_merged_before(spark, club):
    assert rental_jobs.merge_reservations_upsert(spark, club).count() == 1
    store(spark, club, "reserves", [booking(101), booking(102)])
    assert sorted(r.rsrvid for r in rental_jobs.merge_reservations_upsert(spark, club).collect()) == [100, 101, 102]


def test_questions_follow_the_feed(spark, club):
    assert rental_jobs.reservations_per_boat(spark, club).first()[2] == 1
    store(spark, club, "reserves", [booking(101)], "append")
    assert rental_jobs.reservations_per_boat(spark, club).first()[2] == 2


def page(number, url, html, at=AT):
    return (number, url, at, 200, "text/html", html)


def test_catalogue_jobs_see_new_fetches(spark, tmp_path):
    base = str(tmp_path)
    store(spark, base, "crawl_seeds", [(1, "http://t.example", AT), (2, "http://t.example", AT)])
    store(spark, base, "site_pages", [page(1, "http://t.example/", "<title>old</title>"), page(2, "http://t.example/lost", "")])
    assert {r.title for r in catalog_jobs.page_title_texts(spark, base).collect()} == {"old", None}
    store(spark, base, "site_pages", [page(3, "http://t.example/", "<title>new</title>", AT + dt.timedelta(1))], "append")
    assert {r.title for r in catalog_jobs.page_title_texts(spark, base).collect()} == {"new", None}
    pages = catalog_jobs.crawl(spark, base)
    none = spark.createDataFrame([], "site_id long, url string")
    assert cat.unreachable_pages(pages, none).count() == 4


def test_catalogue_stream_of_an_empty_table_is_empty(spark, tmp_path):
    base = str(tmp_path)
    store(spark, base, "crawl_seeds", [(1, "http://t.example/", AT)])
    store(spark, base, "site_pages", [])
    assert catalog_stream.extract_catalog_stream(spark, base).count() == 0


def test_links_and_texts_of_a_broken_page():
    html = '<p>a < b<!-- x --> c</p><a href="http://[x">1</a><a href="http://a.com/b/../c?d#e">2</a><a href="../f">3</a>'
    assert parse_html(html).find("p").text() == "a < bc"
    links = page_fields("http://t.example/x/y", html)["links"]
    assert [link["target"] for link in links] == [None, "http://a.com/c?d#e", "http://t.example/f"]
