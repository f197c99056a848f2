"""Load rules on small hand-built raw feeds (names, texts and days made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from keelson.functions import parse_day
from keelson.plans import rental_jobs as jobs
from keelson.plans.rental_load import check_reserves, typed_reserves
from keelson.schema import RAW_SCHEMAS

T = dt.datetime(2024, 1, 1)


def write_feeds(spark, folder):
    sailors = [
        (1, "ann", 5, 30),
        (1, "ann", 5, 30),  # exact repeat: loaded once
        (2, "bob", 7, 40),
        (2, "bob", 7, 41),  # second version: sid 2 rejected
        (3, "x" * 21, 3, 20),  # 21 characters: too long
        (4, "  Ünïcode  ", None, None),
        (5, "", 10, 35),
    ]
    boats = [(10, "Tern", "red", 30), (11, "Gull", "Red", 31), (12, "Long", "r" * 21, 1)]
    reserves = [
        (100, 1, 10, "2021/7/4", T),
        (100, 1, 10, "2021/7/4", T + dt.timedelta(days=3)),  # same version, later record
        (101, 1, 10, "2021/02/30", T),  # impossible day
        (102, 2, 10, "2021/7/5", T),  # sailor 2 was rejected: orphan
        (103, None, None, None, T),  # nulls allowed
        (104, 4, 11, "2021/07/04", T),
        (105, 4, 11, "2021/7/4", T),
        (105, 4, 10, "2021/7/4", T),  # conflicting versions
        (106, 5, 12, "2021/1/1", T),  # boat 12 was rejected: orphan
    ]
    reviews = [
        (100, "good", "4", "2021/7/5"),
        (100, "good", "4.0", "2021/7/5"),  # equal after typing: one row
        (100, "  padded\n", " 3.5 ", "2021/7/6"),
        (104, "", "1", "2021/7/6"),
        (104, "y" * 161, "2", "2021/7/6"),  # too long
        (104, "bad score", "10.0", "2021/7/6"),
        (104, "bad score", "4,5", "2021/7/6"),
        (104, "bad day", "2", "2021/13/1"),
        (101, "of a rejected reservation", "3", "2021/7/6"),
        (None, "no key", "3", "2021/7/6"),
    ]
    for name, rows in (("sailors", sailors), ("boats", boats), ("reserves", reserves), ("reviews", reviews)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_load_rules(spark, tmp_path):
    folder = str(tmp_path)
    write_feeds(spark, folder)
    sailors = {r.sid: r for r in jobs.load_sailors(spark, folder).collect()}
    assert sorted(sailors) == [1, 4, 5]
    assert sailors[4].sname == "  Ünïcode  " and sailors[5].sname == ""
    assert sorted(r.bid for r in jobs.load_boats(spark, folder).collect()) == [10, 11]
    reserves = {r.rsrvid: r for r in jobs.load_reserves(spark, folder).collect()}
    assert sorted(reserves) == [100, 103, 104]
    assert reserves[104].day == dt.datetime(2021, 7, 4) and reserves[103].day is None
    reviews = sorted((r.rsrvid, r.contents, r.rating) for r in jobs.load_reviews(spark, folder).collect())
    assert reviews == [
        (100, "  padded\n", Decimal("3.5")),
        (100, "good", Decimal("4.0")),
        (104, "", Decimal("1.0")),
    ]
    reasons = sorted(
        ((r.table_name, r.row_key, r.reason) for r in jobs.rejected_rental_rows(spark, folder).collect()), key=repr
    )
    assert reasons == sorted(
        [
            ("sailors", 2, "duplicate_key"),
            ("sailors", 2, "duplicate_key"),
            ("sailors", 3, "too_long"),
            ("boats", 12, "too_long"),
            ("reserves", 101, "bad_date"),
            ("reserves", 102, "orphan"),
            ("reserves", 105, "duplicate_key"),
            ("reserves", 105, "duplicate_key"),
            ("reserves", 106, "orphan"),
            ("reviews", 104, "too_long"),
            ("reviews", 104, "bad_rating"),
            ("reviews", 104, "bad_rating"),
            ("reviews", 104, "bad_date"),
            ("reviews", 101, "orphan"),
            ("reviews", None, "null_key"),
        ],
        key=repr,
    )
    counts = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in jobs.load_rental_tables(spark, folder).collect()}
    assert counts == {"sailors": (7, 3, 3), "boats": (3, 2, 1), "reserves": (9, 3, 5), "reviews": (10, 3, 6)}


def test_reservations_are_shuffled_by_id_once(spark):
    raw = spark.createDataFrame([(1, 1, 10, "2021/7/4", T)], RAW_SCHEMAS["reserves"])
    sailors, boats = spark.createDataFrame([(1,)], "sid bigint"), spark.createDataFrame([(10,)], "bid bigint")
    loaded = typed_reserves(check_reserves(raw, sailors, boats))
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(rsrvid") == 1
    assert [tuple(r) for r in loaded.collect()] == [(1, 1, 10, dt.datetime(2021, 7, 4))]


def test_reservation_feed_is_shuffled_lean_and_parsed_once(spark):
    """The shuffle carries each value once, days are parsed once, and only rejected rows are kept as they came."""
    raw = spark.range(1, 4).selectExpr(
        "id AS rsrvid", "1L AS sid", "10L AS bid", "IF(id = 2, 'n/a', '2021/7/' || id) AS day", "timestamp_ntz'2021-07-09' AS recorded_at"
    )
    sailors, boats = spark.createDataFrame([(1,)], "sid bigint"), spark.createDataFrame([(10,)], "bid bigint")
    rows = check_reserves(raw, sailors, boats, lambda df: spark.createDataFrame(df.collect(), df.schema)).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    checked, shuffled = plan.split("Exchange hashpartitioning(rsrvid")
    assert "struct(" not in shuffled
    assert checked.count("RLIKE") == 1
    assert {r.rsrvid: (r._day, r._raw) for r in rows.collect()} == {
        1: (dt.datetime(2021, 7, 1), None),
        2: (None, '{"rsrvid":2,"sid":1,"bid":10,"day":"n/a","recorded_at":"2021-07-09T00:00:00.000"}'),
        3: (dt.datetime(2021, 7, 3), None),
    }


def test_days_are_real_dates_and_nothing_else(spark):
    texts = ["2021/7/4", "2020/02/29", "2021/2/29", "0000/1/1", "0001/1/1", "2021/7/4\n", " 2021/7/4", "2021/0/4", "2021-7-4", "9999/12/31"]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day("t")).collect()
    real = {0: dt.datetime(2021, 7, 4), 1: dt.datetime(2020, 2, 29), 4: dt.datetime(1, 1, 1), 9: dt.datetime(9999, 12, 31)}
    assert [d for (d,) in days] == [real.get(i) for i in range(len(texts))]
