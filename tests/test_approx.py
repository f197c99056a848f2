"""Approximate questions stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keelson.plans import rentals as q
from keelson.plans.rental_load import RentalTables, rental_tables
from tests.conftest import data_dir


def test_renters_estimate_within_ten_percent(spark):
    t = rental_tables(spark, data_dir("sf0.01"))
    exact = {
        r.bid: r.n
        for r in t.reserves.where("bid IS NOT NULL AND sid IS NOT NULL")
        .groupBy("bid")
        .agg(F.count_distinct("sid").alias("n"))
        .collect()
    }
    est = {r.bid: r.renters_estimate for r in q.approx_renters_per_boat(t).collect()}
    assert set(est) == set(exact)
    for bid, n in exact.items():
        assert abs(est[bid] - n) <= 0.1 * n, (bid, n, est[bid])


def test_median_age_rank_within_one_percent(spark):
    t = rental_tables(spark, data_dir("sf0.01"))
    groups: dict[int, list[int]] = {}
    for r in t.sailors.where("rating IS NOT NULL AND age IS NOT NULL").collect():
        groups.setdefault(r.rating, []).append(r.age)
    got = {r.rating: r for r in q.approx_median_age_per_rating(t).collect()}
    assert set(got) == set(groups)
    for rating, ages in groups.items():
        ages.sort()
        n = len(ages)
        row = got[rating]
        assert row.sailors == n and row.median_age in ages
        middle = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, a in enumerate(ages) if a == row.median_age]
        assert any(abs(rk - middle) <= slack for rk in ranks)


def test_sketches_of_a_large_fleet_stay_small(spark):
    # Three renters for each boat: a full-sized sketch of 8 kB or more for each would be 160 MB.
    reserves = spark.range(60_000).selectExpr("id % 20000 AS bid", "id AS sid")
    got = q.approx_renters_per_boat(RentalTables(None, None, reserves, None))
    assert got.where("renters_estimate = 3").count() == 20_000
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
