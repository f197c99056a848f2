"""Rental jobs against reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from keelson.plans import rental_jobs as jobs
from keelson.plans import rental_sql as sql
from tests.conftest import as_bag, data_dir, duck, rows_of

CASES = {
    "reservations_per_boat": sql.RESERVATIONS_PER_BOAT_SQL,
    "sailors_all_red_boats": sql.SAILORS_ALL_RED_BOATS_SQL,
    "sailors_all_boats_per_colour": sql.SAILORS_ALL_BOATS_PER_COLOUR_SQL,
    "sailors_only_red_boats": sql.SAILORS_ONLY_RED_BOATS_SQL,
    "most_reserved_boats": sql.MOST_RESERVED_BOATS_SQL,
    "sailors_never_red_boat": sql.SAILORS_NEVER_RED_BOAT_SQL,
    "mean_age_top_rating": sql.MEAN_AGE_TOP_RATING_SQL,
    "youngest_sailors_per_rating": sql.YOUNGEST_SAILORS_PER_RATING_SQL,
    "top_renters_per_boat": sql.TOP_RENTERS_PER_BOAT_SQL,
    "mean_review_rating": sql.MEAN_REVIEW_RATING_SQL,
    "one_star_review_texts": sql.ONE_STAR_REVIEW_TEXTS_SQL,
    "mean_rating_per_colour": sql.MEAN_RATING_PER_COLOUR_SQL,
    "sailor_boat_pair_counts": sql.SAILOR_BOAT_PAIR_COUNTS_SQL,
    "distinct_boats_reserved": sql.DISTINCT_BOATS_RESERVED_SQL,
    "mean_rating_per_boat": sql.MEAN_RATING_PER_BOAT_SQL,
    "min_age_per_rating": sql.MIN_AGE_PER_RATING_SQL,
    "max_renter_count_per_boat": sql.MAX_RENTER_COUNT_PER_BOAT_SQL,
    "unreviewed_reservations": sql.UNREVIEWED_RESERVATIONS_SQL,
    "unreviewed_sailor_boat_pairs": sql.UNREVIEWED_SAILOR_BOAT_PAIRS_SQL,
    "reviews_enriched": sql.REVIEWS_ENRICHED_SQL,
    "longest_boats": sql.LONGEST_BOATS_SQL,
    "boats_never_reserved": sql.BOATS_NEVER_RESERVED_SQL,
    "top_boats_per_colour": sql.TOP_BOATS_PER_COLOUR_SQL,
    "sailor_activity_summary": sql.SAILOR_ACTIVITY_SUMMARY_SQL,
    "boat_review_summary": sql.BOAT_REVIEW_SUMMARY_SQL,
    "colours_per_sailor": sql.COLOURS_PER_SAILOR_SQL,
    "multi_review_reservations": sql.MULTI_REVIEW_RESERVATIONS_SQL,
    "key_violations_sailors": sql.KEY_VIOLATIONS_SAILORS_SQL,
    "key_violations_reserves": sql.KEY_VIOLATIONS_RESERVES_SQL,
    "key_violations_reviews": sql.KEY_VIOLATIONS_REVIEWS_SQL,
    "orphan_reservations": sql.ORPHAN_RESERVATIONS_SQL,
    "orphan_reviews": sql.ORPHAN_REVIEWS_SQL,
    "domain_violations_sailors": sql.DOMAIN_VIOLATIONS_SAILORS_SQL,
    "domain_violations_boats": sql.DOMAIN_VIOLATIONS_BOATS_SQL,
    "domain_violations_reserves": sql.DOMAIN_VIOLATIONS_RESERVES_SQL,
    "domain_violations_reviews": sql.DOMAIN_VIOLATIONS_REVIEWS_SQL,
    "feed_lateness_by_month": sql.FEED_LATENESS_BY_MONTH_SQL,
    "merge_reservations_upsert": sql.MERGED_RESERVATIONS_SQL,
    "load_sailors": sql.LOADED_SAILORS_SQL,
    "load_boats": sql.LOADED_BOATS_SQL,
    "load_reserves": sql.LOADED_RESERVES_SQL,
    "load_reviews": sql.LOADED_REVIEWS_SQL,
    "cascade_delete_boats": sql.CASCADE_DELETE_GOLD_BOATS_SQL,
    "load_rental_tables": sql.LOAD_RENTAL_TABLE_COUNTS_SQL,
    "club_monthly_report": sql.CLUB_MONTHLY_REPORT_SQL,
    "double_booked_reservations": sql.DOUBLE_BOOKED_RESERVATIONS_SQL,
    "reservation_history": sql.RESERVATION_HISTORY_SQL,
}

# Questions whose output order is part of the answer.
ORDERED = {"sailors_only_red_boats", "youngest_sailors_per_rating", "top_renters_per_boat"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    base = data_dir(folder)
    got = rows_of(getattr(jobs, name)(spark, base).collect())
    want = rows_of(duck(base).execute(CASES[name]).fetchall())
    if name in ORDERED:
        assert got == want
    else:
        assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_star_texts_in_reservation_order(spark, folder):
    """Texts come in reservation order; within one reservation any order is fine."""
    base = data_dir(folder)
    one_star = sorted(
        (r.rsrvid, r.contents) for r in jobs.reviews_enriched(spark, base).where("rating = 1.0").collect()
    )
    texts = [r.contents for r in jobs.one_star_review_texts(spark, base).collect()]
    assert len(texts) == len(one_star)
    i = 0
    while i < len(one_star):
        j = i
        while j < len(one_star) and one_star[j][0] == one_star[i][0]:
            j += 1
        assert sorted(texts[i:j]) == sorted(c for _, c in one_star[i:j])
        i = j


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_boat_reservation_lists(spark, folder):
    base = data_dir(folder)
    got = sorted(
        (r.bid, r.bname, r.color, tuple((x.rsrvid, x.sid, x.day) for x in r.reservations))
        for r in jobs.boat_reservation_lists(spark, base).collect()
    )
    want = sorted(
        (bid, bname, color, tuple((x["rsrvid"], x["sid"], x["day"]) for x in lst))
        for bid, bname, color, lst in duck(base).execute(sql.BOAT_RESERVATION_LISTS_SQL).fetchall()
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_rows_and_first_reasons(spark, folder):
    base = data_dir(folder)
    got = as_bag(rows_of(jobs.rejected_rental_rows(spark, base).select("table_name", "row_key", "reason").collect()))
    want = as_bag([r for r in rows_of(duck(base).execute(sql.REJECTION_REASONS_SQL).fetchall()) if r[2] is not None])
    assert got == want
