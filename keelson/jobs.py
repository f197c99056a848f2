"""The runnable jobs by name: each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.plans import catalog_jobs, rental_jobs
from keelson.streaming import catalog_stream, reservations

Job = Callable[[SparkSession, str], DataFrame]

RENTAL_JOBS = (
    "load_sailors", "load_boats", "load_reserves", "load_reviews", "load_rental_tables",
    "rejected_rental_rows", "key_violations_sailors", "key_violations_reserves",
    "key_violations_reviews", "orphan_reservations", "orphan_reviews", "domain_violations_sailors",
    "domain_violations_boats", "domain_violations_reserves", "domain_violations_reviews",
    "feed_lateness_by_month", "boat_reservation_lists", "cascade_delete_boats",
    "merge_reservations_upsert", "reservations_per_boat", "sailors_all_red_boats",
    "sailors_all_boats_per_colour", "sailors_only_red_boats", "most_reserved_boats",
    "sailors_never_red_boat", "mean_age_top_rating", "youngest_sailors_per_rating",
    "top_renters_per_boat", "mean_review_rating", "one_star_review_texts", "mean_rating_per_colour",
    "sailor_boat_pair_counts", "distinct_boats_reserved", "mean_rating_per_boat", "min_age_per_rating",
    "max_renter_count_per_boat", "unreviewed_reservations", "unreviewed_sailor_boat_pairs",
    "reviews_enriched", "longest_boats", "boats_never_reserved", "top_boats_per_colour",
    "sailor_activity_summary", "boat_review_summary", "colours_per_sailor",
    "multi_review_reservations", "approx_renters_per_boat", "approx_median_age_per_rating",
    "club_monthly_report", "double_booked_reservations", "reservation_history",
)

CATALOG_JOBS = (
    "latest_page_fetches", "fetch_health", "page_links_resolved", "page_title_texts",
    "category_links", "listing_entries", "listing_next_links", "category_page_chains",
    "pager_cycles", "listing_product_pairs", "product_descriptions", "product_attribute_tables",
    "product_star_ratings", "document_key_collisions", "product_documents", "dead_product_links",
    "products_listed_twice", "reachable_pages", "unreachable_pages", "category_chain_lengths",
    "extract_catalog", "merge_product_documents", "product_changes",
    "typed_products", "category_price_report", "catalog_refresh", "crawl_frontier", "site_page_ranks",
)

STREAM_JOBS: dict[str, Job] = {
    "reservations_stream_load": reservations.reservations_stream_load,
    "daily_reservations_stream": reservations.daily_reservations_stream,
    "reviews_stream_match": reservations.reviews_stream_match,
    "extract_catalog_stream": catalog_stream.extract_catalog_stream,
}


def all_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {n: getattr(rental_jobs, n) for n in RENTAL_JOBS}
    jobs.update({n: getattr(catalog_jobs, n) for n in CATALOG_JOBS})
    jobs.update(STREAM_JOBS)
    return jobs
