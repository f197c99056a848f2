"""Runnable rental jobs: each takes ``(spark, base)``, ``base`` being the folder of raw feeds.

Questions over loaded tables share one load per session and folder (see
``rental_tables``); checks on raw feeds read the feeds directly. Jobs that
write keep their output under the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import input_key, work_path
from keelson.plans import rental_checks as checks
from keelson.plans import rental_reports as reports
from keelson.plans import rentals as q
from keelson.plans.rental_changes import dated, feed_lateness_by_month as _lateness, merge_reservations, run_cascade_delete
from keelson.plans.rental_load import (
    LOAD_ORDER,
    check_boats,
    check_sailors,
    plan_load,
    remember_load,
    rental_tables,
    run_load,
    typed_boats,
    typed_sailors,
)
from keelson.sources.snapshots import read_version
from keelson.sources.tables import read_raw, read_table

# ---- load -------------------------------------------------------------------


def _write_single(spark: SparkSession, base: str, name: str, typed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Overwrite one typed table and its quarantine, then read the table back."""
    root = work_path(spark, "tables", input_key(base))
    typed.write.mode("overwrite").parquet(f"{root}/{name}")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine_{name}")
    return spark.read.parquet(f"{root}/{name}")


def load_sailors(spark: SparkSession, base: str) -> DataFrame:
    """Type the raw member feed; conflicting or over-long records go to the quarantine. Writes and returns the table."""
    checked = check_sailors(read_table(spark, base, "sailors"))
    return _write_single(spark, base, "sailors", typed_sailors(checked), checked.quarantine())


def load_boats(spark: SparkSession, base: str) -> DataFrame:
    """Type the raw fleet register; conflicting or over-long records go to the quarantine. Writes and returns the table."""
    checked = check_boats(read_table(spark, base, "boats"))
    return _write_single(spark, base, "boats", typed_boats(checked), checked.quarantine())


def load_reserves(spark: SparkSession, base: str) -> DataFrame:
    """Type the reservation feed: parse days, collapse repeats, reject conflicts, bad days and orphans."""
    plan = plan_load(read_raw(spark, base, LOAD_ORDER))
    return _write_single(spark, base, "reserves", plan.tables.reserves, plan.checked["reserves"].quarantine())


def load_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Type the review feed keyed by all four columns, rejecting null keys, long texts, bad days and scores, orphans."""
    plan = plan_load(read_raw(spark, base, LOAD_ORDER))
    return _write_single(spark, base, "reviews", plan.tables.reviews, plan.checked["reviews"].quarantine())


def load_rental_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole load and report rows read, loaded and rejected per table."""
    target, version = run_load(spark, base)
    remember_load(spark, base, target, version)

    def per_table(frames: dict[str, DataFrame], name: str) -> DataFrame:
        parts = [df.groupBy().agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(t)) for t, df in frames.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    read = per_table({t: read_table(spark, base, t) for t in LOAD_ORDER}, "rows_read")
    loaded = per_table({t: read_version(spark, target, t, version) for t in LOAD_ORDER}, "rows_loaded")
    rejected = (
        read_version(spark, target, "quarantine", version)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_rejected"))
    )
    return (
        read.join(loaded, "table_name")
        .join(rejected, "table_name", "left")
        .select(
            "table_name",
            "rows_read",
            "rows_loaded",
            F.coalesce("rows_rejected", F.lit(0).cast("bigint")).alias("rows_rejected"),
        )
    )


def rejected_rental_rows(spark: SparkSession, base: str) -> DataFrame:
    """The load's quarantine: every rejected raw row with the first reason that applies."""
    from keelson.plans.rental_load import loaded_quarantine

    return loaded_quarantine(spark, base)


# ---- raw checks -------------------------------------------------------------


def key_violations_sailors(spark: SparkSession, base: str) -> DataFrame:
    """Member ids held by two or more raw rows (or null), with rows and distinct versions."""
    return checks.key_violations_sailors(read_table(spark, base, "sailors"))


def key_violations_reserves(spark: SparkSession, base: str) -> DataFrame:
    """Reservation ids in two or more raw rows (or null): rows, versions, first and last record time."""
    return checks.key_violations_reserves(read_table(spark, base, "reserves"))


def key_violations_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Raw review key tuples repeated or holding a null, with their row count."""
    return checks.key_violations_reviews(read_table(spark, base, "reviews"))


def orphan_reservations(spark: SparkSession, base: str) -> DataFrame:
    """Raw reservations naming a sailor or boat absent from the raw parents, and which is missing."""
    r = read_raw(spark, base, ("reserves", "sailors", "boats"))
    return checks.orphan_reservations(r["reserves"], r["sailors"], r["boats"])


def orphan_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed reservation ids absent from the raw reservation feed, with their review count."""
    r = read_raw(spark, base, ("reviews", "reserves"))
    return checks.orphan_reviews(r["reviews"], r["reserves"])


def domain_violations_sailors(spark: SparkSession, base: str) -> DataFrame:
    """Raw member rows whose name is over 20 characters."""
    return checks.domain_violations_sailors(read_table(spark, base, "sailors"))


def domain_violations_boats(spark: SparkSession, base: str) -> DataFrame:
    """Raw fleet values (name or colour) over 20 characters, one row per offending cell."""
    return checks.domain_violations_boats(read_table(spark, base, "boats"))


def domain_violations_reserves(spark: SparkSession, base: str) -> DataFrame:
    """Raw reservation rows whose day is not a real year/month/day date."""
    return checks.domain_violations_reserves(read_table(spark, base, "reserves"))


def domain_violations_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Raw review cells that break their declared type: long text, bad score or bad day."""
    return checks.domain_violations_reviews(read_table(spark, base, "reviews"))


def feed_lateness_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Rows, late rows and the largest lateness in days, per month of the outing day."""
    return _lateness(read_table(spark, base, "reserves"))


# ---- changes ----------------------------------------------------------------


def cascade_delete_boats(spark: SparkSession, base: str, colour: str = "gold") -> DataFrame:
    """Delete boats of ``colour`` with their reservations and reviews; list what went."""
    target = work_path(spark, "cascade", input_key(base))
    return run_cascade_delete(spark, rental_tables(spark, base), F.col("color") == F.lit(colour), target)


def merge_reservations_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the whole reservation feed into the table of current reservations and return it.

    Rows merged before stay unless the feed has a later version of them.
    """
    path = work_path(spark, "reservations", input_key(base))
    return dated(merge_reservations(spark, path, read_table(spark, base, "reserves")))


# ---- questions over the loaded tables ----------------------------------------


def _question(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return fn(rental_tables(spark, base))

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


reservations_per_boat = _question(q.reservations_per_boat)
sailors_all_red_boats = _question(q.sailors_all_red_boats)
sailors_all_boats_per_colour = _question(q.sailors_all_boats_per_colour)
sailors_only_red_boats = _question(q.sailors_only_red_boats)
most_reserved_boats = _question(q.most_reserved_boats)
sailors_never_red_boat = _question(q.sailors_never_red_boat)
mean_age_top_rating = _question(q.mean_age_top_rating)
youngest_sailors_per_rating = _question(q.youngest_sailors_per_rating)
top_renters_per_boat = _question(q.top_renters_per_boat)
mean_review_rating = _question(q.mean_review_rating)
one_star_review_texts = _question(q.one_star_review_texts)
mean_rating_per_colour = _question(q.mean_rating_per_colour)
sailor_boat_pair_counts = _question(q.sailor_boat_pair_counts)
distinct_boats_reserved = _question(q.distinct_boats_reserved)
mean_rating_per_boat = _question(q.mean_rating_per_boat)
min_age_per_rating = _question(q.min_age_per_rating)
max_renter_count_per_boat = _question(q.max_renter_count_per_boat)
unreviewed_reservations = _question(q.unreviewed_reservations)
unreviewed_sailor_boat_pairs = _question(q.unreviewed_sailor_boat_pairs)
reviews_enriched = _question(q.reviews_enriched)
longest_boats = _question(q.longest_boats)
boats_never_reserved = _question(q.boats_never_reserved)
top_boats_per_colour = _question(q.top_boats_per_colour)
sailor_activity_summary = _question(q.sailor_activity_summary)
boat_review_summary = _question(q.boat_review_summary)
colours_per_sailor = _question(q.colours_per_sailor)
multi_review_reservations = _question(q.multi_review_reservations)
boat_reservation_lists = _question(q.boat_reservation_lists)
approx_renters_per_boat = _question(q.approx_renters_per_boat)
approx_median_age_per_rating = _question(q.approx_median_age_per_rating)
club_monthly_report = _question(reports.club_monthly_report)


def double_booked_reservations(spark: SparkSession, base: str) -> DataFrame:
    """Loaded reservations that share boat and day with another, in the order in which they were booked."""
    return reports.double_booked_reservations(rental_tables(spark, base), read_table(spark, base, "reserves"))


def reservation_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each reservation with the period in which it held."""
    return reports.reservation_history(read_table(spark, base, "reserves"))
