"""The club's questions over the loaded tables.

Each function takes the typed tables of a load (``RentalTables``) and returns
a lazy DataFrame; none collects rows. Colours are compared exactly (case and
blanks count) and reservations with a null sailor or boat are handled as the
question states.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.integrity import nest
from keelson.operators.relational import (
    count_related,
    decimal_mean,
    divide,
    extreme_rows,
    join_related,
    most_frequent,
    not_in,
    related_never,
    related_only,
    rows_at_global_extreme,
)
from keelson.plans.rental_load import RentalTables

RED = "red"


def _boats_of_colour(t: RentalTables, colour: str) -> DataFrame:
    return t.boats.where(F.col("color") == F.lit(colour)).select("bid")


def _review_totals(t: RentalTables) -> DataFrame:
    """Per reservation: number of loaded reviews and the sum of their ratings."""
    return t.reviews.groupBy("rsrvid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")
    )


def reservations_per_boat(t: RentalTables) -> DataFrame:
    """Reservations per boat that has any, with the boat's name; boats never reserved are absent."""
    return count_related(t.boats, t.reserves, "bid", "counts").select("bid", "bname", "counts")


def sailors_all_red_boats(t: RentalTables) -> DataFrame:
    """Sailors who reserved every red boat (exact colour match); none when there are no red boats."""
    who = divide(t.reserves, _boats_of_colour(t, RED), "sid", "bid")
    return t.sailors.join(who, "sid", "inner").select("sid", "sname")


def sailors_all_boats_per_colour(t: RentalTables) -> DataFrame:
    """For each colour, the sailors who reserved every boat of that colour."""
    divisor = t.boats.where(F.col("color").isNotNull()).select("color", "bid")
    who = divide(t.reserves, divisor, "sid", "bid", by="color")
    return who.join(t.sailors, "sid", "inner").select("color", "sid", "sname")


def sailors_only_red_boats(t: RentalTables) -> DataFrame:
    """Sailors with reservations, none of them on a boat of a known colour other than red; by sid."""
    other = t.boats.where(F.col("color").isNotNull() & (F.col("color") != F.lit(RED))).select("bid")
    return (
        related_only(t.sailors, t.reserves, "sid", other, "bid")
        .select("sid", "sname")
        .orderBy("sid")
    )


def most_reserved_boats(t: RentalTables) -> DataFrame:
    """The most reserved boat or boats, ties kept; a null boat may hold the maximum and then shows no row."""
    winners = most_frequent(t.reserves, "bid")
    return winners.join(t.boats, "bid", "inner").select("bid", "bname")


def sailors_never_red_boat(t: RentalTables) -> DataFrame:
    """Sailors with no reservation on a red boat, including sailors who never reserved."""
    return related_never(t.sailors, t.reserves, "sid", _boats_of_colour(t, RED), "bid").select(
        "sid", "sname"
    )


def mean_age_top_rating(t: RentalTables) -> DataFrame:
    """Mean age of the sailors rated 10 (null when there are none)."""
    return (
        t.sailors.where((F.col("rating") == 10) & F.col("age").isNotNull())
        .agg(F.avg(F.col("age").cast("double")).alias("avg_age"))
    )


def youngest_sailors_per_rating(t: RentalTables) -> DataFrame:
    """For each rating, the youngest sailors, ties kept; ordered by rating, then sid."""
    known = t.sailors.where(F.col("rating").isNotNull() & F.col("age").isNotNull())
    return (
        extreme_rows(known, "rating", "age")
        .select("rating", "sid", "sname", "age")
        .orderBy("rating", "sid")
    )


def top_renters_per_boat(t: RentalTables) -> DataFrame:
    """For each boat, the sailor or sailors who reserved it most often, ties kept; by bid, then sid."""
    winners = most_frequent(t.reserves.where(F.col("bid").isNotNull()), "sid", by="bid")
    return (
        winners.where(F.col("sid").isNotNull())
        .join(t.sailors, "sid", "inner")
        .select("bid", "sid", "sname")
        .orderBy("bid", "sid")
    )


def max_renter_count_per_boat(t: RentalTables) -> DataFrame:
    """Per boat: the most reservations by any one sailor, and the number of distinct renters."""
    per_pair = (
        t.reserves.where(F.col("bid").isNotNull())
        .groupBy("bid", "sid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_pair.groupBy("bid").agg(
        F.max("n").alias("max_count"), F.count("sid").alias("renters")
    )


def mean_review_rating(t: RentalTables) -> DataFrame:
    """Mean review score, rounded half up to 5 places."""
    return t.reviews.agg(
        decimal_mean(F.sum("rating"), F.count("rating")).alias("avg_rating")
    )


def one_star_review_texts(t: RentalTables) -> DataFrame:
    """Texts of the one-star reviews (exactly 1.0), in reservation order."""
    return (
        t.reviews.where(F.col("rating") == F.lit(1).cast("decimal(2,1)"))
        .orderBy("rsrvid")
        .select("contents")
    )


def _reviewed_boats(t: RentalTables) -> DataFrame:
    """Per reviewed reservation with a boat: bid, review count and rating sum."""
    return (
        _review_totals(t)
        .join(t.reserves.where(F.col("bid").isNotNull()).select("rsrvid", "bid"), "rsrvid", "inner")
    )


def mean_rating_per_colour(t: RentalTables) -> DataFrame:
    """Mean review score per boat colour, each review weighing the same."""
    per_boat = _reviewed_boats(t).groupBy("bid").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    return (
        join_related(per_boat, "reserves", t.boats.select("bid", "color"), "boats", "inner")
        .groupBy("color")
        .agg(decimal_mean(F.sum("_sum"), F.sum("_n")).alias("avg_rating"))
    )


def mean_rating_per_boat(t: RentalTables) -> DataFrame:
    """Review count and mean review score per reviewed boat."""
    return (
        _reviewed_boats(t)
        .groupBy("bid")
        .agg(
            F.sum("_n").alias("reviews"),
            decimal_mean(F.sum("_sum"), F.sum("_n")).alias("avg_rating"),
        )
    )


def sailor_boat_pair_counts(t: RentalTables) -> DataFrame:
    """Reservations per (sid, bid) pair, null values forming their own groups."""
    return t.reserves.groupBy("sid", "bid").agg(F.count(F.lit(1)).alias("reservations"))


def distinct_boats_reserved(t: RentalTables) -> DataFrame:
    """Exact counts: boats reserved at least once, red boats among them, and red boats in the fleet."""
    red = _boats_of_colour(t, RED).withColumn("_red", F.lit(True))
    reserved = t.reserves.where(F.col("bid").isNotNull()).select("bid").distinct()
    red_count = red.select(F.count(F.lit(1))).scalar()
    return (
        reserved.join(red, "bid", "left")
        .agg(
            F.count(F.lit(1)).alias("boats_reserved"),
            F.count("_red").alias("red_boats_reserved"),
        )
        .select("boats_reserved", "red_boats_reserved", red_count.alias("red_boats"))
    )


def min_age_per_rating(t: RentalTables) -> DataFrame:
    """Youngest age and number of sailors per rating, a null rating forming its own row."""
    return t.sailors.groupBy("rating").agg(
        F.min("age").alias("min_age"), F.count(F.lit(1)).alias("sailors")
    )


def unreviewed_reservations(t: RentalTables) -> DataFrame:
    """Reservations whose id is NOT IN the reviewed ids, under SQL's null rule."""
    return not_in(t.reserves, t.reviews.select("rsrvid"), "rsrvid").select("rsrvid", "sid", "bid", "day")


def unreviewed_sailor_boat_pairs(t: RentalTables) -> DataFrame:
    """(sid, bid) pairs of reservations that are NOT IN the reviewed pairs, with three-valued logic."""
    reviewed = t.reviews.select("rsrvid").distinct()
    pairs = t.reserves.select("sid", "bid").distinct()
    reviewed_pairs = t.reserves.join(reviewed, "rsrvid", "left_semi").select("sid", "bid")
    return not_in(pairs, reviewed_pairs, ["sid", "bid"])


def reviews_enriched(t: RentalTables) -> DataFrame:
    """Each review flattened with its reservation, sailor and boat (sailor or boat null when unknown)."""
    res = t.reserves.select("rsrvid", "sid", "bid", F.col("day").alias("reserve_day"))
    sailors = t.sailors.select("sid", "sname", F.col("rating").alias("sailor_rating"), "age")
    boats = t.boats.select("bid", "bname", "color")
    return (
        t.reviews.withColumnRenamed("day", "review_day")
        .transform(join_related, "reviews", res, "reserves", "inner")
        .transform(join_related, "reserves", sailors, "sailors")
        .transform(join_related, "reserves", boats, "boats")
        .select(
            "rsrvid", "contents", "rating", "review_day", "sid", "bid", "reserve_day",
            "sname", "sailor_rating", "age", "bname", "color",
        )
    )


def longest_boats(t: RentalTables) -> DataFrame:
    """Boats whose length equals the fleet's greatest length, ties kept."""
    return rows_at_global_extreme(t.boats, "length").select("bid", "bname", "color", "length")


def boats_never_reserved(t: RentalTables) -> DataFrame:
    """Boats that no reservation refers to."""
    used = t.reserves.where(F.col("bid").isNotNull()).select("bid").distinct()
    return t.boats.join(used, "bid", "left_anti").select("bid", "bname", "color")


def top_boats_per_colour(t: RentalTables) -> DataFrame:
    """For each colour (null its own group), the most reserved boat or boats, counting boats never reserved as 0."""
    counts = t.reserves.where(F.col("bid").isNotNull()).groupBy("bid").agg(F.count(F.lit(1)).alias("reservations"))
    fleet = (
        t.boats.join(counts, "bid", "left")
        .select("color", "bid", "bname", F.coalesce("reservations", F.lit(0)).alias("reservations"))
    )
    return extreme_rows(fleet, "color", "reservations", largest=True)


def _pair_activity(t: RentalTables, entity: str, other: str) -> DataFrame:
    """Per (entity, other) pair: reservations, first and last day, reviews and rating sum.

    Rolling these pairs up per entity counts distinct ``other`` values
    exactly without the row duplication of a mixed distinct aggregate.
    """
    per_res = t.reserves.where(F.col(entity).isNotNull()).join(_review_totals(t), "rsrvid", "left")
    return per_res.groupBy(entity, other).agg(
        F.count(F.lit(1)).alias("_res"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.sum("_n").alias("_n"),
        F.sum("_sum").alias("_sum"),
    )


def sailor_activity_summary(t: RentalTables) -> DataFrame:
    """Per active sailor: reservations, distinct boats, first and last outing and reviews received."""
    agg = _pair_activity(t, "sid", "bid").groupBy("sid").agg(
        F.sum("_res").alias("reservations"),
        F.count("bid").alias("boats"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
    )
    return agg.join(t.sailors.select("sid", "sname"), "sid", "inner").select(
        "sid", "sname", "reservations", "boats", "first_day", "last_day", "reviews"
    )


def boat_review_summary(t: RentalTables) -> DataFrame:
    """Per boat, reserved or not: reservations, distinct renters, reviews and mean score."""
    agg = _pair_activity(t, "bid", "sid").groupBy("bid").agg(
        F.sum("_res").alias("reservations"),
        F.count("sid").alias("renters"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("_sum").alias("_sum"),
    )
    zero = F.lit(0).cast("bigint")
    return t.boats.join(agg, "bid", "left").select(
        "bid",
        "bname",
        "color",
        F.coalesce("reservations", zero).alias("reservations"),
        F.coalesce("renters", zero).alias("renters"),
        F.coalesce("reviews", zero).alias("reviews"),
        decimal_mean(F.col("_sum"), F.coalesce("reviews", zero)).alias("avg_rating"),
    )


def colours_per_sailor(t: RentalTables) -> DataFrame:
    """Distinct boat colours each sailor reserved and whether that covers every colour in the fleet."""
    coloured = t.boats.where(F.col("color").isNotNull()).select("bid", "color")
    total = coloured.select(F.count_distinct("color")).scalar()
    pairs = t.reserves.where(F.col("sid").isNotNull() & F.col("bid").isNotNull()).select("sid", "bid").distinct()
    return (
        pairs.join(coloured, "bid", "inner")
        .groupBy("sid")
        .agg(F.count_distinct("color").alias("colours"))
        .select("sid", "colours", (F.col("colours") == total).alias("all_colours"))
    )


def multi_review_reservations(t: RentalTables) -> DataFrame:
    """Reservations with two or more reviews and their lowest and highest score."""
    return (
        t.reviews.groupBy("rsrvid")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("reviews") >= 2)
    )


def boat_reservation_lists(t: RentalTables) -> DataFrame:
    """Every boat with the array of its reservations sorted by rsrvid (empty, never null)."""
    return nest(
        t.boats.select("bid", "bname", "color"), t.reserves, "bid", "reservations", ["rsrvid", "sid", "day"]
    )


def approx_renters_per_boat(t: RentalTables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct renters per boat, with a standard error of at most ``rsd``.

    A boat's sketch starts as a short list of its renters and only takes its full size for
    busy boats, so that a large fleet's sketches stay small.
    """
    lg_size = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        t.reserves.where(F.col("bid").isNotNull() & F.col("sid").isNotNull())
        .groupBy("bid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sid", lg_size)).cast("double").alias("renters_estimate"))
    )


def approx_median_age_per_rating(t: RentalTables, accuracy: int = 10000) -> DataFrame:
    """Mergeable quantile sketch per rating; the returned age is one present in the group."""
    return (
        t.sailors.where(F.col("rating").isNotNull() & F.col("age").isNotNull())
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("sailors"),
            F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age"),
        )
    )
