"""Changing the rental tables: cascade deletes, reservation upserts, feed profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_day
from keelson.operators.integrity import cascade_delete
from keelson.plans.rental_load import RentalTables
from keelson.schema import RAW_SCHEMAS
from keelson.sources.snapshots import read_version, write_version
from keelson.sources.upserts import upsert

# Boat -> its reservations -> their reviews.
BOAT_CASCADE = (("boats", "reserves", "bid"), ("reserves", "reviews", "rsrvid"))
_ROW_KEY = {"boats": "bid", "reserves": "rsrvid", "reviews": "rsrvid"}


def plan_cascade_delete(t: RentalTables, predicate: Column) -> tuple[dict[str, DataFrame], DataFrame]:
    """Survivors of deleting boats matching ``predicate``, and the list of deleted rows."""
    frames = {"boats": t.boats, "reserves": t.reserves, "reviews": t.reviews}
    survivors, deleted = cascade_delete(frames, "boats", predicate, BOAT_CASCADE)
    listing = None
    for name in ("boats", "reserves", "reviews"):
        part = deleted[name].select(F.lit(name).alias("table_name"), F.col(_ROW_KEY[name]).alias("row_key"))
        listing = part if listing is None else listing.unionByName(part)
    return survivors, listing


def run_cascade_delete(spark: SparkSession, t: RentalTables, predicate: Column, target: str) -> DataFrame:
    """Write surviving boats, reserves and reviews as a new committed version, with the deleted list."""
    survivors, listing = plan_cascade_delete(t, predicate)
    frames = {**survivors, "deleted": listing}
    version = write_version(spark, target, frames, ("boats", "reserves", "reviews", "deleted"))
    return read_version(spark, target, "deleted", version)


# The winning version of a reservation: latest recorded_at, then the largest
# bid, then the largest sid (nulls lowest), then the largest raw day text.
VERSION_ORDER = ("recorded_at", "bid", "sid", "day")


def merge_reservations(spark: SparkSession, path: str, feed: DataFrame) -> DataFrame:
    """Merge reservations into the table at ``path``, one row per rsrvid, and return it.

    Stored rows keep the day's raw text, so that later merges can still break ties on it;
    ``dated`` parses it.
    """
    return upsert(spark, path, feed.select(*RAW_SCHEMAS["reserves"].fieldNames()), "rsrvid", VERSION_ORDER)


def dated(reserves: DataFrame) -> DataFrame:
    """Merged reservations with their day parsed, null where it is no date."""
    return reserves.select("rsrvid", "sid", "bid", parse_day("day").alias("day"), "recorded_at")


def feed_lateness_by_month(reserves: DataFrame) -> DataFrame:
    """Rows, late rows and the largest lateness in whole days, per month of the outing day."""
    day = parse_day("day")
    rows = reserves.select(day.alias("d"), "recorded_at").where(F.col("d").isNotNull())
    late = F.col("recorded_at") >= F.col("d") + F.expr("INTERVAL 1 DAY")
    days_late = F.date_part(F.lit("DAY"), F.col("recorded_at") - F.col("d")).cast("int")
    month = F.make_timestamp_ntz(F.year("d"), F.month("d"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        rows.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("late_rows"),
            F.max(F.when(late, days_late)).alias("max_late_days"),
        )
    )
