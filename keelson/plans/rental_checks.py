"""Checks on the raw feeds, run before (and independently of) the load.

They report what the load would trip over: repeated or null keys, references
to parents that do not exist, and values outside their declared domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import is_bad_day, is_bad_score, too_long
from keelson.operators.integrity import flag_present, key_violations
from keelson.schema import SPECS


def key_violations_sailors(sailors: DataFrame) -> DataFrame:
    """Member ids held by two or more raw rows (or null), with rows and distinct versions."""
    return key_violations(sailors, ["sid"], ["sname", "rating", "age"]).select("sid", "rows", "versions")


def key_violations_reserves(reserves: DataFrame) -> DataFrame:
    """Reservation ids in two or more raw rows (or null): rows, versions, first and last record time."""
    grouped = reserves.groupBy("rsrvid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("sid", "bid", "day")).alias("versions"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
    )
    return grouped.where((F.col("rows") >= 2) | F.col("rsrvid").isNull())


def key_violations_reviews(reviews: DataFrame) -> DataFrame:
    """Raw review key tuples repeated or holding a null, with their row count."""
    keys = list(SPECS["reviews"].key)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return key_violations(reviews, keys).select(*keys, "rows", has_null.alias("has_null"))


def orphan_reservations(reserves: DataFrame, sailors: DataFrame, boats: DataFrame) -> DataFrame:
    """Raw reservations naming a sailor or boat absent from the raw parents, and which is missing."""
    marked = flag_present(reserves.select("rsrvid", "sid", "bid"), sailors, "sid", "_s")
    marked = flag_present(marked, boats, "bid", "_b")
    lost_s = F.col("sid").isNotNull() & ~F.col("_s")
    lost_b = F.col("bid").isNotNull() & ~F.col("_b")
    missing = F.when(lost_s & lost_b, "both").when(lost_s, "sid").when(lost_b, "bid")
    return (
        marked.where(lost_s | lost_b)
        .select("rsrvid", "sid", "bid", missing.alias("missing"))
        .distinct()
    )


def orphan_reviews(reviews: DataFrame, reserves: DataFrame) -> DataFrame:
    """Reviewed reservation ids absent from the raw reservation feed, with their review count."""
    counts = reviews.where(F.col("rsrvid").isNotNull()).groupBy("rsrvid").agg(F.count(F.lit(1)).alias("reviews"))
    known = reserves.select("rsrvid").where(F.col("rsrvid").isNotNull()).distinct()
    return counts.join(known, "rsrvid", "left_anti")


def domain_violations_sailors(sailors: DataFrame) -> DataFrame:
    """Raw member rows whose name is over 20 characters."""
    return sailors.where(too_long("sname", 20)).select(
        "sid", "sname", F.char_length("sname").cast("int").alias("name_length")
    )


def domain_violations_boats(boats: DataFrame) -> DataFrame:
    """Raw fleet values (name or colour) over 20 characters, one row per offending cell."""
    cells = F.explode(
        F.array(
            F.struct(F.lit("bname").alias("column_name"), F.col("bname").alias("value")),
            F.struct(F.lit("color").alias("column_name"), F.col("color").alias("value")),
        )
    )
    return (
        boats.select("bid", cells.alias("c"))
        .select("bid", "c.column_name", "c.value")
        .where(too_long("value", 20))
        .withColumn("value_length", F.char_length("value").cast("int"))
    )


def domain_violations_reserves(reserves: DataFrame) -> DataFrame:
    """Raw reservation rows whose day is not a real year/month/day date."""
    return reserves.where(is_bad_day("day")).select("rsrvid", "day", "recorded_at")


def domain_violations_reviews(reviews: DataFrame) -> DataFrame:
    """Raw review cells that break their declared type: long text, bad score or bad day."""
    limit = SPECS["reviews"].max_lengths["contents"]
    cells = F.explode(
        F.array(
            F.struct(F.lit("contents").alias("column_name"), F.col("contents").alias("value"), too_long("contents", limit).alias("bad")),
            F.struct(F.lit("rating").alias("column_name"), F.col("rating").alias("value"), is_bad_score("rating").alias("bad")),
            F.struct(F.lit("day").alias("column_name"), F.col("day").alias("value"), is_bad_day("day").alias("bad")),
        )
    )
    return (
        reviews.select("rsrvid", cells.alias("c"))
        .where(F.col("c.bad"))
        .select("rsrvid", "c.column_name", "c.value")
    )
