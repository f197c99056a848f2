"""Streaming the reservation and review feeds into tables that are always current.

Each micro-batch is merged into a table with one row per reservation, where the version
recorded last stays. The rule doesn't depend on the order of rows, so a batch that is run again after a
restart changes nothing, and no row is dropped for arriving late. The counts per day and the
reviews' reservations are derived from these tables, so they follow every revised row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import input_key, stream_path
from keelson.functions import parse_day, parse_score, too_long
from keelson.plans.rental_changes import dated, merge_reservations
from keelson.schema import RAW_SCHEMAS, SPECS
from keelson.sources.snapshots import latest_version, read_version, write_version
from keelson.sources.upserts import stored, upsert

DAY_COUNTS = "day timestamp_ntz, reservations bigint"


def table_feed(spark: SparkSession, name: str, folder: str, files: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The rows of table ``name`` as a stream: Parquet files or folders named like ``files`` in ``folder``.

    The default pattern matches one name. As a pattern, it reads a table
    that is a single file as well as one that is a folder of part files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{files or f'{name}.parque[t]'}")


def _consume(feed: DataFrame, merge, checkpoint: str) -> None:
    """Pass everything available in ``feed`` to ``merge``, batch by batch, then stop."""
    writer = feed.writeStream.foreachBatch(lambda batch, _: merge(batch)).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_feed(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Merge everything available in the reservation ``feed`` into the table under ``root``; return it."""
    _consume(feed, lambda batch: merge_reservations(spark, root, batch), checkpoint)
    table = stored(spark, root)
    return dated(spark.createDataFrame([], RAW_SCHEMAS["reserves"]) if table is None else table)


def run_daily_counts(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep the number of reservations per day current while ``feed`` is consumed; return the counts."""

    def merge(batch: DataFrame) -> None:
        table = dated(merge_reservations(spark, f"{root}/reservations", batch))
        counts = table.where(F.col("day").isNotNull()).groupBy("day").agg(F.count("*").alias("reservations"))
        write_version(spark, f"{root}/days", {"counts": counts})

    _consume(feed, merge, checkpoint)
    version = latest_version(spark, f"{root}/days")
    return spark.createDataFrame([], DAY_COUNTS) if version is None else read_version(spark, f"{root}/days", "counts", version)


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """The distinct reviews that fit their types, with a key over all their columns."""
    typed = reviews.where(~too_long("contents", SPECS["reviews"].max_lengths["contents"])).select(
        "rsrvid", "contents", parse_score("rating").alias("rating"), parse_day("day").alias("day")
    )
    key = F.sha2(F.to_json(F.struct("rsrvid", "contents", "rating", "day")), 256)
    return typed.dropna().withColumn("review", key).dropDuplicates(["review"])


def run_review_match(spark: SparkSession, reviews: DataFrame, reserves: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Join the streams ``reviews`` and ``reserves`` by reservation, whichever side arrives first.

    Both sides are kept, so a review waits for its reservation as long as it takes, and
    its sailor and boat follow later versions of the reservation. Returns the
    reviews whose reservation has arrived.
    """
    sides = {"review": reviews, "reservation": reserves}
    none = {name: F.lit(None).cast(side.schema).alias(name) for name, side in sides.items()}
    both = [side.select(*(F.struct(*side.columns).alias(n) if n == name else none[n] for n in sides)) for name, side in sides.items()]

    def merge(batch: DataFrame) -> None:
        merge_reservations(spark, f"{root}/reservations", batch.where("reservation IS NOT NULL").select("reservation.*"))
        upsert(spark, f"{root}/reviews", typed_reviews(batch.where("review IS NOT NULL").select("review.*")), "review", ())

    _consume(both[0].unionByName(both[1]), merge, checkpoint)
    held, known = stored(spark, f"{root}/reviews"), stored(spark, f"{root}/reservations")
    if held is None or known is None:
        return spark.createDataFrame([], "rsrvid bigint, contents string, rating decimal(2,1), day timestamp_ntz, sid bigint, bid bigint")
    return held.join(known.select("rsrvid", "sid", "bid"), "rsrvid").select("rsrvid", "contents", "rating", "day", "sid", "bid")


def reservations_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed into the keyed reservation table and return the table."""
    root = stream_path(spark, "reservation_stream", input_key(base))
    return run_feed(spark, table_feed(spark, "reserves", base), f"{root}/table", f"{root}/_checkpoint")


def daily_reservations_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the feed and keep the running count of reservations per outing day."""
    root = stream_path(spark, "daily_reservation_counts", input_key(base))
    return run_daily_counts(spark, table_feed(spark, "reserves", base), root, f"{root}/_checkpoint")


def reviews_stream_match(spark: SparkSession, base: str) -> DataFrame:
    """Stream reviews and reservations and attach each review to its reservation's sailor and boat."""
    root = stream_path(spark, "review_match", input_key(base))
    return run_review_match(
        spark, table_feed(spark, "reviews", base), table_feed(spark, "reserves", base), root, f"{root}/_checkpoint"
    )
