"""The club's load: validate raw feeds, type them, quarantine what is rejected.

Each raw row gets the first reason that rejects it, in this order:
``null_key``, ``duplicate_key`` (the id has conflicting versions), ``too_long``
(a text over its declared length), ``bad_date``, ``bad_rating`` and
``orphan`` (a reference to a parent that was not loaded). Accepted rows are
typed and repeats collapse; rejected rows go to the quarantine as often as
they occur, with the raw row rendered as JSON.

Parents are validated first, because a rejected sailor or boat makes its
reservations orphans, and a rejected reservation its reviews.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.config import input_key, input_state, work_path
from keelson.functions import parse_day, parse_score, too_long
from keelson.operators.graph import Rounds
from keelson.operators.integrity import flag_missing, flag_present, missing_keys
from keelson.schema import LOAD_ORDER, RAW_SCHEMAS, SPECS
from keelson.sources.snapshots import read_version
from keelson.sources.tables import read_raw

RAW_TABLES = LOAD_ORDER


@dataclass
class Checked:
    """A raw table with a ``_reason`` column, null for accepted rows, and the rejected rows as JSON in ``_raw``."""

    name: str
    rows: DataFrame

    def accepted(self) -> DataFrame:
        return self.rows.where(F.col("_reason").isNull()).drop("_reason", "_raw")

    def quarantine(self) -> DataFrame:
        key = RAW_SCHEMAS[self.name].fieldNames()[0]
        return self.rows.where(F.col("_reason").isNotNull()).select(
            F.lit(self.name).alias("table_name"),
            F.col(key).cast("bigint").alias("row_key"),
            F.col("_reason").alias("reason"),
            F.col("_raw").alias("raw_row"),
        )


def _judged(name: str, marked: DataFrame, reason: Column, keep: list[str]) -> Checked:
    """Give each row its reason, and keep the columns of the typed table.

    The raw row is only kept where it is rejected, so that neither table's rows are stored or read for the other.
    """
    raw_row = F.to_json(F.struct(*RAW_SCHEMAS[name].fieldNames()), {"ignoreNullFields": "false"})
    rows = marked.withColumn("_reason", reason)
    return Checked(name, rows.select(*keep, "_reason", F.when(F.col("_reason").isNotNull(), raw_row).alias("_raw")))


def _first_reason(*checks: tuple[str, Column]) -> Column:
    out = None
    for reason, cond in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def _mark_versions(raw: DataFrame, key: str, version_cols: list[str]) -> DataFrame:
    """Add ``_dup``, whether the row's id has conflicting versions, and ``_first``, true for one row of each id.

    The feed is shuffled once, by id, for both. Rows are numbered and versions formed only
    after that, so that the shuffle carries each value once.
    """
    same_id = Window.partitionBy(key)
    version = F.struct(*version_cols)
    return (
        raw.repartition(key)
        .withColumn("_row", F.monotonically_increasing_id())
        .select(
            "*",
            (F.col("_row") == F.min("_row").over(same_id)).alias("_first"),
            (~F.min(version).over(same_id).eqNullSafe(F.max(version).over(same_id))).alias("_dup"),
        )
        .drop("_row")
    )


def _too_long_any(name: str) -> Column:
    cond = F.lit(False)
    for col, limit in SPECS[name].max_lengths.items():
        cond = cond | too_long(col, limit)
    return cond


def check_sailors(raw: DataFrame) -> Checked:
    """Members: one version per sid, names of at most 20 characters."""
    cols = RAW_SCHEMAS["sailors"].fieldNames()
    marked = _mark_versions(raw, "sid", cols[1:])
    reason = _first_reason(
        ("null_key", F.col("sid").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("too_long", _too_long_any("sailors")),
    )
    return _judged("sailors", marked, reason, [*cols, "_first"])


def check_boats(raw: DataFrame) -> Checked:
    """Fleet: one version per bid, names and colours of at most 20 characters."""
    cols = RAW_SCHEMAS["boats"].fieldNames()
    marked = _mark_versions(raw, "bid", cols[1:])
    reason = _first_reason(
        ("null_key", F.col("bid").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("too_long", _too_long_any("boats")),
    )
    return _judged("boats", marked, reason, [*cols, "_first"])


def check_reserves(
    raw: DataFrame, sailors: DataFrame, boats: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Checked:
    """Reservations: one (sid, bid, day) version per id, a real day, loaded parents.

    The day is parsed once, into ``_day``.

    ``keep`` may store the ids of missing parents before they are joined: once their size is
    known to be small, the feed need not be shuffled by sailor and by boat.
    """
    marked = _mark_versions(raw, "rsrvid", ["sid", "bid", "day"])
    for parents, key in ((sailors, "sid"), (boats, "bid")):
        marked = flag_missing(marked, keep(missing_keys(raw, parents, key)), key, f"_no_{key}")
    marked = marked.withColumn("_day", parse_day("day"))
    reason = _first_reason(
        ("null_key", F.col("rsrvid").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("bad_date", F.col("day").isNotNull() & F.col("_day").isNull()),
        ("orphan", F.col("_no_sid") | F.col("_no_bid")),
    )
    return _judged("reserves", marked, reason, ["rsrvid", "sid", "bid", "_day", "_first"])


def check_reviews(raw: DataFrame, reserves: DataFrame) -> Checked:
    """Reviews: no null key column, text within 160 characters, a real day, a valid score, a loaded reservation.

    The day and the rating are parsed once, into ``_day`` and ``_score``.
    """
    cols = RAW_SCHEMAS["reviews"].fieldNames()
    marked = flag_present(raw, reserves, "rsrvid", "_parent_ok", unique=True)
    marked = marked.withColumns({"_day": parse_day("day"), "_score": parse_score("rating")})
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    reason = _first_reason(
        ("null_key", any_null),
        ("too_long", _too_long_any("reviews")),
        ("bad_date", F.col("_day").isNull()),
        ("bad_rating", F.col("_score").isNull()),
        ("orphan", ~F.col("_parent_ok")),
    )
    return _judged("reviews", marked, reason, ["rsrvid", "contents", "_score", "_day"])


# An accepted id has exactly one version, so the first row of each id stands for all of them.


def typed_sailors(checked: Checked) -> DataFrame:
    return checked.accepted().where("_first").drop("_first")


def typed_boats(checked: Checked) -> DataFrame:
    return checked.accepted().where("_first").drop("_first")


def typed_reserves(checked: Checked) -> DataFrame:
    return checked.accepted().where("_first").select("rsrvid", "sid", "bid", F.col("_day").alias("day"))


def typed_reviews(checked: Checked) -> DataFrame:
    return (
        checked.accepted()
        .select(
            "rsrvid",
            "contents",
            F.col("_score").alias("rating"),
            F.col("_day").alias("day"),
        )
        .distinct()
    )


@dataclass
class RentalTables:
    """The four typed tables (the "loaded" tables) of one load."""

    sailors: DataFrame
    boats: DataFrame
    reserves: DataFrame
    reviews: DataFrame


@dataclass
class LoadPlan:
    """Typed tables plus the checked raw tables they came from."""

    tables: RentalTables
    checked: dict[str, Checked]
    raw: dict[str, DataFrame]

    def quarantine(self) -> DataFrame:
        parts = [self.checked[n].quarantine() for n in RAW_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def plan_load(raw: dict[str, DataFrame]) -> LoadPlan:
    """Build (lazily) the whole validation and typing of the four feeds."""
    cs = check_sailors(raw["sailors"])
    cb = check_boats(raw["boats"])
    sailors, boats = typed_sailors(cs), typed_boats(cb)
    cr = check_reserves(raw["reserves"], sailors, boats)
    reserves = typed_reserves(cr)
    cv = check_reviews(raw["reviews"], reserves)
    reviews = typed_reviews(cv)
    return LoadPlan(
        RentalTables(sailors, boats, reserves, reviews),
        {"sailors": cs, "boats": cb, "reserves": cr, "reviews": cv},
        raw,
    )


def load_target(spark: SparkSession, base: str) -> str:
    return work_path(spark, "rental", input_key(base))


def run_load(spark: SparkSession, base: str, target: str | None = None) -> tuple[str, str]:
    """Validate and write the four feeds, parents first, as one committed version.

    Returns ``(target, version)``. Each feed is checked once: the checked rows are
    stored for the run and feed both the typed table and the quarantine;
    children are checked against the parents as written, so no parent is
    recomputed. Tables go into a fresh version folder and nothing becomes
    visible until the commit marker is written after the quarantine, so a
    failed load replaces nothing and a rerun commits an identical version.
    """
    from keelson.sources.snapshots import commit_version, new_version, version_path

    target = target or load_target(spark, base)
    version = new_version()
    raw = read_raw(spark, base, RAW_TABLES)

    def write(name: str, df: DataFrame) -> DataFrame:
        path = version_path(target, version, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    with Rounds(spark, "load") as rounds:

        def hold(checked: Checked) -> Checked:
            checked.rows = rounds.cut(checked.rows)
            return checked

        cs, cb = hold(check_sailors(raw["sailors"])), hold(check_boats(raw["boats"]))
        sailors = write("sailors", typed_sailors(cs))
        boats = write("boats", typed_boats(cb))
        cr = hold(check_reserves(raw["reserves"], sailors, boats, rounds.cut))
        reserves = write("reserves", typed_reserves(cr))
        cv = hold(check_reviews(raw["reviews"], reserves))
        write("reviews", typed_reviews(cv))
        parts = [c.quarantine() for c in (cs, cb, cr, cv)]
        quarantine = parts[0]
        for p in parts[1:]:
            quarantine = quarantine.unionByName(p)
        write("quarantine", quarantine)
        commit_version(spark, target, version)
    return target, version


_LOADED: dict[tuple[str, str], tuple[str, str]] = {}


def _load_key(spark: SparkSession, base: str) -> tuple[str, str]:
    feeds = [f"{base.rstrip('/')}/{name}.parquet" for name in RAW_TABLES]
    return str(id(spark._jsparkSession)), input_state(spark, *feeds)


def rental_tables(spark: SparkSession, base: str) -> RentalTables:
    """The loaded tables for the raw feeds under ``base``.

    The load runs once per session and state of the feeds; later questions read
    the typed tables it wrote, until a feed changes.
    """
    key = _load_key(spark, base)
    if key not in _LOADED:
        _LOADED[key] = run_load(spark, base)
    target, version = _LOADED[key]
    return RentalTables(*[read_version(spark, target, n, version) for n in LOAD_ORDER])


def loaded_quarantine(spark: SparkSession, base: str) -> DataFrame:
    rental_tables(spark, base)
    target, version = _LOADED[_load_key(spark, base)]
    return read_version(spark, target, "quarantine", version)


def remember_load(spark: SparkSession, base: str, target: str, version: str) -> None:
    _LOADED[_load_key(spark, base)] = (target, version)
