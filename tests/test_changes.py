"""Laws of the jobs that write: load, cascade delete, reservation merge and streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keelson.plans import rental_jobs as jobs
from keelson.plans.rental_changes import dated, merge_reservations, plan_cascade_delete
from keelson.plans.rental_load import rental_tables, run_load
from keelson.sources.snapshots import read_version
from keelson.sources.tables import read_table
from keelson.streaming.reservations import run_daily_counts, run_feed, run_review_match, table_feed
from tests.conftest import as_bag, data_dir, duck, rows_of
from keelson.plans import rental_sql as sql


def collect_bag(df):
    return as_bag(rows_of(df.collect()))


def test_load_twice_gives_same_tables(spark, tmp_path):
    base = data_dir("odd")
    target = str(tmp_path / "load")
    _, v1 = run_load(spark, base, target)
    _, v2 = run_load(spark, base, target)
    assert v1 != v2
    for t in ("sailors", "boats", "reserves", "reviews", "quarantine"):
        assert collect_bag(read_version(spark, target, t, v1)) == collect_bag(read_version(spark, target, t, v2))
    assert read_version(spark, target, "sailors").count() == read_version(spark, target, "sailors", v2).count()


def test_load_counts_are_consistent(spark):
    base = data_dir("odd")
    counts = {r.table_name: r for r in jobs.load_rental_tables(spark, base).collect()}
    assert set(counts) == {"sailors", "boats", "reserves", "reviews"}
    for name, r in counts.items():
        assert r.rows_read == read_table(spark, base, name).count()
        assert r.rows_read - r.rows_rejected >= r.rows_loaded
    quarantine = jobs.rejected_rental_rows(spark, base)
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "duplicate_key", "too_long", "bad_date", "bad_rating", "orphan"}
    assert quarantine.count() == sum(r.rows_rejected for r in counts.values())


def test_rejection_reasons_follow_their_order(spark):
    base = data_dir("odd")
    q = jobs.rejected_rental_rows(spark, base)
    dup = {r.rsrvid for r in jobs.key_violations_reserves(spark, base).where("versions >= 2").collect()}
    flagged = {r.row_key for r in q.where("table_name = 'reserves' AND reason = 'duplicate_key'").collect()}
    assert flagged == {k for k in dup if k is not None}
    bad_days = {r.rsrvid for r in jobs.domain_violations_reserves(spark, base).collect()}
    dated = {r.row_key for r in q.where("table_name = 'reserves' AND reason = 'bad_date'").collect()}
    assert dated == bad_days - dup


def test_cascade_delete(spark):
    t = rental_tables(spark, data_dir("sf0.001"))
    survivors, listing = plan_cascade_delete(t, F.col("color") == "gold")
    gone_boats = {r.row_key for r in listing.where("table_name = 'boats'").collect()}
    assert gone_boats == {r.bid for r in t.boats.where("color = 'gold'").collect()}
    assert survivors["reserves"].where(F.col("bid").isin(list(gone_boats))).count() == 0
    live = survivors["reserves"].select("rsrvid")
    assert survivors["reviews"].join(live, "rsrvid", "left_anti").count() == 0
    n = t.reserves.count()
    assert survivors["reserves"].count() + listing.where("table_name = 'reserves'").count() == n
    nothing, none = plan_cascade_delete(t, F.col("color") == "no such colour")
    assert none.count() == 0 and nothing["reviews"].count() == t.reviews.count()


def test_merge_is_independent_of_batches_and_order(spark, tmp_path):
    base = data_dir("odd")
    feed = read_table(spark, base, "reserves")
    want = as_bag(rows_of(duck(base).execute(sql.MERGED_RESERVATIONS_SQL).fetchall()))
    assert collect_bag(dated(merge_reservations(spark, str(tmp_path / "whole"), feed))) == want
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=5)
    for part in (parts[2], parts[1], parts[0], parts[1]):
        merged = merge_reservations(spark, str(tmp_path / "split"), part)
    assert collect_bag(dated(merged)) == want


def test_stream_restart_gives_the_same_table(spark, tmp_path):
    base = data_dir("odd")
    incoming = tmp_path / "incoming"
    feed = read_table(spark, base, "reserves").orderBy(F.rand(11))
    pieces = feed.randomSplit([1.0] * 4, seed=9)
    for i, p in enumerate(pieces[:2]):
        p.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))
    os.makedirs(incoming)

    def arrive(i):
        src = tmp_path / f"staged{i}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(src / f, incoming / f"part{i}-{f}")

    for i, p in enumerate(pieces[2:], start=2):
        p.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    arrive(0)
    run_feed(spark, table_feed(spark, "reserves", str(incoming), "*.parquet", 1), store, ckpt)
    arrive(1)
    arrive(2)
    run_feed(spark, table_feed(spark, "reserves", str(incoming), "*.parquet", 1), store, ckpt)
    arrive(3)
    result = run_feed(spark, table_feed(spark, "reserves", str(incoming), "*.parquet", 1), store, ckpt)
    want = as_bag(rows_of(duck(base).execute(sql.MERGED_RESERVATIONS_SQL).fetchall()))
    got = collect_bag(result)
    assert got == want
    assert result.count() == result.select("rsrvid").distinct().count()


def test_daily_counts_stream_restarts_to_the_same_counts(spark, tmp_path):
    base = data_dir("odd")
    incoming = tmp_path / "incoming"
    os.makedirs(incoming)
    pieces = read_table(spark, base, "reserves").orderBy(F.rand(5)).randomSplit([1.0] * 3, seed=2)
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(str(tmp_path / f"staged{i}"))

    def arrive(i):
        src = tmp_path / f"staged{i}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(src / f, incoming / f"part{i}-{f}")

    root, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    arrive(1)
    run_daily_counts(spark, table_feed(spark, "reserves", str(incoming), "*.parquet", 1), root, ckpt)
    arrive(0)
    arrive(2)
    got = collect_bag(run_daily_counts(spark, table_feed(spark, "reserves", str(incoming), "*.parquet", 1), root, ckpt))
    want = as_bag(rows_of(duck(base).execute(sql.DAILY_RESERVATIONS_SQL).fetchall()))
    assert got == want


def test_reviews_meet_reservations_in_any_order_of_arrival(spark, tmp_path):
    base = data_dir("odd")
    want = as_bag(rows_of(duck(base).execute(sql.MATCHED_REVIEWS_SQL).fetchall()))
    assert want
    for first in ("reviews", "reserves"):
        root = tmp_path / first
        folders = {name: root / name for name in ("reviews", "reserves")}
        for folder in folders.values():
            os.makedirs(folder)
        parts = {n: read_table(spark, base, n).orderBy(F.rand(3)).randomSplit([1.0, 1.0], seed=4) for n in folders}
        second = next(n for n in folders if n != first)
        # One side arrives in part, then the other as a whole, then the rest, with a restart each time.
        for i, arrived in enumerate(([parts[first][0]], parts[second], [parts[first][1]])):
            for j, part in enumerate(arrived):
                staged = root / f"staged-{i}-{j}"
                part.coalesce(1).write.parquet(str(staged))
                for f in os.listdir(staged):
                    if f.endswith(".parquet"):
                        os.link(staged / f, folders[second if i == 1 else first] / f"{i}-{j}-{f}")
            feeds = [table_feed(spark, n, str(folders[n]), "*.parquet", 1) for n in ("reviews", "reserves")]
            got = run_review_match(spark, *feeds, str(root / "out"), str(root / "checkpoint"))
            assert i or got.isEmpty()
        assert collect_bag(got) == want
