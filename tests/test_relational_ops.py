"""Relational operators on small built tables, checked against brute-force Python."""

from __future__ import annotations

import random


from keelson.operators.relational import divide, extreme_rows, most_frequent, not_in, related_never, related_only


def brute_not_in(left, right):
    def maybe_equal(a, b):
        return all(x is None or y is None or x == y for x, y in zip(a, b))

    return [l for l in left if not any(maybe_equal(l, r) for r in right)]


def test_not_in_matches_sql_three_valued_logic(spark):
    rng = random.Random(7)
    values = [None, 1, 2, 3]
    for trial in range(12):
        left = [(rng.choice(values), rng.choice(values)) for _ in range(rng.randint(0, 8))]
        right = [(rng.choice(values), rng.choice(values)) for _ in range(rng.randint(0, 4 if trial % 3 else 0))]
        ldf = spark.createDataFrame(left, "a int, b int")
        rdf = spark.createDataFrame(right, "a int, b int")
        got = sorted(map(tuple, not_in(ldf, rdf, ["a", "b"]).collect()), key=repr)
        assert got == sorted(brute_not_in(left, right), key=repr), (left, right)


def test_single_column_not_in(spark):
    l = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert sorted(r.k for r in not_in(l, spark.createDataFrame([(1,)], "k int"), "k").collect()) == [2]
    assert not_in(l, spark.createDataFrame([(1,), (None,)], "k int"), "k").count() == 0
    assert not_in(l, spark.createDataFrame([], "k int"), "k").count() == 3


def test_divide_counts_distinct_items_and_empty_divisor(spark):
    pairs = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 10), (2, 10), (3, 10), (3, 11), (3, 12), (None, 10), (4, None)], "s int, b int"
    )
    divisor = spark.createDataFrame([(10,), (11,)], "b int")
    assert sorted(r.s for r in divide(pairs, divisor, "s", "b").collect()) == [1, 3]
    empty = spark.createDataFrame([], "b int")
    assert divide(pairs, empty, "s", "b").count() == 0
    by = spark.createDataFrame([("x", 10), ("x", 11), ("y", 12)], "g string, b int")
    got = sorted((r.g, r.s) for r in divide(pairs, by, "s", "b", by="g").collect())
    assert got == [("x", 1), ("x", 3), ("y", 3)]


def test_only_and_never(spark):
    ent = spark.createDataFrame([(i,) for i in range(1, 6)], "s int")
    facts = spark.createDataFrame(
        [(1, 10), (2, 10), (2, 20), (3, None), (4, 30), (None, 20)], "s int, b int"
    )
    bad = spark.createDataFrame([(20,)], "b int")
    assert sorted(r.s for r in related_only(ent, facts, "s", bad, "b").collect()) == [1, 3, 4]
    assert sorted(r.s for r in related_never(ent, facts, "s", bad, "b").collect()) == [1, 3, 4, 5]


def test_most_frequent_null_group_competes_and_ties_kept(spark):
    facts = spark.createDataFrame([(None,), (None,), (None,), (1,), (1,), (2,)], "k int")
    top = most_frequent(facts, "k").collect()
    assert [r.k for r in top] == [None]
    facts2 = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, "b"), (2, None)], "g int, k string")
    got = sorted((r.g, r.k) for r in most_frequent(facts2, "k", by="g").collect())
    assert got == [(1, "a"), (1, "b"), (2, None)]


def test_extreme_rows_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (None, 3), (None, 4), (2, None)], "g int, v int")
    got = sorted(map(tuple, extreme_rows(df, "g", "v").collect()), key=repr)
    assert got == sorted([(1, 5), (1, 5), (None, 3)], key=repr)
    got_max = sorted(map(tuple, extreme_rows(df, "g", "v", largest=True).collect()), key=repr)
    assert got_max == sorted([(1, 7), (None, 4)], key=repr)


def test_repartitioning_changes_no_result(spark):
    facts = spark.createDataFrame([(i % 7, i % 3) for i in range(200)], "s int, b int")
    divisor = spark.createDataFrame([(0,), (1,), (2,)], "b int")
    a = sorted(r.s for r in divide(facts, divisor, "s", "b").collect())
    b = sorted(r.s for r in divide(facts.repartition(13, "b"), divisor, "s", "b").collect())
    assert a == b == list(range(7))


def test_only_and_never_are_disjoint_without_nulls(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 9), rng.randint(1, 6)) for _ in range(40)]
    facts = spark.createDataFrame(rows, "s int, b int")
    ent = spark.createDataFrame([(i,) for i in range(1, 10)], "s int")
    red = spark.createDataFrame([(1,), (2,)], "b int")
    other = spark.createDataFrame([(b,) for b in range(3, 7)], "b int")
    only = {r.s for r in related_only(ent, facts, "s", other, "b").collect()}
    never = {r.s for r in related_never(ent, facts, "s", red, "b").collect()}
    assert only.isdisjoint(never)
    for s in only:
        assert any(f == s and b in (1, 2) for f, b in rows)


def test_duplicate_facts_do_not_change_division(spark):
    rows = [(s, b) for s in range(1, 6) for b in range(1, 4) if (s + b) % 4]
    facts = spark.createDataFrame(rows, "s int, b int")
    doubled = facts.unionByName(facts).unionByName(facts.where("b = 1"))
    divisor = spark.createDataFrame([(1,), (2,), (3,)], "b int")
    once = sorted(r.s for r in divide(facts, divisor, "s", "b").collect())
    many = sorted(r.s for r in divide(doubled, divisor, "s", "b").collect())
    assert once == many
