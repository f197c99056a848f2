"""Key, reference and domain checks, and the nest / cascade relations.

Every check is a table-level job: it groups or anti-joins whole tables and
never looks at rows one by one. Right-hand key sets are reduced with
``distinct`` before a semi or anti join, so a hot key is combined map-side
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] | None = None
) -> DataFrame:
    """Key values held by two or more rows, plus the null-key group.

    Returns ``keys..., rows`` and, when ``version_cols`` is given, ``versions``:
    the number of distinct combinations of those columns under the key (nulls
    equal to nulls), so exact repeats give 1 and conflicting records 2 or more.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    if version_cols:
        aggs.append(F.count_distinct(F.struct(*version_cols)).alias("versions"))
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.where((F.col("rows") >= 2) | any_null)


def flag_present(df: DataFrame, keys: DataFrame, on: str, flag: str, unique: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``on`` value occurs in ``keys``.

    The key set is reduced to distinct values first (skipped when the caller
    knows ``on`` is already unique in ``keys``); adaptive execution turns the
    join into a broadcast when that set proves small at runtime.
    """
    marked = keys.select(on).where(F.col(on).isNotNull())
    if not unique:
        marked = marked.distinct()
    marked = marked.withColumn(flag, F.lit(True))
    return df.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Distinct non-null ``on`` values of ``df`` that do not occur in ``keys``."""
    return df.select(on).where(F.col(on).isNotNull()).distinct().join(keys.select(on), on, "left_anti")


def flag_missing(df: DataFrame, missing: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``on`` value is one of the distinct ``missing`` ones.

    Broken references are few in most feeds, so joining these moves far less than joining all parents.
    """
    marked = df.join(missing.select(on, F.lit(True).alias(flag)), on, "left")
    return marked.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def nest(
    parent: DataFrame,
    child: DataFrame,
    on: str,
    name: str,
    fields: Sequence[str],
) -> DataFrame:
    """Give every parent row the sorted array of its child rows (empty, never null).

    Children are aggregated per key before the join, with partial aggregation
    on the map side; rows are sorted by the first of ``fields``.
    """
    lists = (
        child.where(F.col(on).isNotNull())
        .groupBy(on)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    )
    empty = F.array().cast(lists.schema[name].dataType)
    return parent.join(lists, on, "left").withColumn(name, F.coalesce(F.col(name), empty))


def cascade_delete(
    frames: dict[str, DataFrame],
    table: str,
    predicate: Column,
    relation: Sequence[tuple[str, str, str]],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete rows of ``table`` matching ``predicate`` and, along ``relation``, their dependants.

    ``relation`` is a list of ``(from_table, to_table, column)`` steps: rows of
    ``to_table`` whose ``column`` matches a deleted row of ``from_table`` are
    deleted too. Returns ``(survivors, deleted)``, both keyed by table name.
    """
    deleted: dict[str, DataFrame] = {table: frames[table].where(predicate)}
    for src, dst, column in relation:
        gone = deleted[src].select(column).where(F.col(column).isNotNull()).distinct()
        hit = frames[dst].join(gone, column, "left_semi")
        deleted[dst] = hit if dst not in deleted else deleted[dst].unionByName(hit)
    survivors = dict(frames)
    survivors[table] = frames[table].where(~F.coalesce(predicate, F.lit(False)))
    for src, dst, column in relation:
        gone = deleted[src].select(column).where(F.col(column).isNotNull()).distinct()
        survivors[dst] = survivors[dst].join(gone, column, "left_anti")
    return survivors, deleted
