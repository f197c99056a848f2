"""Schema-independent relational operators behind the club's questions.

Each operator is a small composition of DataFrame steps chosen so that it
holds at scale:

* aggregate before joining (a hot key is combined map-side, and the join then
  sees one row per key);
* reduce right-hand sides of semi and anti joins to distinct keys;
* compare against a global extreme through a scalar subquery, never through
  an unpartitioned window or a cross join;
* grouped extremes are computed as ``groupBy`` minima joined back on
  ``(group, value)``, which spreads ties over many tasks instead of sending a
  whole group to one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.schema import SPECS


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def by_key(rows: DataFrame) -> DataFrame:
    """``rows`` as the side of a join that tasks look up, each task in its own share of the keys.

    Spark takes a stored table's size from its files. URLs and other repetitive text take
    many times that in memory, so that tables far too large for it would be sent whole to every task.
    A task holds its share in memory: give the side that has few rows for each key.
    """
    return rows.hint("shuffle_hash")


def count_related(dim: DataFrame, facts: DataFrame, key: str, name: str = "counts") -> DataFrame:
    """Dimension rows with their number of facts; rows without facts are absent."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return dim.join(counts, key, "inner")


def divide(
    pairs: DataFrame,
    divisor: DataFrame,
    entity: str,
    item: str,
    by: str | Sequence[str] = (),
) -> DataFrame:
    """Relational division: entities related to every item of the divisor.

    ``pairs`` holds ``(entity, item)``; ``divisor`` holds ``(by..., item)``.
    Returns ``(by..., entity)`` for each group of the divisor whose items the
    entity covers completely. Repeated pairs count once; an empty divisor (or
    an empty group) gives no rows. Pairs with a null entity or item are
    ignored.
    """
    by = _keys(by)
    items = divisor.select(*by, item).where(F.col(item).isNotNull()).distinct()
    related = (
        pairs.select(entity, item)
        .where(F.col(entity).isNotNull() & F.col(item).isNotNull())
        .distinct()
    )
    if not by:
        need = items.select(F.count(F.lit(1))).scalar()
        have = related.join(items, item, "left_semi").groupBy(entity).agg(F.count(F.lit(1)).alias("_have"))
        return have.where(F.col("_have") == need).select(entity)
    need_by = items.groupBy(*by).agg(F.count(F.lit(1)).alias("_need"))
    have_by = (
        related.join(items, item, "inner")
        .groupBy(*by, entity)
        .agg(F.count(F.lit(1)).alias("_have"))
    )
    return (
        have_by.join(need_by, by, "inner")
        .where(F.col("_have") == F.col("_need"))
        .select(*by, entity)
    )


def related_keys(facts: DataFrame, entity: str, items: DataFrame | None = None, item: str | None = None) -> DataFrame:
    """Distinct non-null ``entity`` values of facts, optionally only facts whose item is in ``items``."""
    f = facts.where(F.col(entity).isNotNull())
    if items is not None:
        keys = items.select(item).where(F.col(item).isNotNull()).distinct()
        f = f.where(F.col(item).isNotNull()).join(keys, item, "left_semi")
    return f.select(entity).distinct()


def related_only(entities: DataFrame, facts: DataFrame, entity: str, bad_items: DataFrame, item: str) -> DataFrame:
    """Entities with at least one fact and no fact whose item is in ``bad_items``.

    Facts with a null entity are ignored; a fact with a null item qualifies the
    entity without disqualifying it.
    """
    anything = related_keys(facts, entity)
    bad = related_keys(facts, entity, bad_items, item)
    return entities.join(anything, entity, "left_semi").join(bad, entity, "left_anti")


def related_never(entities: DataFrame, facts: DataFrame, entity: str, items: DataFrame, item: str) -> DataFrame:
    """Entities with no fact on an item of ``items`` (entities without facts included)."""
    return entities.join(related_keys(facts, entity, items, item), entity, "left_anti")


def most_frequent(facts: DataFrame, key: str, by: str | Sequence[str] = (), name: str = "count") -> DataFrame:
    """Values of ``key`` with the highest fact count, globally or per ``by`` group, ties kept.

    A null ``key`` forms one group that competes for the maximum and is kept in
    the result (callers drop it in their final join, as SQL would). Counting is
    a partial aggregation, so a key holding a third of all rows costs no more
    than any other.
    """
    by = _keys(by)
    counts = facts.groupBy(*by, key).agg(F.count(F.lit(1)).alias(name))
    if not by:
        top = counts.select(F.max(name)).scalar()
        return counts.where(F.col(name) == top)
    tops = counts.groupBy(*by).agg(F.max(name).alias(name))
    cond = [counts[b].eqNullSafe(tops[b]) for b in by] + [counts[name] == tops[name]]
    return counts.join(tops, cond, "left_semi")


def extreme_rows(
    df: DataFrame, by: str | Sequence[str], col: str, largest: bool = False
) -> DataFrame:
    """Rows holding the least (or greatest) ``col`` within each ``by`` group, ties kept.

    Null groups are their own group; null values of ``col`` never win.
    """
    by = _keys(by)
    agg = F.max(col) if largest else F.min(col)
    ext = df.groupBy(*by).agg(agg.alias("_ext"))
    cond = [df[b].eqNullSafe(ext[b]) for b in by] + [df[col] == ext["_ext"]]
    return df.join(ext, cond, "left_semi")


def rows_at_global_extreme(df: DataFrame, col: str, largest: bool = True) -> DataFrame:
    """Rows whose ``col`` equals its global maximum (or minimum); empty if all null."""
    agg = F.max(col) if largest else F.min(col)
    return df.where(F.col(col) == df.select(agg).scalar())


def decimal_mean(total: Column, count: Column, scale: int = 5) -> Column:
    """``total / count`` as a decimal rounded half up to ``scale`` places; null when count is 0."""
    precision = scale + 1
    return F.when(count > 0, F.round(total / count, scale).cast(f"decimal({precision},{scale})"))


def not_in(left: DataFrame, right: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` for which ``(cols) NOT IN (right)`` is true under SQL's null rules.

    A left row is dropped when some right row could equal it, i.e. every
    column pair is equal or involves a null. This is decomposed into equi
    anti-joins, one per pattern of null columns, so it never plans as a
    nested-loop join:

    * for a left row whose non-null columns are ``S``, and each subset ``T`` of
      ``S``, right rows that are non-null exactly on ``T`` within ``S`` remove
      it when they match on ``T``;
    * for ``T`` empty that is a mere existence test, done as a scalar subquery.

    An empty right side keeps every left row, nulls included.
    """
    cols = _keys(cols)
    # One distinct projection feeds every branch, so its exchange is computed once and reused.
    r = right.select(*cols).distinct()
    n = len(cols)
    parts: list[DataFrame] = []
    for size in range(n, -1, -1):
        for non_null in combinations(cols, size):
            s_set = set(non_null)
            piece = left.where(
                F.lit(True)
                if not cols
                else _all([F.col(c).isNotNull() if c in s_set else F.col(c).isNull() for c in cols])
            )
            for t_size in range(len(non_null), -1, -1):
                for t in combinations(non_null, t_size):
                    t_set = set(t)
                    cand = r.where(
                        _all(
                            [F.col(c).isNotNull() if c in t_set else F.col(c).isNull() for c in non_null]
                        )
                    )
                    if t:
                        piece = piece.join(cand.select(*t).distinct(), list(t), "left_anti")
                    else:
                        piece = piece.where(~cand.exists())
            parts.append(piece.select(*left.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def join_related(rows: DataFrame, table: str, parents: DataFrame, parent: str, how: str = "left") -> DataFrame:
    """Join ``rows`` of ``table`` with their rows in ``parent`` along the foreign key declared for them."""
    key = next(k for k in SPECS[table].foreign_keys if k.parent == parent)
    return rows.join(parents.withColumnRenamed(key.parent_column, key.column), key.column, how)
