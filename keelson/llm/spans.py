"""Places of pattern matches in a text, as column expressions whose cost grows in proportion to the text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each of ``values`` combined with all before it, for an associative ``combine``.

    Step ``k`` takes in the value ``2^k`` places before, so ``n`` values take about ``log n`` passes.
    """
    last = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int") - 1
    shifts = F.transform(F.sequence(F.lit(0), last), lambda k: F.pow(F.lit(2), k).cast("int"))

    def step(acc: Column, shift: Column) -> Column:
        return F.transform(acc, lambda x, i: F.when(i >= shift, combine(x, F.get(acc, i - shift))).otherwise(x))

    return F.when(F.size(values) > 1, F.aggregate(shifts, values, step)).otherwise(values)


def match_ends(between: Column, matches: Column) -> Column:
    """Where each match ends, in code points, from the texts ``between`` matches and the matches themselves."""
    gaps = F.slice(between, F.lit(1), F.size(matches))
    return running(F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m)), lambda a, b: a + b)


def contains_sorted(values: Column, wanted: Column) -> Column:
    """Whether the ascending integers ``values`` hold ``wanted``, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in range(21, -1, -1)))
    below = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) < wanted, at + step).otherwise(at)
    )
    return F.coalesce(F.get(values, below) == wanted, F.lit(False))


def replaced(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """``text`` with every span, or run of overlapping ones, replaced by ``mask`` of its first.

    ``spans`` are sorted and have ``start`` and ``end`` in code points. Texts are cut in an
    encoding of fixed width, where any place is reached at once.
    """
    wide = F.encode(text, "UTF-32")
    mark = F.unhex(F.lit("0000FEFF"))  # decoding takes one such mark from the front
    reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    packed = F.struct(wide.alias("wide"), reach.alias("reach"))

    def build(p: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            return F.decode(F.concat(mark, F.substr(p["wide"], start * 4 + 1, (end - start) * 4)), "UTF-32")

        def piece(s: Column, i: Column) -> Column:
            before = F.coalesce(F.get(p["reach"], i - 1), F.lit(0))
            return F.when(s["start"] >= before, F.concat(cut(before, s["start"]), mask(s))).otherwise("")

        last = F.element_at(p["reach"], -1)
        return F.concat(F.array_join(F.transform(spans, piece), ""), cut(last, F.length(text)))

    # A one-element transform evaluates what all pieces share once.
    return F.when(F.size(spans) > 0, F.transform(F.array(packed), build)[0]).otherwise(text)
