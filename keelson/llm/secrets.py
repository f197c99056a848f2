"""Credentials in texts, with the parts of multipart credentials linked.

Three kinds are strong enough to report wherever they stand: a value assigned
to a telling name (``assign``), a cloud access identifier (``access``) and a
long hexadecimal string (``hex``). Three more are weak: a long mixed-case
``key``, a ``user`` name and an ``endpoint`` address. These are joined with the
other parts of the same text by scope, a cell of ``SCOPE`` code points and
its two neighbours, and are reported only where the parts that complete them
lie in scope: a key needs an identifier, a user name a secret, an endpoint both.

Everything is column expressions over one row at a time: no shuffle and no
Python, so a text's rows never have to meet and no source can be hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.spans import contains_sorted, match_ends, replaced

SCOPE = 256
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Runs are matched from their first character, with the least length in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}"
USER = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
ENDPOINT = r"""(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""
KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
SPAN = "struct<start:int,kind:int,end:int>"


def _cells(spans: Column) -> Column:
    """The scope cells that ``spans`` reach, their own and both neighbours, in order."""
    reached = F.transform(spans, lambda s: F.sequence((s["start"] / SCOPE).cast("int") - 1, (s["end"] / SCOPE).cast("int") + 1))
    return F.array_sort(F.array_distinct(F.flatten(reached)))


def _in_scope(spans: Column, *cells: Column) -> Column:
    def near(s: Column) -> Column:
        here = (s["start"] / SCOPE).cast("int")
        found = [contains_sorted(c, here) for c in cells]
        return found[0] if len(found) == 1 else found[0] & found[1]

    return F.filter(spans, near)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two more columns of spans ``(start, kind, end)``, sorted.

    ``base_spans`` holds the strong kinds and ``spans`` those and the linked
    weak ones; ``kind`` is an index into ``KINDS`` and ``end`` is exclusive.
    A null or empty text has no spans; rows are kept one for one, repeated rows
    included. Other columns pass through, except any already named like the new ones.
    """
    keep = [c for c in docs.columns if c.lower() not in {"base_spans", "spans"}]
    t = F.coalesce(F.col("__text"), F.lit(""))
    rows = docs.select(*keep, F.col(text).alias("__text"))
    # Splitting tells at once that a text has no match, and where its matches are otherwise.
    for name, pattern in (("assign", ASSIGN), ("access", ACCESS), ("hex", HEX), ("key", KEY)):
        rows = rows.withColumn(f"__{name}", F.split(t, pattern, -1))
    any_part = F.greatest(*(F.size(f"__{n}") for n in ("assign", "access", "hex", "key"))) > 1
    for name, pattern in (("user", USER), ("endpoint", ENDPOINT)):
        rows = rows.withColumn(f"__{name}", F.when(any_part, F.split(t, pattern, -1)).otherwise(F.array(t)))
    none = F.array().cast("array<string>")
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "key": KEY, "user": USER, "endpoint": ENDPOINT}
    rows = rows.select(
        "*",
        F.when(F.size("__assign") > 1, F.regexp_extract_all(t, F.lit(ASSIGN), F.lit(2))).otherwise(none).alias("__values"),
        *(F.when(F.size(f"__{n}") > 1, F.regexp_extract_all(t, F.lit(p), F.lit(0))).otherwise(none).alias(f"__{n}_found") for n, p in patterns.items()),
    )
    rows = rows.select("*", *(match_ends(F.col(f"__{n}"), F.col(f"__{n}_found")).alias(f"__{n}_ends") for n in patterns))

    def spans(name: str) -> Column:
        found, ends = F.col(f"__{name}_found"), F.col(f"__{name}_ends")

        def span(m: Column, i: Column) -> Column:
            placed = F.struct((F.get(ends, i) - F.length(m)).alias("start"), F.lit(KINDS.index(name)).alias("kind"), F.get(ends, i).alias("end"))
            if name == "assign":
                return F.when(F.length(F.get(F.col("__values"), i)) >= 6, placed)
            # A key mixes cases and digits, which words and hexadecimal strings do not.
            return F.when(m.rlike(r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"), placed) if name == "key" else placed

        return F.filter(F.transform(found, span), lambda s: s.isNotNull())

    rows = rows.select(*keep, *(spans(n).alias(f"__{n}") for n in patterns))
    rows = rows.select(
        "*", _cells(F.concat("__access", "__user")).alias("__identifiers"), _cells(F.concat("__assign", "__hex", "__key")).alias("__secrets")
    )
    identifiers, secrets = F.col("__identifiers"), F.col("__secrets")
    none = F.array().cast(f"array<{SPAN}>")
    linked = F.concat(
        _in_scope(F.col("__key"), identifiers),
        _in_scope(F.col("__user"), secrets),
        _in_scope(F.col("__endpoint"), identifiers, secrets),
    )
    weak = F.size("__key") + F.size("__user") + F.size("__endpoint") > 0
    return rows.select(
        *keep,
        F.array_sort(F.concat("__assign", "__access", "__hex")).alias("base_spans"),
        F.when(weak, linked).otherwise(none).alias("__linked"),
    ).select(*keep, "base_spans", F.array_sort(F.concat("base_spans", "__linked")).alias("spans"))


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    each = F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(each, ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    return replaced(text, spans, lambda s: F.lit(mask))
