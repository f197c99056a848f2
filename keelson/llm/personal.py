"""Personal data in texts, and the terms near it that would still give it away.

Addresses, card and phone numbers are found by pattern. Taking them out
may not be enough: a term that the corpus hardly uses except beside one address
tells whose text this is. For each protected entity ``e`` and each term ``t`` beside it, document
counts over the whole corpus give the share of the entity's information that the term discloses:

    PMI(e, t) / IC(e) = log(N n(e, t) / (n(e) n(t))) / log(N / n(e))

It is 1 if the term never occurs without the entity, and 0 if they are independent. Terms that disclose too
much are removed, others over a lower threshold are generalised to the kind of word they are.

Everything is column expressions, joins and sums, without Python. Terms are counted inside the tasks first, so only
one row for each term and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import saved
from keelson.llm.spans import match_ends, replaced

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
# A match can't start inside a run whose start fails, so runs are tried once; `\G` is where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"[\p{L}\p{N}]{3,}"

CONTEXT = 80  # code points on each side of an entity whose terms count as beside it
LEAST_DOCUMENTS = 3  # fewer documents with both are no evidence
REMOVED_FROM = 0.9
GENERALISED_FROM = 0.7


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _beside(text: Column, end: str) -> Column:
    """The whole words of ``text`` within reach of its ``end``."""
    near, cut = (F.right, r"^[\p{L}\p{N}]+") if end == "right" else (F.left, r"[\p{L}\p{N}]+$")
    return F.when(F.length(text) > CONTEXT, F.regexp_replace(near(text, F.lit(CONTEXT)), cut, "")).otherwise(text)


def _find_matches(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a number, the text, and for each kind all matches of its pattern if one is valid."""
    keep = [f"`{c}`" for c in docs.columns]
    t = F.col("__text")
    none = F.array().cast("array<string>")
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all(t, F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(F.contains(t, F.lit(SIGNS[kind])), found).otherwise(none) if kind in SIGNS else found

    def where_some_hold(kind: str) -> Column:
        return F.when(F.exists(f"__{kind}", lambda v: _is_valid(kind, v)), F.col(f"__{kind}")).otherwise(none)

    # Filters that use the number are not moved below it, which would match every pattern twice.
    rows = rows.select(*keep, "__text", F.monotonically_increasing_id().alias("__number"), *(matches(k).alias(f"__{k}") for k in PATTERNS))
    return rows.select(*keep, "__text", "__number", *(where_some_hold(k).alias(f"__{k}") for k in PATTERNS))


def _placed(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``__found`` for every row of ``_find_matches``: start, kind, end, value and the text on both sides of each entity."""
    none = F.array().cast("array<string>")
    between = {k: F.when(F.size(f"__{k}") > 0, F.split("__text", p, -1)).otherwise(none) for k, p in PATTERNS.items()}
    rows = rows.select("*", *(column.alias(f"__{k}_between") for k, column in between.items()))
    rows = rows.select("*", *(match_ends(F.col(f"__{k}_between"), F.col(f"__{k}")).alias(f"__{k}_ends") for k in PATTERNS))

    def entities(number: int, kind: str) -> Column:
        between, ends = F.col(f"__{kind}_between"), F.col(f"__{kind}_ends")

        def entity(v: Column, i: Column) -> Column:
            placed = F.struct(
                (F.get(ends, i) - F.length(v)).alias("start"), F.lit(number).alias("kind"), F.get(ends, i).alias("end"), v.alias("value"),
                _beside(F.get(between, i), "right").alias("before"), _beside(F.get(between, i + 1), "left").alias("after"),
            )
            return F.when(_is_valid(kind, v), placed)

        return F.filter(F.transform(f"__{kind}", entity), lambda s: s.isNotNull())

    return rows.select(*keep, "__number", F.concat(*(entities(i, k) for i, k in enumerate(PATTERNS))).alias("__found"))


def _terms(held: DataFrame) -> DataFrame:
    """One row for each term beside an entity: its text's number, the entity, the term and its place."""
    entity = F.concat(F.col("e.kind").cast("string"), F.lit(":"), F.when(F.col("e.kind") < 2, F.lower("e.value")).otherwise(_digits(F.col("e.value"))))
    sides = F.array(
        F.struct((F.col("e.start") - F.length("e.before")).alias("at"), F.col("e.before").alias("text")),
        F.struct(F.col("e.end").alias("at"), F.col("e.after").alias("text")),
    )
    rows = held.select("__number", F.explode("__found").alias("e"))
    rows = rows.select("__number", entity.alias("entity"), F.explode(sides).alias("side"))
    rows = rows.select("*", F.regexp_extract_all("side.text", F.lit(TERM), F.lit(0)).alias("words"), F.split("side.text", TERM, -1).alias("between"))
    rows = rows.select("*", match_ends(F.col("between"), F.col("words")).alias("ends"))
    rows = rows.select("__number", "entity", "side.at", F.posexplode(F.arrays_zip("words", "ends")).alias("i", "w"))
    end = F.col("at") + F.col("w.ends")
    return rows.select(
        "__number", "entity", F.lower("w.words").alias("term"), (end - F.length("w.words")).alias("start"), end.alias("end")
    )


def disclosures(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``(entity, term, share)``: how much of an entity's information each term beside it discloses.

    ``terms(__number, entity, term)`` lists what stands beside entities in the texts of ``docs``. Copies of a
    text count as documents of their own. An entity that every document holds has no information to disclose.
    """
    both = terms.select("__number", "entity", "term").distinct().groupBy("entity", "term").agg(F.count("*").alias("both"))
    both = saved(both.where(F.col("both") >= LEAST_DOCUMENTS))
    entities = terms.select("__number", "entity").distinct().groupBy("entity").agg(F.count("*").alias("of_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))
    counted = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("of_term"))
    total = F.lit(docs.count())
    rows = both.join(entities, "entity").join(counted, "term")
    information = F.log2(total / F.col("of_entity"))
    mutual = F.log2(total * F.col("both") / F.col("of_entity") / F.col("of_term"))
    return rows.where(total > F.col("of_entity")).select("entity", "term", (mutual / information).alias("share"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two more columns of spans ``(start, kind, end)``, sorted; positions are code points, ``end`` exclusive.

    ``base_spans`` holds what patterns find, ``spans`` those and the terms to remove or generalise;
    ``kind`` is an index into ``KINDS``. Terms are only looked for beside an entity, so
    a text without one has no spans, as have null and empty texts. Rows are kept one for one, repeated ones
    included. Other columns pass through, except those already named like the new ones.
    """
    keep = [f"`{c}`" for c in docs.columns if c.lower() not in {"base_spans", "spans"}]
    found = _find_matches(docs.select(*keep), text)
    some = sum((F.size(f"__{k}") for k in PATTERNS), F.lit(0))
    span = F.transform("__found", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    held = saved(_placed(found.where((some > 0) & (F.col("__number") >= 0)), keep))
    terms = saved(_terms(held))
    telling = saved(disclosures(docs, terms, text).where(F.col("share") >= GENERALISED_FROM))
    kind = F.when(F.col("share") >= REMOVED_FROM, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    added = terms.join(telling, ["entity", "term"]).groupBy("__number", "start", "end").agg(F.min(kind).alias("kind"))
    added = added.groupBy("__number").agg(F.collect_list(F.struct("start", "kind", "end")).alias("__added"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    marked = held.join(added, "__number", "left").select(
        *keep, F.array_sort(span).alias("base_spans"), F.array_sort(F.concat(span, F.coalesce("__added", none))).alias("spans")
    )
    clean = found.where((some == 0) & (F.col("__number") >= 0)).select(*keep, none.alias("base_spans"), none.alias("spans"))
    return clean.unionByName(marked)


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with entities named by their kind, telling terms generalised to ``[NUMBER]`` or ``[WORD]``, or removed."""

    def mask(s: Column) -> Column:
        word = F.substr(text, s["start"] + 1, s["end"] - s["start"])
        masks = [F.when(s["kind"] == i, f"[{k.upper()}]") for i, k in enumerate(KINDS[:4])]
        general = F.when(word.rlike("[0-9]"), "[NUMBER]").otherwise("[WORD]")
        return F.coalesce(*masks, F.when(s["kind"] == KINDS.index("generalised"), general), F.lit("[...]"))

    return replaced(text, spans, mask)
