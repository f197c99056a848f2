"""Personal data and telling terms against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

from pyspark.sql import functions as F

from keelson.llm import personal, spans
from keelson.llm.queries import personal_data_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Personal data made up for the test.
TEXTS = [
    "write a.b@c.example_d@e.example.org or x@y, 1.2.3.4.5.6.7.8 and 300.1.1.1 999.1.1.1.1 0255.1.1.1",
    "😀é card 4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111; +1 (437) 555-0689. +12 34 +1 555 555 5555 5",
    "@@a@b.c@d.e.f +", "..1.1.1.1..2.2.2.2", "", None, "4111111111111111 " * 300, "plain words only 12 3-4",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_entities_equal_plain_matching(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = plain_spans(text)
        spelled = ",".join(f"{personal.KINDS[k]}:{s}:{e}" for s, k, e in expected)
        assert rows[i].base_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
        assert rows[i].spans == spelled
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(n == k for _, n, _ in expected) for k in range(4)]


def telling_corpus():
    """Made-up texts: "quillmaker" stands beside one address only, "harbour" nearly so, "meeting" everywhere."""
    letters = [f"quillmaker harbour meeting {i} jo@example.org agreed" for i in range(4)]
    return letters + [f"harbour notes {i}" for i in range(6)] + [f"meeting number{i} agreed" for i in range(50)]


def test_terms_equal_counting_in_plain_python(spark):
    texts = telling_corpus()
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, SPANS string")
    words = [set(re.findall(r"\w{3,}", t)) for t in texts]
    beside = [i for i, t in enumerate(texts) if "@" in t]
    expected = defaultdict(list)
    for i in beside:
        for m in re.finditer(r"\w{3,}", texts[i]):
            both, of_term = sum(m[0] in words[j] for j in beside), sum(m[0] in w for w in words)
            share = math.log(len(texts) * both / len(beside) / of_term) / math.log(len(texts) / len(beside))
            if both >= 3 and m[0] not in ("example", "org") and share >= 0.7:
                expected[texts[i]].append((m.start(), "removed" if share >= 0.9 else "generalised", m.end()))
        start = texts[i].index("jo@")
        expected[texts[i]].append((start, "email", start + len("jo@example.org")))
    assert {k for _, k, _ in expected[texts[0]]} == {"removed", "email"}
    found = personal.find_personal_data(docs)
    assert found.columns == ["text", "base_spans", "spans"]
    got = {r.text: [(s.start, personal.KINDS[s.kind], s.end) for s in r.spans] for r in found.collect()}
    assert got == {t: sorted(expected[t]) for t in texts}
    clean = {r[0] for r in found.select(personal.sanitise(F.col("text"), F.col("spans"))).collect()}
    assert "[...] harbour meeting 2 [EMAIL] agreed" in clean and "harbour notes 3" in clean


def test_empty_table_and_long_runs(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "text string")).collect() == []
    long = ["a" * 300_000, "1" * 300_000, "a@b" + ".c" * 100_000, "1." * 100_000, "+1" + " " * 100_000, "1-" * 100_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.base_spans] for r in personal.find_personal_data(docs).collect()}
    assert got[2] == [(0, 200_003)] and len(got[3]) == 25_000 and not any(got[i] for i in (0, 1, 4, 5))


def test_replacing_merges_overlaps_and_keeps_marks(spark):
    text = "﻿😀ab﻿cdef"
    cases = [([], text), ([(0, 1)], "#😀ab﻿cdef"), ([(1, 4), (2, 3), (3, 6)], "﻿#def"), ([(2, 4), (7, 9)], "﻿😀#﻿cd#")]
    rows = spark.createDataFrame([(text, s) for s, _ in cases], "text string, spans array<struct<start:int,end:int>>")
    got = [r[0] for r in rows.select(spans.replaced(F.col("text"), F.col("spans"), lambda s: F.lit("#"))).collect()]
    assert got == [e for _, e in cases]
