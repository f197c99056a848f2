"""Fingerprints, near duplicates, benchmark items and classifiers on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import contamination, imatch, main_text, near_duplicates, quality, toxicity
from keelson.llm.frequent import Frequent, frequent_items
from keelson.llm.words import distinct, shingles, word_hashes

SCHEMA = "doc_id long, text string"


def prose(seed: int, words: int) -> str:
    """Invented words, as nothing here depends on real ones."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 7))) for _ in range(words))


def test_words_are_hashed_alike_wherever_they_stand():
    items = word_hashes(pa.array(["The cat, the CAT!", None, "", "cat", "é" * 3000 + " x", "--"]))
    assert np.diff(items.offsets).tolist() == [4, 0, 0, 1, 2, 0]
    assert len(set(items.hashes[[1, 3, 4]].tolist())) == 1
    runs = shingles(items, 2)
    assert np.diff(runs.offsets).tolist() == [3, 0, 0, 1, 1, 0]
    found, counts = distinct(items)
    assert sorted(counts[:2].tolist()) == [2, 2]
    assert np.diff(found.offsets).tolist() == [2, 0, 0, 1, 2, 0]


def test_frequent_words_are_counted_exactly(spark):
    texts = [f"common w{i} " + ("half" if i % 2 else "") for i in range(40)] + [None, ""]
    found = frequent_items(spark.createDataFrame([(t,) for t in texts], "text string"), "text", imatch.terms, 0.4)
    assert found.total == 42
    assert sorted(found.documents.tolist()) == [20, 40]
    none = frequent_items(spark.createDataFrame([], "text string"), "text", imatch.terms, 0.4)
    assert none.total == 0 and len(none.hashes) == 0


def test_edited_texts_follow_the_next_document(spark):
    rows = [(7, "abcdé"), (5, prose(1, 60)), (5, prose(1, 60)), (3, None), (2, ""), (None, "last of all"), (9, "X" * 9)]
    got = imatch.compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    want = Counter()
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        want[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    same = [r for r in got if r.doc_id == 5]
    assert same[0].fingerprint == same[1].fingerprint
    assert max(r.near_next for r in same) == 1.0


def test_fingerprints_hash_all_terms_of_each_subset():
    texts = [prose(i, 40) for i in range(6)] + [prose(0, 40), " ".join(prose(0, 40).split()[::-1]), None, "..."]
    terms = imatch.terms(pa.array(texts))
    lexicon = imatch.Lexicon(np.unique(terms.hashes)[::2])
    prints = lexicon.fingerprints(pa.array(texts))
    held = [set(terms.hashes[a:b].tolist()) & set(lexicon.hashes.tolist()) for a, b in zip(terms.offsets, terms.offsets[1:], strict=False)]
    for family in range(imatch.FAMILIES):
        smallest = dict(zip(lexicon.hashes.tolist(), lexicon.levels[family].tolist(), strict=True))
        for level in range(imatch.LEVELS):
            subsets = [frozenset(t for t in terms if smallest[t] >= level) for terms in held]
            found = prints[:, family, level].tolist()
            # Hashes are equal where the terms are, and 0 where there are none.
            assert len(set(found)) == len(set(subsets)) == len(set(zip(found, subsets, strict=True)))
            assert all((f == 0) == (not s) for f, s in zip(found, subsets, strict=True))
    assert imatch.likeness(prints[:1], prints[7:8]) == 1 and imatch.likeness(prints[:1], prints[8:9]) == 0


def test_near_duplicates_match_brute_force(spark):
    base = prose(2, 200).split()
    rows = [(i, prose(100 + i, 80)) for i in range(30)]
    for i in range(30, 50):
        words = list(base)
        words[i * 3] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(60, rows[0][1]), (61, rows[0][1]), (70, None), (71, ""), (72, "one two"), (73, "two one"), (None, "no id")]
    got = near_duplicates.group_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {r.doc_id: r.group_id for r in got}
    assert len(got) == len(rows)
    assert {groups[i] for i in range(30, 50)} == {30}
    assert groups[60] == groups[61] == groups[0] == 0
    assert groups[71] == 70 and groups[72] == 72 and groups[73] == 73
    assert all(groups[i] == i for i in range(30))


def test_copies_of_one_text_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    base = prose(2, 200).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 60):
        # Two changed words each: every copy is like the first text, but hardly like another copy.
        words = list(base)
        words[i * 3] = words[(i * 3 + 90) % 190] = f"changed{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.group_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.group_id for r in got} == {0}


def test_pairs_within_a_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    shared, texts = prose(1, 260), []
    for i in range(60):
        own = prose(100 + i, 40).split()
        # The second text of a pair has its last words changed.
        texts += [f"{shared} {' '.join(own)}", f"{shared} {' '.join(own[:19])} {prose(1000 + i, 21)}"]
    # All texts share the template, which alone does not make them alike.
    texts += [f"{shared} {prose(2000 + i, 40)}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    common = frequent_items(docs, "text", lambda t: near_duplicates.text_shingles(t)[0], near_duplicates.RARE)
    alike = near_duplicates.similarities(pa.array(texts), common) >= near_duplicates.SIMILARITY
    assert alike.sum() == len(texts) + 120
    got = near_duplicates.group_documents(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: int(alike[i].argmax()) for i in range(len(texts))}


def test_similarity_counts_repeated_shingles():
    texts = ["a b c d e " * 4, "a b c d e " * 5, prose(1, 30), None, "one two", "one two"]
    nothing = Frequent(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)
    got = near_duplicates.similarities(pa.array(texts), nothing)

    def runs(text):
        words = (text or "").split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    sets = [runs(t) for t in texts]
    want = [[(a & b).total() / max((a | b).total(), 1) for b in sets] for a in sets]
    assert np.allclose(got, want)


def test_one_row_of_a_group_stays_with_all_columns(spark):
    text = prose(3, 50)
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == ["a", "c"]
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shift", [0, 3, 11])
def test_benchmark_items_are_found_anywhere(spark, shift):
    items = [(1, prose(4, 30)), (2, prose(5, 60)), (3, prose(6, 300)), (4, None), (5, "")]
    edited = items[1][1].split()
    edited[2] = "changed"
    rows = [
        (10, f"{prose(7, 100 + shift)} {items[0][1]} {prose(8, 90)}"),
        (11, f"{prose(9, shift)} {' '.join(edited)} {prose(10, 90)}"),
        (12, f"{prose(11, 40 + shift)} {items[2][1]}"),
        (13, " ".join(items[0][1].split()[:14]) + prose(12, 50)),
        (14, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_items(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(10, 1), (11, 2), (12, 3)}
    assert {r.doc_id: r.start_word for r in got}[10] == 100 + shift


@pytest.mark.parametrize("copies", [2, 10])
def test_edited_copy_of_a_repeated_item_is_found(copies):
    item = prose(5, 60)
    words = item.split()
    words[30] = "changed"
    benchmark = contamination.Benchmark(pa.array(range(copies)), pa.array([item] * copies))
    found = benchmark.find(pa.array([f"{prose(7, 50)} {' '.join(words)} {prose(8, 50)}"]))
    assert set(found) == {(0, i) for i in range(copies)}


def test_edited_copy_of_a_templated_item_is_found():
    items = [f"{prose(1, 40)} {prose(20 + i, 20)}" for i in range(10)]
    words = items[3].split()
    words[50] = "changed"
    benchmark = contamination.Benchmark(pa.array(range(10)), pa.array(items))
    assert set(benchmark.find(pa.array([f"{prose(7, 50)} {' '.join(words)} {prose(8, 50)}"]))) == {(0, 3)}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><div>{}</div><div class='sidebar'>Other posts</div></body>",
        "<body><p>Home</p><article class='post comments-open'><p>{}</p></article></body>",
        "<body class='has-sidebar'><form><div>{}</div><div class='comments'>Nice</div></form></body>",
    ],
)
def test_names_of_wrappers_leave_the_text(page):
    text = prose(3, 60)
    assert main_text.main_text(page.format(text), set()) == text


def test_isotonic_pools_falling_neighbours():
    assert quality.isotonic(np.ones(4), np.array([0.0, 0.6, 0.2, 1.0])).tolist() == pytest.approx([0, 0.4, 0.4, 1])


def test_quality_is_learned_from_statistics(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper() + " $$$" * 20) for i in range(300)] + [(900, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None)], "doc_id long, label int")
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 301
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_network_gradients_match_differences():
    texts = pa.array([prose(20, 30), prose(21, 9)])
    draw = np.random.default_rng(0)
    p = toxicity.train(texts, np.array([1, 0], np.float32))
    w = toxicity.read_words(texts)
    _, start, size = toxicity.windows(w.offsets)
    slope = draw.normal(size=len(start)).astype(np.float32)
    _, kept = toxicity.run(p, w, start, size, keep=True)
    found = toxicity.gradients(p, w, kept, slope)
    for name in ("uf", "wb", "a", "o", "bf"):
        at = tuple(0 for _ in p[name].shape)
        ends = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += step
            ends.append(float(toxicity.run(moved, w, start, size)[0] @ slope))
        assert found[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=0.05, abs=2e-3)


def test_toxic_words_are_learned(spark):
    # "zzbad" and "qqvile" stand in for insults.
    rows = [(i, prose(i, 70) + (" zzbad qqvile " if i % 3 == 0 else " ") + prose(i + 999, 40)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)], "doc_id long, label int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    assert right >= 57 and scores[999] == 0
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
