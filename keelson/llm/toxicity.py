"""A toxicity score for documents: a small recurrent network over overlapping windows.

Every word enters as a word vector and the mean vector of its runs of characters. A
gated recurrent unit reads a window of ``WINDOW`` words forwards and another one
backwards; attention pools their states into one value. Windows start every
``STRIDE`` words, so each passage is seen whole, and a document scores as
its worst window. Training is plain numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches
from keelson.llm.words import located_words, mixed, text_bytes

WINDOW, STRIDE = 72, 36
CELLS = 1 << 15
# Bytes of a run of characters.
RUN = 6
WIDTH, STATE = 8, 8
# The training sample: so many labelled texts of each class at most, none longer than this.
SAMPLE, SAMPLE_CHARS = 4_000, 20_000
UPDATES, BATCH, RATE, DECAY = 180, 250, 0.01, 0.1
# Vectors start scaled by how surely one class holds their word more often than chance explains: by half at
# this G squared, and by sharply less below it. Gradients are scaled alike, so words without evidence hardly move.
HALF_EVIDENCE = 16.0
SHARPNESS = 8
Params = dict[str, np.ndarray]


class Words(NamedTuple):
    """A batch's distinct words, and for each text the places of its words among them."""

    cells: np.ndarray
    runs: np.ndarray
    run_word: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def read_words(texts: pa.Array) -> Words:
    """Cells of the words and character runs of a batch of texts."""
    data, offsets = text_bytes(texts)
    items, starts, ends = located_words(data, offsets)
    hashes, first, places = np.unique(items.hashes, return_index=True, return_inverse=True)
    # Each word stands between two borders, byte 0; a short word is one run.
    begin, end = starts[first], ends[first]
    sizes = np.maximum(end - begin + 3 - RUN, 1)
    word = np.repeat(np.arange(len(hashes)), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[word] - 1
    runs = np.zeros(len(at), np.uint64)
    for i in range(RUN):
        inside = (at + i >= begin[word]) & (at + i < end[word])
        runs = runs * np.uint64(257) + np.where(inside, data[np.clip(at + i, 0, len(data) - 1)] if len(data) else 0, 0).astype(np.uint64)
    return Words((hashes >> np.uint64(49)).astype(np.int64), (mixed(runs) >> np.uint64(49)).astype(np.int64), word, places, items.offsets)


def windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and size of all windows of the texts with words."""
    counts = np.diff(offsets)
    some = np.flatnonzero(counts)
    each = np.maximum(-(-(counts[some] - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(some, each)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(turn * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return text, offsets[text] + start, np.minimum(WINDOW, counts[text])


def word_vectors(p: Params, w: Words) -> np.ndarray:
    """Input vector of each distinct word: its own, and its character runs' together."""
    n = len(w.cells)
    sums = np.stack([np.bincount(w.run_word, p["run"][w.runs, k], n) for k in range(WIDTH)], axis=1)
    return np.hstack((p["word"][w.cells], sums / np.sqrt(np.bincount(w.run_word, minlength=n))[:, None])).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def read_forward(p: Params, side: str, gates: np.ndarray, at: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one reading direction, ``(WINDOW, windows, STATE)``, and what training needs of each step."""
    h = np.zeros((at.shape[1], STATE), np.float32)
    states, steps = np.empty((WINDOW, at.shape[1], STATE), np.float32), []
    u = p["u" + side]
    for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
        x, a = gates[at[t]], h @ u
        zr = _sigmoid(x[:, : 2 * STATE] + a[:, : 2 * STATE])
        z, r = zr[:, :STATE], zr[:, STATE:]
        n = np.tanh(x[:, 2 * STATE :] + r * a[:, 2 * STATE :])
        if keep:
            steps.append((t, h, z, r, n, a[:, 2 * STATE :]))
        h = (n + z * (h - n)) * mask[t]
        states[t] = h
    return states, steps


def run(p: Params, w: Words, start: np.ndarray, size: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """The network's value for each window."""
    x = word_vectors(p, w)
    t = np.arange(WINDOW)[:, None]
    mask = (t < size).astype(np.float32)[:, :, None]
    at = w.places[np.minimum(start + t, len(w.places) - 1)]
    sides = {s: read_forward(p, s, x @ p["w" + s] + p["b" + s], at, mask, keep) for s in "fb"}
    states = np.concatenate([sides["f"][0], sides["b"][0]], axis=2)
    weight = np.exp(np.minimum(states @ p["a"], 30)) * mask[:, :, 0]
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ p["o"] + p["c"], {"x": x, "at": at, "mask": mask, "sides": sides, "states": states, "weight": weight, "pooled": pooled}


def summed(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``rows`` that go to each of ``size`` places."""
    return np.stack([np.bincount(places, column, size) for column in rows.T], axis=1).astype(np.float32)


def gradients(p: Params, w: Words, kept: dict, slope: np.ndarray) -> Params:
    """Gradients of all parameters, given the loss's slope at each window's value."""
    states, weight, x, at = kept["states"], kept["weight"], kept["x"], kept["at"]
    g = {"o": kept["pooled"].T @ slope, "c": slope.sum(keepdims=True)}
    down = slope[:, None] * p["o"]
    pull = np.einsum("tnk,nk->tn", states, down)
    pull = weight * (pull - (weight * pull).sum(axis=0))
    g["a"] = np.einsum("tn,tnk->k", pull, states)
    all_states = weight[:, :, None] * down + pull[:, :, None] * p["a"]
    dx = np.zeros_like(x)
    for i, side in enumerate("fb"):
        ds, u = all_states[:, :, i * STATE : (i + 1) * STATE], p["u" + side]
        each, du, dh = np.empty((*at.shape, 3 * STATE), np.float32), np.zeros_like(u), 0.0
        for t, h, z, r, n, a in reversed(kept["sides"][side][1]):
            dh = (dh + ds[t]) * kept["mask"][t]
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (h - n) * z * (1 - z)
            dr = dn * a * r * (1 - r)
            da = np.hstack((dz, dr, dn * r))
            du += h.T @ da
            each[t] = np.hstack((dz, dr, dn))
            dh = dh * z + da @ u.T
        dg = summed(at.ravel(), each.reshape(-1, 3 * STATE), len(x))
        g["u" + side], g["w" + side], g["b" + side] = du, x.T @ dg, dg.sum(axis=0)
        dx += dg @ p["w" + side].T
    g["word"] = summed(w.cells, dx[:, :WIDTH], CELLS)
    share = dx[:, WIDTH:] / np.sqrt(np.bincount(w.run_word, minlength=len(x)))[:, None]
    g["run"] = summed(w.runs, share[w.run_word], CELLS)
    return g


def count_texts(texts: pa.Array, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """How many toxic and how many clean texts hold each word and each run, ``BATCH`` texts at a time."""
    totals = {"word": np.zeros((2, CELLS)), "run": np.zeros((2, CELLS))}
    for cut in range(0, len(texts), BATCH):
        w = read_words(texts.slice(cut, BATCH))
        text = np.repeat(np.arange(len(w.offsets) - 1), np.diff(w.offsets))
        text, word = np.divmod(np.unique(text * len(w.cells) + w.places), max(1, len(w.cells)))
        # The runs of a word stand together in ``run_word``.
        sizes = np.bincount(w.run_word, minlength=len(w.cells))
        first = (np.cumsum(sizes) - sizes)[word]
        sizes = sizes[word]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        held = {"word": text * CELLS + w.cells[word], "run": np.repeat(text, sizes) * CELLS + w.runs[at]}
        for name, pairs in held.items():
            text_of, cell = np.divmod(np.unique(pairs), CELLS)
            bad = toxic[cut + text_of] > 0
            totals[name] += [np.bincount(cell[side], minlength=CELLS) for side in (bad, ~bad)]
    return totals


def evidence(texts_with: np.ndarray, n_bad: float, n_good: float) -> np.ndarray:
    """Likelihood ratio (G squared) against the guess that both classes hold a word equally often.

    ``texts_with`` counts the toxic and the clean texts that hold each word.
    """
    sizes = np.array([[n_bad], [n_good]])
    share = texts_with.sum(axis=0) / sizes.sum()
    total = np.zeros(texts_with.shape[1])
    for seen, expected in ((texts_with, sizes * share), (sizes - texts_with, sizes * (1 - share))):
        total += 2 * np.sum(seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), axis=0)
    return total


def train(texts: pa.Array, toxic: np.ndarray) -> Params:
    """Fit the network to labelled texts; each teaches through its worst window."""
    draw = np.random.default_rng(7)
    normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
    p: Params = {"word": normal(CELLS, WIDTH), "run": normal(CELLS, WIDTH), "a": normal(2 * STATE), "o": normal(2 * STATE), "c": np.full(1, -1, np.float32)}
    for s in "fb":
        p |= {"w" + s: normal(2 * WIDTH, 3 * STATE), "u" + s: normal(STATE, 3 * STATE), "b" + s: np.zeros(3 * STATE, np.float32)}
    # Vectors start from how much more often toxic texts hold the word or run.
    n_bad, common = float(toxic.sum()), {}
    for name, texts_with in count_texts(texts, toxic).items():
        odds = (np.maximum(evidence(texts_with, n_bad, len(toxic) - n_bad), 0) / HALF_EVIDENCE) ** SHARPNESS
        common[name] = (odds / (1 + odds))[:, None].astype(np.float32)
        p[name][:, 0] = np.log((texts_with[0] + 1) / n_bad) - np.log((texts_with[1] + 1) / (len(toxic) - n_bad))
        p[name] *= common[name]
    mean, power = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    turn = 0
    while turn < UPDATES:
        order = draw.permutation(len(texts))
        for cut in range(0, len(order), BATCH):
            some = order[cut : cut + BATCH]
            turn += 1
            w = read_words(texts.take(pa.array(some)))
            text, start, size = windows(w.offsets)
            if not len(text):
                continue
            value, _ = run(p, w, start, size)
            worst = np.lexsort((value, text))[np.append(text[1:] != text[:-1], True)]
            value, kept = run(p, w, start[worst], size[worst], keep=True)
            slope = (_sigmoid(value) - toxic[some][text[worst]]).astype(np.float32) / len(worst)
            step = gradients(p, w, kept, slope)
            for k, g in step.items():
                g = g * common[k] if k in common else g
                mean[k] += 0.1 * (g - mean[k])
                power[k] += 0.01 * (g * g - power[k])
                p[k] -= RATE * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(power[k] / (1 - 0.99**turn)) + 1e-8)
                p[k] *= 1 - RATE * DECAY
    return p


def score_texts(p: Params, texts: pa.Array, shift: float = 0.0) -> np.ndarray:
    """Probability of toxicity of each text by its worst window; 0 for a text without words."""
    out = np.zeros(len(texts))
    w = read_words(texts)
    text, start, size = windows(w.offsets)
    value = np.empty(len(text), np.float32)
    for cut in range(0, len(text), 8192):
        part = slice(cut, cut + 8192)
        value[part], _ = run(p, w, start[part], size[part])
    if len(text):
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        out[text[first]] = _sigmoid(np.maximum.reduceat(value, first).astype(float) + shift)
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Params, float] | None:
    """Train on a sample of ``docs`` with ``labels(doc_id, label)``; None without both classes.

    The sample takes up to ``SAMPLE`` texts of each class in the order of a hash of
    their ids. The second value corrects for the classes' shares among all labels.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    shares = dict(known.groupBy("label").count().collect())
    if not shares.get(0) or not shares.get(1):
        return None
    # Only this many ids go on, so the texts are fetched by a small join.
    ids = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
        ids = part if ids is None else ids.union(part)
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    sample = short.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").toArrow().combine_chunks()
    toxic = sample.column("label").to_numpy().astype(np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return None
    params = train(pa.concat_arrays(sample.column("text").chunks), toxic)
    shift = np.log(shares[1] / shares[0]) - np.log(toxic.sum() / (len(toxic) - toxic.sum()))
    return params, float(shift)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity``, 0 to 1: how likely each whole text is toxic.

    Learns from ``labels(doc_id, label)``; with one class only, or none, every
    text scores 0. Null texts and texts without words score 0. Rows and
    their other columns stay as they are.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    keep = [c for c in docs.columns if c.lower() != "toxicity"]
    rows = docs.select(*keep).withColumn("toxicity", F.lit(0.0))
    schema = arrow_schema(rows.schema)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = score_texts(model.value[0], batch.column("text"), model.value[1]) if model.value else np.zeros(batch.num_rows)
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores)], schema=schema)

    return map_batches(rows, "text", score, rows.schema)

