"""Byte-pair encoding by a tokenization automaton.

The merge list is compiled, one merge gadget after another, into a
deterministic automaton over tokens. Its state is the token read last. The
gadget of a merge ``(u, v) -> w`` does three things: it adds arcs for ``w``,
which lead where ``v`` led at that moment; it takes away the arc ``v`` after
``u``; and every token built later from a path that needed the lost arc never
gets an arc there either. A path of the finished automaton is therefore exactly
the tokenization that applying all merges in order would give.

States are stored sparsely. The arcs missing after ``u`` follow from the
gadgets of ``u`` and of the tokens at its right edge, so a transition is a few
table look-ups (``_step``) and is remembered once taken.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import arrow_schema, map_batches

# Entries kept by a worker before its tables of seen words and transitions start afresh.
MEMORY_ENTRIES = 600_000
NEVER = 1 << 30
HEAD = 3


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """The compiled merges: ``encode`` walks a word's only accepted path, ``labels`` names the arcs."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], end: str):
        self.ids = vocab
        self.end = end
        self.labels = [""] * (max(vocab.values(), default=-1) + 1)
        for token, i in vocab.items():
            self.labels[i] = token
        # How far an arc can reach, by the first symbols of what is left of a word.
        self.reach: dict[str, int] = {}
        for token in vocab:
            symbols = token.removesuffix(end)
            if len(symbols) >= HEAD and len(symbols) > self.reach.get(symbols[:HEAD], 0):
                self.reach[symbols[:HEAD]] = len(symbols)
        self.gadgets: dict[int, int] = {}
        size = len(self.labels)
        # For each token, the tokens at its right or left edge, and the merge that used each up.
        right = [((i, NEVER),) for i in range(size)]
        left = [((i, NEVER),) for i in range(size)]
        for rank, (a, b) in enumerate(merges):
            u, v, w = vocab[a], vocab[b], vocab[a + b]
            self.gadgets[u << 32 | v] = rank
            right[w] = ((w, NEVER), (v, rank), *right[v][1:])
            left[w] = ((w, NEVER), (u, rank), *left[u][1:])
        self.right, self.left = right, left
        self.arcs: dict[int, bool] = {}

    def _step(self, state: int, token: int) -> bool:
        """Whether the automaton has an arc ``token`` in ``state``."""
        gadget, found = self.gadgets.get, True
        for a, used in self.right[state]:
            for b, taken in self.left[token]:
                rank = gadget(a << 32 | b)
                if rank is not None and rank < used and rank <= taken:
                    found = False
        if len(self.arcs) >= MEMORY_ENTRIES:
            self.arcs.clear()
        self.arcs[state << 32 | token] = found
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given in byte symbols.

        Tries long arcs first. Every prefix has one accepted path, so a position
        left without success is never entered again: the walk is linear.
        """
        n, ids, reach, arcs = len(word), self.ids, self.reach, self.arcs
        path: list[int] = []
        starts = [0]
        dead: set[int] = set()
        at, stop = 0, min(n, reach.get(word[:HEAD], HEAD - 1))
        while at < n:
            while stop > at:
                if stop not in dead:
                    token = ids.get(word[at:stop] + self.end if stop == n else word[at:stop])
                    if token is not None:
                        if not path:
                            break
                        arc = arcs.get(path[-1] << 32 | token)
                        if arc or arc is None and self._step(path[-1], token):
                            break
                stop -= 1
            if stop > at:
                path.append(token)
                starts.append(stop)
                at = stop
                stop = min(n, at + reach.get(word[at : at + HEAD], HEAD - 1))
            elif path:
                dead.add(at)
                path.pop()
                starts.pop()
                at, stop = starts[-1], at - 1
            else:
                raise ValueError(f"no path for {word[:40]!r}")
        return path


class Remembered(dict):
    """Results of ``function`` by argument; starts afresh once it holds ``MEMORY_ENTRIES``."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= 64:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """Encodes and decodes whole texts with a ``tokenizers`` JSON file of a lower-casing word BPE model."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.symbols = dict(enumerate(byte_symbols()))
        self.words = Remembered(self._word)
        self.chunks = Remembered(self._chunk)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = self.automaton.labels + [""] * (max([-1, *self.special.values()]) + 1 - len(self.automaton.labels))
        for token, i in self.special.items():
            self.labels[i] = token
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find = regex.compile(pattern).findall
        # The same pattern for lower-case ASCII, which the standard module matches faster.
        self.find_ascii = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9").replace(r"\s", r"\t-\r ")).findall

    def _word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.symbols)
        return array("I", self.automaton.encode(symbols)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a run of text; no pre-split word crosses a space or line end."""
        if chunk.isascii():
            found = self.find_ascii(chunk.lower())
        else:
            # Lower-casing goes letter by letter: a final sigma gets no form of its own.
            found = self.find(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
        return b"".join(map(self.words.__getitem__, found))

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_special is None or "<|" not in text:
            return self._plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
            for part in self.split_special(text)
        )

    def forget(self) -> None:
        """Free the remembered results, which workers would otherwise hold while they do other work."""
        self.words.clear()
        self.chunks.clear()
        self.automaton.arcs.clear()

    def decode(self, ids: bytes) -> str:
        """The arc labels of ``ids``, parted by spaces as a file without a decoder asks for."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, compiled once per worker."""
    return Tokenizer(definition)


def encode_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns ``key``, ``ids`` (binary: little-endian unsigned 32-bit integers)
    and ``decoded``. A null text counts as empty and has no ids. ``tokenizer_path``
    is a local file of the calling program; its content, a few MB however
    large the corpus, travels to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = f"key {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string"
    schema = arrow_schema(out)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = tokenizer(shared.value)
        ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
        columns = [batch.column("key"), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    return map_batches(rows, "text", encode, out, done=lambda: tokenizer(shared.value).forget()).withColumnRenamed("key", key)
