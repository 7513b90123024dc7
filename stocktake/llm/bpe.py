"""Byte-pair encoding by an automaton over tokens.

Each merge is recorded once, with its place in the order and its two parts. A table of the
vocabulary finds the tokens that end at each place of a word. One token may follow another if no
merge would have joined parts that meet at their border; this is tested when two tokens first
meet, and remembered, so that memory doesn't grow with all possible pairs. A word has exactly one
path through these transitions, and its labels are the encoding; writing them out decodes it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from stocktake.llm.words import slices

END = "</w>"
_NEVER = 1 << 60
#: A task remembers the encodings of at most twice so many words, and so many pairs of tokens.
_REMEMBERED_WORDS = 1 << 16
_REMEMBERED_ARCS = 1 << 18


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def _symbols(text: str) -> list[str]:
    """The characters of a token or word; the mark of a word's end belongs to the last one."""
    symbols = list(text.removesuffix(END))
    if text.endswith(END) and text != END:
        symbols[-1] += END
    return symbols


class _Remembered(dict):
    """Results of a function by its argument; when there are too many, those not used lately go."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self._function = function
        self._older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        value = self._older.get(key)
        self[key] = value = self._function(key) if value is None else value
        return value


class TokenAutomaton:
    """Transitions between tokens, and the encodings of words met so far."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        vocab: dict[str, int] = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.label = {i: t for t, i in (vocab | self.special).items()}
        splits = [s["pattern"]["Regex"] for s in model["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.words = regex.compile(splits[0])
        self.marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.symbols = _byte_symbols()
        #: For each merged token, the two that it is made of; for each two, the place of their merge.
        self.made_of: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for order, (a, b) in enumerate(model["model"]["merges"]):
            pair = vocab[a], vocab[b]
            self.rank[pair] = order
            self.made_of[vocab[a + b]] = pair
        self._arcs: dict[int, bool] = {}
        self._known = _Remembered(self._encode_word)
        self._build_table(vocab)

    def _build_table(self, vocab: dict[str, int]) -> None:
        """Transitions by symbol that find, at each place of a word, the tokens that end there."""
        self.step: list[dict[str, int]] = [{}]
        self.ending: list[tuple[tuple[int, int], ...]] = [()]
        self.shorter = [0]
        nodes: list[list[int]] = [[] for _ in range(1 + max(map(len, vocab)))]
        for text, token in vocab.items():
            node, symbols = 0, _symbols(text)
            for depth, symbol in enumerate(symbols):
                if symbol not in self.step[node]:
                    self.step[node][symbol] = len(self.step)
                    nodes[depth].append(len(self.step))
                    self.step.append({})
                    self.ending.append(())
                    self.shorter.append(node)  # its parent, until the link is known
                node = self.step[node][symbol]
            self.ending[node] = ((token, len(symbols)),)
        label = {child: symbol for row in self.step for symbol, child in row.items()}
        for node in chain.from_iterable(nodes):
            parent = self.shorter[node]
            self.shorter[node] = self._next(self.shorter[parent], label[node]) if parent else 0
            self.ending[node] += self.ending[self.shorter[node]]

    def _next(self, node: int, symbol: str) -> int:
        while node and symbol not in self.step[node]:
            node = self.shorter[node]
        return self.step[node].get(symbol, 0)

    def _border(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """A token's parts at its left (0) or right (1) border, each with the merge that ends it."""
        until = _NEVER
        yield token, until
        while pair := self.made_of.get(token):
            token, until = pair[side], min(until, self.rank[pair])
            yield token, until

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: no merge joins parts that meet at their border."""
        right = list(self._border(token, 0))
        # of equal merges the one further left comes first
        return not any(
            (order := self.rank.get((x, y))) is not None and order < x_until and order <= y_until
            for x, x_until in self._border(state, 1)
            for y, y_until in right
        )

    def _encode_word(self, word: str) -> bytes:
        """Token ids of one word: the state after each symbol follows from an earlier one by one arc."""
        symbols = _symbols("".join(map(self.symbols.__getitem__, word.encode())) + END)
        step, ending, shorter, arcs = self.step, self.ending, self.shorter, self._arcs
        states: list[tuple[int, int]] = []
        node = 0
        for end, symbol in enumerate(symbols):
            while node and symbol not in step[node]:
                node = shorter[node]
            node = step[node].get(symbol, 0)
            for found in ending[node]:
                start = end - found[1]
                if start < 0:
                    break
                arc = states[start][0] << 20 | found[0]
                allowed = arcs.get(arc)
                if allowed is None:
                    if len(arcs) >= _REMEMBERED_ARCS:
                        arcs.clear()
                    allowed = arcs[arc] = self.has_arc(arc >> 20, found[0])
                if allowed:
                    break
            states.append(found)
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, length = states[end]
            ids.append(token)
            end -= length
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; a null text has none."""
        out: list[bytes] = []
        at = 0
        text = text or ""
        for mark in chain(self.marks.finditer(text) if self.marks else (), [None]):
            plain = unicodedata.normalize("NFC", text[at : mark.start() if mark else None]).replace("Σ", "σ").lower()
            out.extend(map(self._known.__getitem__, self.words.findall(plain)))
            if mark:
                out.append(np.array([self.special[mark[0]]], "<u4").tobytes())
                at = mark.end()
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The labels of the tokens, special ones included, with a blank between them."""
        return " ".join(map(self.label.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def add_tokens(docs: DataFrame, name: str, folder: str | None = None, text: str = "text") -> DataFrame:
    """The other columns of each row with its token ``ids`` and the text ``decoded`` from them.

    ``name`` is a word-end BPE definition (JSON) in ``folder``, by default the one that
    TOKENIZER_DIR names; only the driver reads it. ``ids`` holds little-endian unsigned 32-bit
    integers for the whole text, none for a null or blank one. Columns that are called ``ids``
    or ``decoded`` are replaced, repeated rows stay, and an empty table gives no rows.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c not in (text, "ids", "decoded")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one for each task: Spark uses its Python workers again, and they would keep it in memory
        automaton = TokenAutomaton(definition.value)
        for batch in batches:
            for part in slices(batch.column(len(others))):
                rows = batch.slice(part.first, len(part.offsets) - 1)
                ids = [automaton.encode(t.as_py()) for t in rows.column(len(others))]
                columns = [*rows.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(automaton.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "decoded"])

    rows = docs.select(*others, text)
    return rows.mapInArrow(encode, StructType([*rows.schema.fields[:-1], StructField("ids", BinaryType()), StructField("decoded", StringType())]))
