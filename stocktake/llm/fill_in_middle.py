"""Training texts with the middle moved to the end, as piece tables.

A document is a list of descriptors, each naming a stretch of an immutable buffer: the text or
the marks. Cutting splits a descriptor, an arrangement orders the pieces and puts a mark before
each, and the inverse order restores the text. No text is copied until the result is written, and
digests read the buffers piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stocktake.llm.words import slices

_MARKS = b"<P><M><S>"
#: Orders of prefix (0), middle (1) and suffix (2), each behind its mark.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_BLOCK = 1 << 16


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` (exclusive) of a buffer."""

    buffer: memoryview
    start: int
    end: int


def cut(piece: Piece, *places: int) -> list[Piece]:
    """A descriptor split at ascending places of its buffer."""
    borders = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(borders, borders[1:])]


def _mark(part: int) -> Piece:
    return Piece(memoryview(_MARKS), 3 * part, 3 * part + 3)


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its mark."""
    return [piece for part in ARRANGEMENTS[form] for piece in (_mark(part), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of the original text within an arranged one."""
    if form not in ARRANGEMENTS:
        return [Piece(memoryview(output), 0, len(output))]
    order = ARRANGEMENTS[form]
    marks, at = [], 0
    for part in order:
        at = output.index(_MARKS[3 * part : 3 * part + 3], at)
        marks.append(at)
    found = {part: Piece(memoryview(output), start + 3, end) for part, start, end in zip(order, marks, [*marks[1:], len(output)])}
    return [found[part] for part in range(len(order))]


def written(pieces: Sequence[Piece]) -> bytes:
    return b"".join(p.buffer[p.start : p.end] for p in pieces)


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of what the pieces spell, in hexadecimal digits."""
    out = hashlib.sha256()
    for p in pieces:
        out.update(p.buffer[p.start : p.end])
    return out.hexdigest()


def _first_bytes(data: np.ndarray) -> np.ndarray:
    """Where the characters of UTF-8 bytes begin."""
    return (data & 0xC0) != 0x80


def _token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first byte of each token; a token is a run of letters A-Z and a-z, or any other character."""
    letter = _LETTERS[data]
    after_letter = np.roll(letter, 1)
    after_letter[offsets[:-1][offsets[:-1] < len(data)]] = False
    return _first_bytes(data) & ~(letter & after_letter)


def _place(starts: np.ndarray, token: int) -> int:
    """The byte where a token begins; the end of the text for the one after the last."""
    for low in range(0, len(starts), _BLOCK):
        block = starts[low : low + _BLOCK]
        here = int(np.count_nonzero(block))
        if token < here:
            return low + int(np.flatnonzero(block)[token])
        token -= here
    return len(starts)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Each document cut in three at random tokens and arranged for learning to fill in the middle.

    Returns ``row`` (the given columns but the text), ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and ``output_sha256``. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain`` (the text as it is). Plain are empty texts, those
    that contain a mark, and ``plain_percent`` of the rest; ``spm_percent`` of the others put the
    suffix first. Cuts and forms depend on ``seed`` and the id alone, so that a repeated run or a
    lost task gives the same texts.

    A null text is an empty one, and a null id counts as an id without digits. Repeated rows stay,
    and an empty table gives no rows.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != text)).alias("row")
    rows = docs.select(others, F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.col(text).cast("string").alias("text"))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                here = batch.slice(part.first, len(part.offsets) - 1)
                first, starts = _first_bytes(part.data), _token_starts(part.data, part.offsets)
                found = []
                for name, low, high in zip(here.column(1).to_pylist(), part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
                    whole = Piece(memoryview(part.data[low:high].tobytes()), 0, high - low)
                    draws = hashlib.sha256(f"{seed}:{name}".encode()).digest()
                    one, two, plain, order = (int.from_bytes(draws[k : k + 4], "big") for k in range(0, 16, 4))
                    n = int(np.count_nonzero(starts[low:high]))
                    if n == 0 or plain % 100 >= 100 - plain_percent or any(_MARKS[k : k + 3] in whole.buffer.obj for k in (0, 3, 6)):
                        form, pieces, sizes = "plain", [whole], (None, None)
                    else:
                        form = "spm" if order % 100 < spm_percent else "psm"
                        a, b = (_place(starts[low:high], k) for k in sorted((one % (n + 1), two % (n + 1))))
                        pieces = arrange(cut(whole, a, b), form)
                        sizes = (int(np.count_nonzero(first[low : low + a])), int(np.count_nonzero(first[low + a : low + b])))
                    found.append((n, form, *sizes, written(pieces), digest(pieces)))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([here.column(0), *columns[:4], columns[4].cast(pa.string()), columns[5]], ["row", *names])

    names = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    types = [LongType(), StringType(), LongType(), LongType(), StringType(), StringType()]
    return rows.mapInArrow(transform, StructType([rows.schema["row"], *(StructField(n, t) for n, t in zip(names, types))]))


def restore_texts(arranged: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """The other columns of arranged documents, with the original ``restored`` text and its ``restored_sha256``."""
    others = F.struct(*(arranged[c] for c in arranged.columns if c != output)).alias("row")
    rows = arranged.select(others, F.col(form).alias("form"), F.col(output).alias("output"))

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                here = batch.slice(part.first, len(part.offsets) - 1)
                texts = (part.data[a:b].tobytes() for a, b in zip(part.offsets.tolist(), part.offsets[1:].tolist()))
                found = [restore(text, kind) for text, kind in zip(texts, here.column(1).to_pylist())]
                columns = [here.column(0), pa.array(map(written, found), pa.binary()).cast(pa.string()), pa.array(map(digest, found), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "restored", "restored_sha256"])

    schema = StructType([rows.schema["row"], StructField("restored", StringType()), StructField("restored_sha256", StringType())])
    return rows.mapInArrow(undo, schema).select("row.*", "restored", "restored_sha256")
