"""Words of Arrow text columns as 64-bit hashes, without a Python object for each word.

Words are the longest runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the UTF-8 bytes of a whole slice of a
column at once; a text is never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPAN = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(int(_BASE), _SPAN)
_INVERSES = _powers(pow(int(_BASE), -1, 2**64), _SPAN)


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their bytes, end to end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry for each word of a slice, in order: its row, hash, first byte and end."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array) -> Iterator[Slice]:
    """A text column in slices of about ``SLICE_BYTES``; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_words(data: np.ndarray) -> np.ndarray:
    return (data > 32) | ((data < 32) & ((data < 9) | (data > 13)))


def split_words(part: Slice, fold_case: bool) -> Words:
    """The words of a slice; ``fold_case`` reads A-Z as a-z."""
    data, offsets = part.data, part.offsets
    inside = in_words(data)
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[filled] = False
    after[filled - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    values = _FOLDED if fold_case else _VALUES
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _SPAN, "left")))
        low, high = start[at], end[stop - 1]
        fits = high - low <= _SPAN
        powers = _POWERS if fits else _powers(int(_BASE), int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        # a run longer than the tables is a single word, which starts at power 0
        scale = _INVERSES[start[at:stop] - low] if fits else np.uint64(1)
        hashes[at:stop] = (sums[end[at:stop] - low] - sums[start[at:stop] - low]) * scale
        at = stop
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, mixed(hashes), start, end)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each position that has so many left in its row, and the position."""
    count = len(words.row) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(words.row[:count] == words.row[n - 1 :])
    out = words.hash[at]
    for k in range(1, n):
        out = mixed(out * _BASE + words.hash[at + k])
    return out, at
