"""Short codes for vectors by product quantization, in exact integer arithmetic.

Components become integers, and each vector is cut into equal parts. Every part position has a
codebook of typical parts, and a vector's code lists the nearest entry for each of its parts.
Distances need many dot products of integers. Matrix products in double precision are the
fastest way to them, but exact only below 2**53: so integers are broken into limbs of a few
bits, each pair of limbs gets a matrix product of its own, and 64-bit integers put them together
again. Equal distances therefore are equal, and the first of them wins, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_SLICE_ROWS = 4096


class VectorCodes(NamedTuple):
    """``rows`` with their codes, and ``codebooks`` as integers by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def _limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Integers as float64 limbs, lowest first. The last one has the sign; no limb exceeds 2**bits."""
    while ((x >> bits != 0) & (x >> bits != -1)).any():
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b``, for 64-bit integers whose results fit 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    right = list(_limbs(b, bits))
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def _nearest(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part of each vector the first of the nearest entries, and the squared distance to it."""
    index = np.empty(x.shape[:2], np.int64)
    error = np.einsum("npw,npw->np", x, x)
    for part, entries in enumerate(codebooks):
        score = np.einsum("ew,ew->e", entries, entries) - 2 * exact_products(x[:, part], entries)
        index[:, part] = score.argmin(axis=1)
        error[:, part] += score[np.arange(len(x)), index[:, part]]
    return index, error


def _integers(column: pa.Array, parts: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of a vector column: which rows hold a vector, and those as integers by row, part and position."""
    for low in range(0, len(column), _SLICE_ROWS):
        part = column.slice(low, _SLICE_ROWS)
        there = part.is_valid().to_numpy(zero_copy_only=False)
        values = part.flatten().to_numpy(zero_copy_only=False)
        count = int(there.sum())
        x = np.floor(values * scale).astype(np.int64)
        yield there, x.reshape(count, parts, -1) if count else np.empty((0, parts, 1), np.int64)


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last position counts the parts
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, x in _integers(batch.column(0), parts, scale):
                if len(x):
                    index, _ = _nearest(x, codebooks)
                    for part in range(parts):
                        np.add.at(totals[part, :, :width], index[:, part], x[:, part])
                        totals[part, :, width] += np.bincount(index[:, part], minlength=entries)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    sums = vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = np.zeros(parts * entries * (width + 1), object)
    for place, total in sums.collect():  # as many rows as the codebooks have numbers
        totals[place] = int(total)
    totals = totals.reshape(parts, entries, width + 1)
    used = totals[:, :, width] > 0
    out = codebooks.copy()
    out[used] = (totals[used][:, :width] // totals[used][:, width:]).astype(np.int64)
    return out


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> VectorCodes:
    """A code of ``parts`` bytes for each vector, as hexadecimal digits, and its squared ``error``.

    A component ``x`` counts as the integer ``floor(scale * x)``. Codebooks start as the parts of
    the vectors with the ``entries`` (at most 256) smallest ids and are improved in ``rounds``
    over all vectors. The result's ``rows`` have the columns ``row`` (the given columns but the
    vector), ``code`` and ``error`` (in squared integers, over all parts).

    Vectors that are null or hold a null or non-finite component are left out. The first vector
    whose length ``parts`` divides sets the length; vectors of another length, or with components
    too large for distances in 64 bits (524,288 at 64 dimensions), stay with a null code and
    error. Null ids come last. Equal vectors get equal codes, repeated rows stay, and an empty
    table gives no rows.
    """
    others = F.struct(*(vectors[c] for c in vectors.columns if c != embedding)).alias("row")
    values = F.transform(F.col(embedding), lambda v: v.cast("double")).alias("vector")
    rows = vectors.select(others, F.col(vec_id).alias("id"), values).where("forall(vector, v -> v is not null and abs(v) < double('infinity'))")

    def codable(length: Column | int) -> Column:
        bits = F.floor((F.lit(61) - F.ceil(F.log2(F.greatest(F.size("vector"), F.lit(1))))) / 2)
        small = F.greatest(F.array_max("vector"), -F.array_min("vector")) * scale < F.pow(F.lit(2.0), bits) - 1
        return (F.size("vector") > 0) & (F.size("vector") % parts == 0) & (F.size("vector") == length) & small

    def first(length: Column | int) -> list[list[float]]:
        return [r["vector"] for r in rows.where(codable(length)).orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()]

    seeds = first(F.size("vector"))
    length = len(seeds[0]) if seeds else 0
    if any(len(v) != length for v in seeds):
        seeds = first(length)
    codebooks = np.floor(np.array(seeds, np.float64).reshape(len(seeds), parts, -1 if seeds else 1) * scale).astype(np.int64).transpose(1, 0, 2)
    rows = rows.select("row", F.when(codable(length), F.col("vector")).alias("vector"))
    for _ in range(rounds if seeds else 0):
        codebooks = _next_codebooks(rows.select("vector").where("vector is not null"), codebooks, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.full(batch.num_rows, None, object)
            errors = np.full(batch.num_rows, None, object)
            low = 0
            for there, x in _integers(batch.column(1), parts, scale):
                if len(x):
                    index, error = _nearest(x, codebooks)
                    at = low + np.flatnonzero(there)
                    codes[at] = [code.tobytes().hex() for code in index.astype(np.uint8)]
                    errors[at] = error.sum(axis=1)
                low += len(there)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["row", "code", "error"])

    schema = StructType([rows.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    return VectorCodes(rows.mapInArrow(encode, schema), codebooks)


def restored_vector(code: Column, codebooks: np.ndarray, scale: int = 256) -> Column:
    """The vector that a code stands for: the middle of what its entries were rounded down from."""

    @F.pandas_udf("array<double>")
    def look_up(codes: pd.Series) -> pd.Series:
        parts = np.arange(len(codebooks))
        found = [None if c is None else (codebooks[parts, list(bytes.fromhex(c))].ravel() + 0.5) / scale for c in codes]
        return pd.Series(found, dtype=object)

    return look_up(code)
