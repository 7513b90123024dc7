"""Scoring texts by cross-entropy difference.

Two word bigram models, one of texts that are known to be wanted and one of the whole corpus,
share one vocabulary, the most frequent words of the corpus, and one kind of smoothing. The
mean difference of their losses for each word of a text says how much more the text is like
the wanted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.words import Slice, mixed, slices, split_words

_PAIRS = 1 << 21
_MARKS = 1 << 26
_SMOOTHING = 50.0
_HELD_WORDS = 4 << 20


def _vocabulary(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the ``size`` words that all texts hold most often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counts() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(split_words(part, fold_case=True).hash)
                if sum(map(len, held)) > _HELD_WORDS:
                    yield counts()
        if held:
            yield counts()

    words = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(words.orderBy(F.desc("n"), "word").limit(size).toArrow()["word"].to_numpy().view(np.uint64))


def _numbered(vocabulary: np.ndarray, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and number of each word, all rare words having the last one; and for pairs their slot and first word."""
    words = split_words(part, fold_case=True)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    number = np.where(vocabulary[at] == words.hash, at, len(vocabulary))
    first = np.flatnonzero(words.row[:-1] == words.row[1:])
    pair = mixed((number[first] * (len(vocabulary) + 1) + number[first + 1]).astype(np.uint64))
    return words.row, number, (pair % np.uint64(_PAIRS)).astype(np.int64), first


def _counts(texts: DataFrame, vocabulary) -> np.ndarray:
    """How often words and then slots of pairs occur in a table of texts."""
    words = len(vocabulary.value) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(words + _PAIRS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, number, pair, _ = _numbered(vocabulary.value, part)
                np.add.at(counts, number, 1)
                np.add.at(counts, words + pair, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    table = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(words + _PAIRS, np.float32)
    out[table["slot"].to_numpy()] = table["n"].to_numpy()
    return out


def _wanted_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is wanted.

    A join may have to move texts between executors. One bit for each hash of a wanted id
    first rules out most others where they are; the join decides on the rest.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(_MARKS)).alias("bit")
    marks = wanted.select(bit).groupBy(F.expr("cast(bit div 64 as int)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(_MARKS // 64, np.int64)
    bits[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(shared.value[bit >> 6] >> (bit & 63) & 1 == 1))

    return docs.select("doc_id", "text", bit).mapInArrow(likely, "doc_id long, text string").join(wanted, "doc_id", "left_semi").select("text")


def _losses(vocabulary: np.ndarray, counts: np.ndarray, part: Slice) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of each word, and its loss after the word before it by the wanted and by all texts.

    Pairs are smoothed by single words, and the wanted texts' words by those of the corpus.
    """
    row, number, pair, first = _numbered(vocabulary, part)
    words = len(vocabulary) + 1
    out: list[np.ndarray] = []
    single = np.full(len(number), 1 / words)
    for own in (counts[1], counts[0]):
        single = (own[number] + _SMOOTHING * single) / (own[:words].sum(dtype=np.float64) + _SMOOTHING)
        before, both = own[number[first]], own[words + pair]
        chance = single.copy()
        chance[first + 1] = (both + _SMOOTHING * single[first + 1]) / (np.maximum(before, both) + _SMOOTHING)
        out.append(-np.log(chance))
    return row, out[::-1]


def _scorer(vocabulary, counts) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                rows = len(part.offsets) - 1
                row, losses = _losses(vocabulary.value, counts.value, part)
                n = np.bincount(row, minlength=rows)
                means = [pa.array(np.bincount(row, loss, minlength=rows) / np.maximum(n, 1)) for loss in losses]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, rows), pa.array(n), *means], ["doc_id", "n_words", "wanted_loss", "corpus_loss"])

    return score


def score_likeness(docs: DataFrame, wanted: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary_size: int = 1 << 16) -> DataFrame:
    """For each row its ``doc_id``, ``n_words``, mean ``wanted_loss`` and ``corpus_loss`` of a word, and ``score``.

    ``wanted`` holds the ``doc_id`` of texts that the target model learns from; ids that repeat
    or have no text do no harm. ``score`` is the corpus loss minus the wanted loss: the higher,
    the more the text is like the wanted ones. It is null for a text without words. Both
    models count whole texts of all rows; their size depends on the vocabulary alone.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_words long, wanted_loss double, corpus_loss double"
    words = _vocabulary(docs, vocabulary_size)
    if not len(words):
        words = np.zeros(1, np.uint64)
    share = docs.sparkSession.sparkContext.broadcast
    vocabulary = share(words)
    wanted = wanted.select(F.col("doc_id").cast("long").alias("doc_id"))
    counts = np.stack([_counts(_wanted_texts(docs, wanted), vocabulary), _counts(docs.select("text"), vocabulary)])
    return docs.mapInArrow(_scorer(vocabulary, share(counts)), schema).withColumn("score", F.when(F.col("n_words") > 0, F.col("corpus_loss") - F.col("wanted_loss")))
