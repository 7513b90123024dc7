"""Quality of texts by counted rules and by the perplexity of an n-gram model.

The model is a modified Kneser-Ney model over sequences of six UTF-8 bytes: six Latin letters,
three Cyrillic or two Chinese ones. An n-gram counts once for each text that has it but the first,
so that no text vouches for itself. The model is a Spark table of all n-grams and grows with the
texts. Tasks hold its most frequent n-grams; the few others that a text has are joined to the
table. For each language, texts whose perplexity lies far above or far below the middle of that
language are rejected: garbled text is too surprising, and repeated filler too predictable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.storage import Scratch
from stocktake.llm.words import Slice, in_words, ngrams, slices, split_words

_ORDER, _BITS = 6, 8
_MASK = np.uint64((1 << _BITS * _ORDER) - 1)
#: N-grams that a task gathers before it sends their counts.
_GATHERED = 1 << 22


def _byte_ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a slice as numbers, and the row of each."""
    count = max(0, len(part.data) - _ORDER + 1)
    keys = np.zeros(count, np.uint64)
    for k in range(_ORDER):
        keys = keys << np.uint64(_BITS) | part.data[k : k + count]
    rows = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
    inside = rows[:count] == rows[_ORDER - 1 :]
    return keys[inside], rows[:count][inside]


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams and how many texts have them; an n-gram may come several times."""
    gathered: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *gathered]), return_counts=True)
        gathered.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["ngram", "n"])

    for batch in batches:
        for part in slices(batch.column(0)):
            keys, rows = _byte_ngrams(part)
            # the row fits above the n-gram for 65,536 rows at a time
            edges = np.searchsorted(rows, np.arange(0, len(part.offsets) + (1 << 16), 1 << 16))
            for low, high in zip(edges[:-1], edges[1:]):
                own = np.sort(rows[low:high].astype(np.uint64) << np.uint64(_BITS * _ORDER) | keys[low:high])
                gathered.append(own[np.append(own[1:] != own[:-1], np.ones(min(len(own), 1), bool))] & _MASK)
            if sum(map(len, gathered)) >= _GATHERED:
                yield counted()
    yield counted()


def _discount(levels: DataFrame) -> Column:
    """How much to take from a count ``n`` of 1, 2 and more, from how many n-grams have 1 to 4."""
    found = levels.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    n = [max(1, x) for x in found]
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), 0.9 * k) for k in (1, 2, 3))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def fit_ngram_model(docs: DataFrame, text: str = "text") -> DataFrame:
    """``ngram, n, loss`` for every n-gram of the texts: how many further texts have it, and the
    negative natural logarithm of its last byte's probability after the others."""
    scratch = Scratch(docs, "ngrams")
    counts = docs.select(text).mapInArrow(_count_texts, "ngram long, n long").groupBy("ngram").agg((F.sum("n") - 1).alias("n"))
    levels = [scratch.keep(counts)]
    for order in range(_ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram occurs
        shorter = F.col("ngram").bitwiseAND((1 << _BITS * order) - 1)
        levels.append(scratch.keep(levels[-1].groupBy(shorter.alias("ngram")).agg(F.count_if(F.col("n") > 0).alias("n"))))
    context = Window.partitionBy(F.shiftright("ngram", _BITS))
    model = None
    for order, level in enumerate(reversed(levels), start=1):
        level = level.withColumn("taken", _discount(level))
        if model is None:
            level = level.withColumn("lower", F.lit(1 / (1 << _BITS)))
        else:
            lower = model.select(F.col("ngram").alias("shorter"), F.col("chance").alias("lower"))
            level = level.join(lower, F.col("ngram").bitwiseAND((1 << _BITS * (order - 1)) - 1) == F.col("shorter")).drop("shorter")
        level = level.withColumns({"total": F.sum("n").over(context), "rest": F.sum("taken").over(context)})
        chance = F.when(F.col("total") == 0, F.col("lower")).otherwise((F.col("n") - F.col("taken") + F.col("rest") * F.col("lower")) / F.col("total"))
        model = level.select("ngram", "n", chance.alias("chance"))
    return scratch.keep(model.select("ngram", "n", (-F.log("chance")).alias("loss")))


def _least_held(model: DataFrame, held: int) -> int:
    """The smallest power of two so that at most ``held`` n-grams have such a count."""
    sizes = {r[0]: r[1] for r in model.where("n > 0").groupBy(F.floor(F.log2("n")).cast("int")).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 0 and (held := held - sizes.get(least - 1, 0)) >= 0:
        least -= 1
    return 1 << least


def _repeated_words(row: np.ndarray, windows: np.ndarray, at: np.ndarray, size: int, rows: int) -> np.ndarray:
    """For each row, its words in windows that it holds twice or more."""
    order = np.lexsort((windows, row[at]))
    w, r = windows[order], row[at][order]
    same = (w[1:] == w[:-1]) & (r[1:] == r[:-1])
    again = np.zeros(len(w), bool)
    again[1:] |= same
    again[:-1] |= same
    edges = np.zeros(len(row) + 1, np.int64)
    np.add.at(edges, at[order[again]], 1)
    np.add.at(edges, at[order[again]] + size, -1)
    return np.bincount(row[np.cumsum(edges[:-1]) > 0], minlength=rows)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_ngrams long, loss double, rare array<long>"


def _measurer(known: np.ndarray, losses: np.ndarray, window: int) -> Callable:
    """Measures texts. ``loss`` is the sum over the ``known`` n-grams, sorted; ``rare`` lists all others."""
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(batch.num_columns - 1)):
                rows = len(part.offsets) - 1

                def per_row(marks: np.ndarray, part: Slice = part) -> np.ndarray:
                    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
                    return sums[part.offsets[1:]] - sums[part.offsets[:-1]]

                words = split_words(part, fold_case=False)
                keys, owner = _byte_ngrams(part)
                order = np.argsort(keys)  # neighbouring look-ups are quick
                at = np.empty(len(keys), np.int64)
                at[order] = np.searchsorted(known[:-1], keys[order])
                found = known[at] == keys
                rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=rows))]).astype(np.int32)
                columns = [
                    np.bincount(words.row, minlength=rows),
                    per_row(in_words(part.data) & (part.data & 0xC0 != 0x80)),
                    per_row(symbols[part.data]),
                    np.array([_duplicate_lines(part.data[a:b].tobytes()) for a, b in zip(part.offsets[:-1], part.offsets[1:])]),
                    _repeated_words(words.row, *ngrams(words, window), window, rows),
                    np.bincount(owner, minlength=rows),
                    np.bincount(owner[found], losses[at[found]], minlength=rows).astype(float),
                    pa.ListArray.from_arrays(rare, keys[~found].astype(np.int64)),
                ]
                kept = [batch.column(k).slice(part.first, rows) for k in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(kept + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [*batch.schema.names[:-1], *(m.split()[0] for m in _MEASURES.split(", "))])

    return measure


def _typical_losses(rows: DataFrame) -> DataFrame:
    """For each language ``of``, the median of ``mean`` and the median deviation from it.

    Means are counted in steps of a thousandth, so what a language gathers in one task does
    not grow with its texts.
    """
    steps = rows.groupBy("of", F.round("mean", 3).alias("mean")).agg(F.count("*").alias("n"))
    middle = steps.groupBy("of").agg(F.expr("percentile(mean, 0.5, n)").alias("middle"))
    return steps.join(middle, "of").groupBy("of", "middle").agg(F.expr("percentile(abs(mean - middle), 0.5, n)").alias("spread"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", window: int = 8, min_words: int = 20, max_repeat_percent: int = 30, band: float = 8.0, held: int = 1 << 20) -> DataFrame:
    """For each row its ``doc_id``, the counts behind the rules, ``perplexity``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in
    windows of ``window`` words that the text repeats. The others are kept if the logarithm of
    their perplexity is within ``band`` typical deviations of the median of their language,
    plus an allowance for short texts. A null language is one of its own. A null or empty text
    has no words and fails; its perplexity is null. An empty table gives no rows. Tasks hold up to
    ``held`` n-grams of the model in memory, which changes the time taken but no result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    model = fit_ngram_model(docs)
    least = _least_held(model, held)
    frequent = model.where(F.col("n") >= least).select("ngram", "loss").toArrow().sort_by("ngram")
    # one more entry, which no n-gram equals, for look-ups beyond the last
    known = np.append(frequent["ngram"].to_numpy().astype(np.uint64), np.uint64(2**64 - 1))
    measure = _measurer(known, np.append(frequent["loss"].to_numpy(), 0.0), window)
    scratch = Scratch(docs, "quality")
    numbered = docs.select(F.monotonically_increasing_id().alias("place"), "*")
    rows = scratch.keep(numbered.mapInArrow(measure, f"place long, doc_id long, lang string, {_MEASURES}"))
    others = rows.select("place", F.explode("rare").alias("ngram")).join(model.where(F.col("n") < least), "ngram").groupBy("place").agg(F.sum("loss").alias("more"))
    rows = scratch.keep(rows.drop("rare").join(others, "place", "left").withColumn("loss", F.col("loss") + F.coalesce("more", F.lit(0.0))).drop("place", "more"))
    rows = rows.withColumn("mean", F.when(F.col("n_ngrams") > 0, F.col("loss") / F.col("n_ngrams")))
    rows = rows.withColumn("base_failed", F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words")).withColumn("of", F.coalesce("lang", F.lit("")))
    spread = scratch.keep(_typical_losses(rows.where("not base_failed and mean is not null")))
    within = F.abs(F.col("mean") - F.col("middle")) <= band * F.greatest(F.col("spread"), F.lit(0.01)) + 2 / F.sqrt("n_ngrams")
    return rows.join(spread, "of", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.exp("mean").alias("perplexity"), "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )
