"""Language identification by compression.

Each language is a zstandard raw-content dictionary made of labelled excerpts. A text is
compressed with every dictionary and takes the language whose dictionary leaves the fewest
bytes. When the runner-up is nearly as small the answer is unsure and the text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
RESULT = "lang string, score double, accepted boolean"
_LETTER = regex.compile(r"\p{L}")
_LEVEL = 7


def fit_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", excerpts: int = 400, excerpt_chars: int = 300) -> dict[str, bytes]:
    """A dictionary for each non-null value of ``lang``.

    It holds about ``excerpts`` distinct excerpts of ``excerpt_chars`` characters, drawn by
    text hash from all rows of the language, each from a place of its text that the hash
    picks. Rows without a language or text are not used. An empty table gives no dictionary.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, 2 * excerpts / n)))
    drawn = (
        rows.withColumn("at", F.xxhash64("text"))
        .where(F.pmod("at", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
        .withColumn("first", 1 + F.pmod(F.shiftright("at", 30), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1))
        .select("lang", F.pmod("at", F.lit(1 << 30)).alias("at"), F.expr(f"substring(text, cast(first as int), {excerpt_chars})").alias("part"))
        .distinct()
    )
    parts: dict[str, list] = {}
    for r in drawn.collect():
        parts.setdefault(r["lang"], []).append((r["at"], r["part"]))
    return {k: "\n".join(x for _, x in sorted(v)[:excerpts]).lower().encode() for k, v in sorted(parts.items())}


def language_classifier(dictionaries: dict[str, bytes], min_margin: float = 0.001, piece_bytes: int = 1000) -> Callable[[Column], Column]:
    """A function of a text column that gives a struct of ``lang``, ``score`` and ``accepted``.

    Whole texts are compressed, in pieces of ``piece_bytes`` so that the dictionary counts as
    much at the end of a long text as at its start. ``score`` is the share of bytes saved
    against the second best language, 0 for a tie (which goes to the first name) and 1 if
    there is only one language. ``accepted`` is false below ``min_margin``. A null text, one
    without a letter, or any text when there is no dictionary, is ``und`` with score 0.
    """

    @F.arrow_udf(RESULT)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, coders = sorted(dictionaries), []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=_LEVEL)
            coders.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=content, write_content_size=False))

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not names or text is None or not _LETTER.search(text):
                return UNKNOWN, 0.0, False
            data = text.lower().encode()
            pieces = [data[i : i + piece_bytes] for i in range(0, len(data), piece_bytes)]
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders])
            best = int(sizes.argmin())
            rest = np.delete(sizes, best)
            margin = 1 - sizes[best] / rest.min() if len(rest) else 1.0
            return names[best], float(margin), bool(margin >= min_margin)

        for texts in batches:
            found = [judge(t.as_py()) for t in texts]
            yield pa.array([dict(zip(("lang", "score", "accepted"), f)) for f in found], pa.struct({"lang": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}))

    return classify
