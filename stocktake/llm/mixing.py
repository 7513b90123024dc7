"""Mixing sources to target weights by fair scheduling of blocks.

Each source is cut into blocks of equal text volume. With weight ``w``, block ``k`` of a source
is released at slot ``floor(k / w)`` and due by ``ceil((k + 1) / w)``; each slot takes the
released block that is due first. Up to any slot, no source with blocks left is a whole block
away from its target. Weights are exact fractions, so this holds however long the mixture is.
The schedule is made on the driver. It has one entry for each block, and blocks grow with the
text, so that there are at most about a million of them however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.storage import Scratch

#: A source is ordered in at least so many groups, and in more if they would hold more characters than this.
_GROUPS, _GROUP_CHARS = 4096, 1 << 24
#: All sources together have at most so many full blocks, and each has one that is not full.
_MOST_BLOCKS = 1 << 20
_TURNS = pa.schema([("stream", pa.string()), ("block", pa.int64()), ("release", pa.int64()), ("due", pa.int64()), ("slot", pa.int64())])


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int, int, int, int]]:
    """Source, block, release, due and slot of every block, by slot.

    ``blocks`` says how many each source has, and ``weights``, all positive, what it should get.
    """
    exact = [Fraction(w) for w in weights]
    gaps = [(sum(exact) / w).as_integer_ratio() for w in exact]
    waiting = [(0, source, 0) for source, n in enumerate(blocks) if n]
    heapify(waiting)
    released: list[tuple[int, int, int, int]] = []
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, source, block = heappop(waiting)
            above, below = gaps[source]
            heappush(released, (-(-(block + 1) * above // below), source, block, release))
        due, source, block, release = heappop(released)
        yield source, block, release, due, slot
        slot += 1
        if block + 1 < blocks[source]:
            above, below = gaps[source]
            heappush(waiting, ((block + 1) * above // below, source, block + 1))


def tempered_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.7) -> DataFrame:
    """Weights that lift small sources: each source's characters to a power below 1."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.sum(F.coalesce(F.length(text), F.lit(0))) + 1, F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text", block_chars: int = 100_000) -> DataFrame:
    """Each input row as the struct ``row``, with its ``block``, its block's ``release`` and ``due`` slot, and its ``slot``.

    A block has ``block_chars`` characters, or a 2**20th of all text if that is more.
    Reading rows by ``slot`` gives the mixture. Every row appears once. Sources keep their
    weights until one runs out; its later slots stay empty, so the others share them by their
    own weights. Within a source rows come in the order of their hash. A row belongs to the
    block in which its text starts. A null source is a source of its own, a null text is
    empty, repeated rows follow each other, and an empty table gives no rows. A source
    without a positive weight gets the smallest one of the others.
    """
    size = F.coalesce(F.length(docs[text]), F.lit(0)).cast("long")
    totals = docs.groupBy(docs[source].alias("source")).agg(F.sum(size).alias("size"))
    weights = weights.where("weight > 0 and weight < double('infinity')").select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    stream = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sources = totals.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").select(stream.alias("stream"), "size", "weight").orderBy("stream").collect()
    least = min((s["weight"] for s in sources if s["weight"]), default=1.0)
    block_chars = max(block_chars, -(-sum(s["size"] for s in sources) // _MOST_BLOCKS))
    group_count = max(_GROUPS, max((s["size"] for s in sources), default=0) // _GROUP_CHARS)
    turns = [(sources[i]["stream"], *turn) for i, *turn in schedule([s["size"] // block_chars + 1 for s in sources], [s["weight"] or least for s in sources])]
    # stored, so that Spark knows its size when it chooses how to join it
    turns = Scratch(docs, "mixture").keep(docs.sparkSession.createDataFrame(pa.table([list(c) for c in zip(*turns)] or [[]] * len(_TURNS), schema=_TURNS)))

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[source].alias("source"), size.alias("size"), F.xxhash64(*(docs[c] for c in docs.columns)).alias("hash"))
    rows = rows.select("row", stream.alias("stream"), "size", "hash", F.pmod("hash", F.lit(group_count)).alias("group"))
    # a source's text is summed in groups, then over them, so that no task holds a whole source
    ahead = Window.partitionBy("stream").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("stream", "group").agg(F.sum("size").alias("size")).select("stream", "group", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy("stream", "group").orderBy("hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("start", F.sum("size").over(within) - F.col("size")).join(groups, ["stream", "group"])
    placed = placed.withColumn("block", F.expr(f"(before + start) div {block_chars}"))
    return placed.join(turns, ["stream", "block"]).select("row", "block", "release", "due", "slot")
