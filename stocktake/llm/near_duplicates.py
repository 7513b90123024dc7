"""Near-duplicate documents by bottom-k sketches.

A document is the set of its distinct word shingles; documents are linked when the Jaccard
similarity of their sets reaches a threshold. One hash function puts all shingles in one
order, common ones last. Each set retains its first k values, with k just large enough for
two similar sets to share one, so the lists of documents behind each retained value hold
every link. Lists give candidates, the union of two sketches rules out most, and the full
sets decide.

Copies are one class. Each member of a list is first compared with the one that has the fewest
rare shingles, typically the original, and with its neighbours in that order, which covers short
lists whole. In longer ones, only members that this leaves in different components are compared
with the rest of the list. So a large group of near copies costs a few comparisons for each
member, yet no link between components is missed.

The lists move once, each entry with all that rules pairs out. Texts and full sets move only for
documents that are left in a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.components import connected_components
from stocktake.llm.storage import Scratch
from stocktake.llm.words import Words, mixed, ngrams, slices, split_words

#: At most so many common shingles are known by their own hash; all others count as rare.
_COMMON = 1 << 20
#: Shingles that a task counts at a time.
_COUNTED = 4 << 20
#: Smallest hashes of a set that estimate its similarity to another one. Pairs of which the
#: union sketch has so small a share in common cannot be similar: at a true similarity of 0.8
#: the odds are below one in a million.
_ESTIMATED, _UNLIKELY = 24, 0.35
#: Each of these hashes also sets one of 128 bits. Pairs with fewer bits in common cannot pass the
#: union sketch, and are dropped before anything moves for them.
_COMMON_BITS = 8
#: Neighbours that each member of a list is compared with, beside the first member.
_NEIGHBOURS = 3
#: Sets that a task remembers, so that it sends each one's entries once.
_REMEMBERED = 1 << 20


def _shingles(words: Words, rows: int, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row; a row with fewer words has one of all its words."""
    hashes, at = ngrams(words, size)
    ends = np.searchsorted(words.row[at], np.arange(rows), "right")
    first = np.searchsorted(words.row, np.arange(rows + 1))
    begin = 0
    for row in range(rows):
        if begin < ends[row]:
            yield np.unique(hashes[begin : ends[row]])
        elif first[row] < first[row + 1]:
            whole = np.uint64(first[row + 1] - first[row])
            for h in words.hash[first[row] : first[row + 1]]:
                whole = mixed(np.array([whole ^ h]))[0]
            yield np.array([whole])
        else:
            yield np.empty(0, np.uint64)
        begin = ends[row]


def _identity(shingles: np.ndarray) -> int | None:
    """64 bits that equal sets share; none for an empty set."""
    return int(mixed(mixed(shingles.sum(keepdims=True)) + mixed(shingles).sum()).view(np.int64)[0]) if len(shingles) else None


def _bits(hashes: np.ndarray) -> tuple[int, int]:
    """One of 128 bits for each hash, as two signed integers."""
    place = hashes & np.uint64(127)
    bits = np.uint64(1) << (place & np.uint64(63))
    low, high = (int(np.bitwise_or.reduce(bits[half], initial=np.uint64(0)).view(np.int64)) for half in (place < 64, place >= 64))
    return low, high


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), np.concatenate(values))


class Common(NamedTuple):
    """The most frequent shingles in ascending order, and the binary logarithm of each one's count."""

    shingles: np.ndarray
    classes: np.ndarray

    def last(self, shingles: np.ndarray) -> np.ndarray:
        """Ordering keys of shingles: rare ones first, by their hash."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        known = np.where(self.shingles[at] == shingles, self.classes[at], np.uint8(0)).astype(np.uint64)
        return (known << np.uint64(58)) | (shingles >> np.uint64(6))


def _common_shingles(docs: DataFrame, size: int, scratch: Scratch) -> Common:
    """The shingles with the largest counts, as many whole classes of counts as fit."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled = np.empty(_COUNTED, np.uint64), 0

        def counts() -> pa.RecordBatch:
            found = held[:filled]
            found.sort()
            values, n = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n + 1)], ["shingle", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                rest = ngrams(split_words(part, fold_case=True), size)[0]
                while len(rest):
                    taken, rest = rest[: _COUNTED - filled], rest[_COUNTED - filled :]
                    held[filled : filled + len(taken)] = taken
                    filled += len(taken)
                    if filled == _COUNTED:
                        yield counts()
                        filled = 0
        yield counts()

    found = docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.log2(F.sum("n")).cast("int").alias("class"))
    found = scratch.keep(found)
    sizes = {r["class"]: r["count"] for r in found.groupBy("class").count().collect()}  # a row for each power of two
    least, total = 64, 0
    for kind in sorted(sizes, reverse=True):
        total += sizes[kind]
        if total > _COMMON:
            break
        least = kind
    rows = found.where(F.col("class") >= least).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    # one entry that no count belongs to keeps the table from being empty
    return Common(np.append(shingles[order], np.uint64(2**64 - 1)), np.append(np.minimum(rows["class"].to_numpy()[order], 63), 0).astype(np.uint8))


def _sketcher(common: Broadcast[Common], size: int, percent: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = set()
        for batch in batches:
            for part in slices(batch.column("text")):
                rows, ids, counts, kept, lowest, bits = len(part.offsets) - 1, [], [], [], [], []
                for s in _shingles(split_words(part, fold_case=True), rows, size):
                    ids.append(_identity(s))
                    counts.append(len(s))
                    if ids[-1] in seen:
                        s = s[:0]
                    seen.add(ids[-1])
                    k = len(s) - (percent * len(s) + 99) // 100 + 1 if len(s) else 0
                    kept.append(np.sort(common.value.last(s))[:k].view(np.int64))
                    lowest.append((s[:_ESTIMATED] >> np.uint64(1)).view(np.int64))
                    bits.append(_bits(s[:_ESTIMATED]))
                if len(seen) > _REMEMBERED:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, rows), batch.column("text_key").slice(part.first, rows), pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), _lists(kept), _lists(lowest), *(pa.array(half, pa.int64()) for half in zip(*bits))],
                    ["doc_id", "text_key", "id", "n", "kept", "lowest", "low_bits", "high_bits"],
                )

    return sketch


def _full_sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found = list(_shingles(split_words(part, fold_case=True), len(part.offsets) - 1, size))
                yield pa.RecordBatch.from_arrays([pa.array(map(_identity, found), pa.int64()), _lists([f.view(np.int64) for f in found])], ["id", "shingles"])

    return sets


def mark_possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents with ``possible``: whether they may be among the wanted rows. It is true for all that are.

    So a job can leave most texts where they are and move only the possible ones. Both tables name
    a row by ``doc_id`` and ``text_key``, since ids can be null or repeat. Wanted rows set bits in
    maps of 4 KB. There are at most 2,048 maps (8 MB), however many rows are wanted.
    """
    bit = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 26))
    place = F.bitmap_bit_position(bit)
    maps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("map")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(maps), F.bitmap_bucket_number(bit) == F.col("map"), "left")
    return found.select(*docs.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("possible"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row its ``doc_id``, ``n_shingles``, ``component_id``, ``text_key`` and ``kept``.

    Rows are linked when ``100 * intersection >= percent * union`` of their shingle sets.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks the row
    that has it; among rows whose ids are equal or all null, the one with the smallest
    ``text_key``, the text's MD5. A null or wordless text has no shingle and is linked with nothing. Repeated
    rows are copies of each other. Other columns are not read. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_key"))
    scratch = Scratch(docs, "near-duplicates")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, shingle_words, scratch))
    rows = scratch.keep(docs.mapInArrow(_sketcher(common, shingle_words, percent), "doc_id long, text_key string, id long, n long, kept array<long>, lowest array<long>, low_bits long, high_bits long"))
    distinct = scratch.keep(rows.where("size(lowest) > 0").select("id", "doc_id", "text_key", "lowest").dropDuplicates(["id"]))

    def possible(x: str, y: str) -> str:
        """Whether two members can be similar if they share nothing before their places in this list.

        Their bits have to agree, too, where both sets are large enough to have set them all.
        """
        bits = f"bit_count({x}.low_bits & {y}.low_bits) + bit_count({x}.high_bits & {y}.high_bits) >= {_COMMON_BITS}"
        return f"(least({x}.n, {y}.n) < {_ESTIMATED} or {bits}) and (100 + {percent}) * (1 + least({x}.n - {x}.pos, {y}.n - {y}.pos) - 1) >= {percent} * ({x}.n + {y}.n)"

    # the lists: documents behind each retained value that several have
    entries = rows.select("id", "n", "low_bits", "high_bits", F.posexplode("kept").alias("pos", "value")).repartition("value").dropDuplicates(["value", "id"])
    lists = entries.withColumn("members", F.count("*").over(Window.partitionBy("value"))).where("members > 1")
    member = F.struct("id", "n", "pos", "low_bits", "high_bits")
    by_rarity = Window.partitionBy("value").orderBy(F.col("pos") / F.col("n"), "id")
    others = [F.first(member).over(by_rarity), *(F.lag(member, k).over(by_rarity) for k in range(1, _NEIGHBOURS + 1))]
    lists = lists.select(F.when(F.col("members") > _NEIGHBOURS + 2, F.col("value")).alias("long_list"), member.alias("x"), F.array(*others).alias("others"))
    lists = lists.select("long_list", "x.*", F.expr(f"transform(filter(others, y -> y.id != x.id and {possible('x', 'y')}), y -> y.id)").alias("near"))
    lists = scratch.keep(lists.where("long_list is not null or size(near) > 0"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar: first by the union of two sketches, then by the full sets."""
        lowest = distinct.select("id", "lowest")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        likely = pairs.join(lowest.toDF("a", "x"), "a").join(lowest.toDF("b", "y"), "b")
        likely = likely.withColumn("union", F.slice(F.array_sort(F.array_union("x", "y")), 1, _ESTIMATED))
        common = F.size(F.array_intersect("union", F.array_intersect("x", "y")))
        likely = scratch.keep(likely.where(common >= _UNLIKELY * F.size("union")).select("a", "b"))
        needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(distinct, "id").select("doc_id", "text_key")
        sets = mark_possible(docs, needed).where("possible").select("text").mapInArrow(_full_sets(shingle_words), "id long, shingles array<long>").dropDuplicates(["id"])
        both = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        both = both.select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("common"))
        return scratch.keep(both.where(f"100 * common >= {percent} * (m + n - common)").select("a", "b"))

    first = links(lists.select(F.col("id").alias("a"), F.explode("near").alias("b")))
    found = connected_components(first, scratch)
    grouped = lists.where("long_list is not null").join(found, F.col("id") == F.col("node"), "left")
    grouped = scratch.keep(grouped.select(F.col("long_list").alias("value"), "id", "n", "pos", "low_bits", "high_bits", F.coalesce("component", "id").alias("part")))
    main = grouped.groupBy("value").agg(F.min_by("part", F.struct(F.col("pos") / F.col("n"), "id")).alias("main"), F.min("part").alias("low"), F.max("part").alias("high"))
    apart = grouped.join(main.where("low < high").select("value", "main"), "value").where("part != main")
    rest = (
        apart.alias("x").join(grouped.alias("y"), (F.col("x.value") == F.col("y.value")) & F.expr("x.part != y.part and (y.part = x.main or x.id < y.id)") & F.expr(possible("x", "y")))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    )
    found = connected_components(first.union(links(rest)), scratch)

    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    least = rows.where("n > 0").groupBy("id").agg(first_row.alias("least")).join(found, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("component", "id").alias("part"))
    label = least.join(least.groupBy("part").agg(F.min("least").alias("first")), "part")
    label = scratch.keep(label.select("id", F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_key")))
    out = rows.select("doc_id", "text_key", "n", "id").join(label, "id", "left")
    out = out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", F.coalesce("first_key", "text_key").alias("first_key"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key"))).drop("first_key")
