"""Finding files with the same rows in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Row positions that one group numbers; a file of any size is many groups.
_CHUNK = 4096


def file_fingerprints(rows: DataFrame, columns: list[str], file: str = "source_file", row: str = "source_row") -> DataFrame:
    """``file_id``, ``lines`` and the fingerprints ``a`` and ``b`` of each file's rows in order.

    Files have equal fingerprints if and only if (but for odds of one in 2**64 and less) equally
    many rows agree pair by pair in ``columns``, null only with null. Row numbers order the rows
    but do not count themselves. Only hashes move: rows are numbered within short stretches of
    a file, each stretch is shifted by the rows before it, and the sums of numbered hashes merge
    from all tasks.
    """
    # a null leaves a hash as it is, so whether a value is null is hashed too
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    hashed = rows.select(F.col(file).alias("file_id"), F.col(row).alias("row"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))
    hashed = hashed.withColumn("chunk", F.floor(F.col("row") / _CHUNK))
    sizes = hashed.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_id", "chunk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    numbered = hashed.withColumn("number", F.row_number().over(Window.partitionBy("file_id", "chunk").orderBy("row", "a", "b")))
    placed = numbered.join(starts, ["file_id", "chunk"]).withColumn("place", F.col("start") + F.col("number"))
    # decimals, since sums of 64-bit hashes overflow
    sums = [F.sum(F.xxhash64("place", h).cast("decimal(38,0)")).alias(h) for h in ("a", "b")]
    return placed.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), *sums)


def copies(fingerprints: DataFrame, files: DataFrame) -> DataFrame:
    """Files with an earlier copy: ``file_id, original_id, lines``.

    The original is the copy that was modified first, then the one with the smallest id.
    """
    dated = fingerprints.join(files.select("file_id", "modified_at"), "file_id")
    first = dated.groupBy("lines", "a", "b").agg(F.min(F.struct("modified_at", "file_id"))["file_id"].alias("original_id"), F.count(F.lit(1)).alias("members"))
    found = dated.join(first.where("members > 1").drop("members"), ["lines", "a", "b"])
    return found.where("file_id != original_id").select("file_id", "original_id", "lines")
