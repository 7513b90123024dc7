"""Differences between two states of a table, and bringing a copy up to date with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_changes(before: DataFrame, after: DataFrame, key: list[str], values: list[str], loaded: str) -> DataFrame:
    """One row for each key that ``after`` inserts, updates or deletes: ``key``, ``change`` and its new ``values``.

    ``after`` has at most one row for a key. Of ``before`` only the rows loaded last count, an unknown
    time being the latest; several may tie, and a key is updated if its new values equal none of
    them. Nulls are equal. Both steps are aggregates that tasks combine, so repeated and
    superseded rows of a key never meet in one task.
    """
    time = F.struct(F.col(loaded).isNull().alias("unknown"), F.col(loaded).alias("time"))
    old = before.select(*key, *values, time.alias("loaded"), F.lit(False).alias("new"))
    new = after.select(*key, *values, F.lit(None).cast(old.schema["loaded"].dataType).alias("loaded"), F.lit(True).alias("new"))
    versions = old.unionByName(new).groupBy(*key, *values).agg(F.max("loaded").alias("loaded"), F.max("new").alias("new"))
    lines = versions.groupBy(*key).agg(
        F.max("loaded").alias("last"),
        F.max(F.when(F.col("new"), F.col("loaded"))).alias("same"),
        F.max(F.when(F.col("new"), F.struct(*values))).alias("row"),
    )
    change = (
        F.when(F.col("last").isNull(), "insert")
        .when(F.col("row").isNull(), "delete")
        .when(~F.col("same").eqNullSafe(F.col("last")), "update")
    )
    return lines.select(*key, change.alias("change"), *(F.col(f"row.{c}").alias(c) for c in values)).where("change is not null")


def apply_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with the changed keys deleted, replaced or added. Applying the same changes again changes nothing."""
    changed = changes.select(*(F.col(c).alias(f"changed_{c}") for c in key))
    same = [F.col(c).eqNullSafe(F.col(f"changed_{c}")) for c in key]
    return table.join(changed, same, "left_anti").unionByName(changes.where("change != 'delete'").select(*table.columns))
