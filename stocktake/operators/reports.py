"""Report operators: distributed ranking, previews and dashboard rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktake.operators.joins import materialize


def rank_by_time(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``rank`` = 1 + the number of rows with an earlier ``ts_col`` (null counts as latest).

    Works for any orderable column; on a table of distinct values it numbers them in order.

    A global ``rank()`` window would run in a single task. Instead rows are counted per
    distinct time (map-side combined); the distinct times are range-partitioned into
    balanced, ordered slices and checkpointed once, so slice ids are fixed data; each
    slice gets an offset from the prefix sum of slice totals (one row per slice) and a
    running count inside the slice; the ranks are then joined back by time.
    """
    ts = F.col(ts_col)
    counts = df.groupBy(ts_col).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.struct(ts.isNull().alias("late"), ts.alias("t"))
    )
    sliced = materialize(counts.repartitionByRange("_k").withColumn("_slice", F.spark_partition_id()))
    totals = sliced.groupBy("_slice").agg(F.sum("_n").alias("_slice_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_slice", "_offset")
    within = Window.partitionBy("_slice").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn("rank", (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).cast("bigint"))
        .select(F.col(ts_col).alias("_ts"), "rank")
    )
    return df.join(ranks, df[ts_col].eqNullSafe(ranks["_ts"])).drop("_ts")


def preview(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """First ``n`` rows in a total order: a per-task top-n, then one small merge."""
    return df.orderBy(*order).limit(n)


def accuracy_by_store_date(df: DataFrame) -> DataFrame:
    """Lines, divergent lines, summed differences and mean accuracy per store and date."""
    return df.groupBy("loja", "dt_inventario").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("qtd_dif") != 0).alias("divergent_lines"),
        F.sum("dif_abs").alias("sum_dif_abs"),
        F.sum("valor_dif").alias("sum_valor_dif"),
        F.avg("acuracia").alias("mean_acuracia"),
    )


def top_divergent_items(df: DataFrame, k: int = 10) -> DataFrame:
    """Per store, the ``k`` items with the largest total absolute difference.

    Totals are aggregated per (store, item) first, so the ranking window only sees one
    row per item. They are rounded, as the last digits of a sum depend on its order. Spark keeps at most ``k`` rows per store on each task before shuffling.
    """
    totals = df.groupBy("loja", "item_id").agg(
        F.round(F.sum("dif_abs"), 6).alias("total"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("loja").orderBy(F.col("total").desc(), F.col("item_id").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("loja", F.col("rank").cast("bigint"), "item_id", "total", "lines")
