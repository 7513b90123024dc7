"""Lists for the people who correct stock: open differences, goods in the wrong bin, and the item catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.functions.dates import parse_timestamp_dayfirst
from stocktake.functions.text import strip_text
from stocktake.plans import counts, erp
from stocktake.plans.params import RUN_DAY
from stocktake.plans.reports import last_counts
from stocktake.sources.tables import INVENTORY_HISTORY, LANDING_FILES, read_table


def open_divergences(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Items whose latest inventory in a store still shows a difference, since when, and over how many inventories."""
    return unresolved(erp.refresh_history_frame(spark, data_dir, as_of).result)


def unresolved(history: DataFrame) -> DataFrame:
    """Per store and item, the unbroken series of diverging inventories that ends with the latest one.

    An inventory diverges if any of its lines has a difference. Lines are summed by day first, so the
    window sees at most one row for each day of the kept history, however many lines an item has.
    """
    item = ["loja", "item_id"]
    days = history.groupBy(*item, "dt_inventario").agg(
        F.coalesce(F.max(F.col("qtd_dif") != 0), F.lit(False)).alias("diverges"),
        F.sum("dif_abs").alias("dif_abs"),
        F.sum("valor_dif").alias("valor_dif"),
    )
    agreed = F.max(F.when(~F.col("diverges"), F.col("dt_inventario"))).over(Window.partitionBy(*item))
    series = days.withColumn("agreed", agreed).where("agreed is null or dt_inventario > agreed")
    return series.groupBy(*item).agg(
        F.min("dt_inventario").alias("since"),
        F.max("dt_inventario").alias("last_date"),
        F.count(F.lit(1)).alias("inventories"),
        F.max_by("dif_abs", "dt_inventario").alias("dif_abs"),
        F.max_by("valor_dif", "dt_inventario").alias("valor_dif"),
    )


def misplaced_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock that probably lies in the wrong bin, from the count table."""
    return misplaced(counts.consolidate_counts(spark, data_dir), read_table(spark, data_dir, LANDING_FILES))


def misplaced(table: DataFrame, files: DataFrame) -> DataFrame:
    """Pairs of bins of one warehouse, item and day: one over and one short by the same quantity.

    Only the last count of a bin on a day matters. Bins that are over and bins that are short are
    each taken by address and lot and paired in that order; those without a counterpart are left out.
    A window holds bins, not count lines: those of one item that differ by one quantity on one day.
    """
    dated = table.withColumn("day", F.to_date("data_contagem"))
    last = last_counts(dated, files, ["qtd_fisico", "qtd_wms"], ["day"]).where("almox is not null and item_id is not null")
    difference = F.round(F.col("qtd_fisico") - F.col("qtd_wms"), 3)
    bins = last.withColumn("difference", difference).where("difference != 0")
    bins = bins.withColumns({"quantity": F.abs("difference"), "over": F.col("difference") > 0})
    group = ["almox", "item_id", "day", "quantity"]
    order = Window.partitionBy(*group, "over").orderBy(F.asc_nulls_last("endereco"), F.asc_nulls_last("lote"))
    # moved once by the group: the window and the pairing both find their rows together
    placed = bins.repartition(*group).withColumn("place", F.row_number().over(order))
    bin_of = F.struct("endereco", "lote")
    pairs = placed.groupBy(*group, "place").agg(F.max(F.when(F.col("over"), bin_of)).alias("over"), F.max(F.when(~F.col("over"), bin_of)).alias("short"))
    return pairs.where("over is not null and short is not null").select(
        "almox", "item_id", "day",
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("over", "short") for c in ("endereco", "lote")),
        "quantity",
    )


def item_catalogue(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """All items of counts, ERP sheets and history with their current description."""
    counted = counts.consolidate(spark, data_dir).withColumn("day", F.to_date(parse_timestamp_dayfirst("data_contagem")))
    columns = ["item_id", "descricao", "dt_inventario"]
    booked = read_table(spark, data_dir, INVENTORY_HISTORY).select(*columns).unionByName(erp.normalize_erp(spark, data_dir, as_of).select(*columns))
    return catalogue(counted, booked.withColumnRenamed("dt_inventario", "day"))


def catalogue(counted: DataFrame, booked: DataFrame) -> DataFrame:
    """One row for each item of two tables with ``item_id``, ``descricao`` and ``day``.

    The description is the one of the latest day that has any, the first in code point order if
    that day has several; rows without a day come last. Rows are first combined by item and
    description, so an item with very many rows sends few of them.
    """
    rows = counted.select("item_id", "descricao", "day", F.lit(True).alias("counted")).unionByName(booked.select("item_id", "descricao", "day", F.lit(False).alias("counted")))
    rows = rows.withColumns({c: F.nullif(strip_text(c), F.lit("")) for c in ("item_id", "descricao")}).where("item_id is not null")
    named = rows.groupBy("item_id", "descricao").agg(
        F.max("counted").alias("in_counts"), F.max(~F.col("counted")).alias("in_erp"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    age = F.struct(F.col("last").isNull(), -F.unix_date("last"), "descricao")
    return named.groupBy("item_id").agg(
        F.min_by("descricao", F.when(F.col("descricao").isNotNull(), age)).alias("descricao"),
        F.count("descricao").alias("descriptions"),
        F.max("in_counts").alias("in_counts"),
        F.max("in_erp").alias("in_erp"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
