"""Dashboard and run-screen reports over the kept history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.dates import month_cutoff
from stocktake.functions.text import strip_text
from stocktake.operators import reports
from stocktake.operators.history import HISTORY_KEY
from stocktake.plans import counts, erp
from stocktake.plans.params import PREVIEW_ROWS, RUN_DAY, TOP_ITEMS
from stocktake.sources.tables import INVENTORY_HISTORY, LANDING_FILES, read_table


def order_by_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines ranked by load time, oldest first, unknown last, delivered in rank order."""
    hist = read_table(spark, data_dir, INVENTORY_HISTORY)
    ranked = reports.rank_by_time(hist, "ingestion_ts")
    return ranked.select("rank", "dt_inventario", "id", "item_id", "loja", "ingestion_ts", "qtd_wms").orderBy(
        # lines of one load share a rank; the further columns spread them over sort tasks
        "rank", "dt_inventario", "loja", "id", "item_id"
    )


def preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """First rows of the refreshed history, as the run screen shows them."""
    result = erp.refresh_history_frame(spark, data_dir).result
    order = [
        F.col(c).asc_nulls_last() for c in ["ingestion_ts", "dt_inventario", "loja", "id", "item_id"]
    ]
    return reports.preview(result, order, n)


def accuracy_by_store_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rollup of the refreshed history: lines, divergent lines, summed differences and mean accuracy per store and date."""
    return reports.accuracy_by_store_date(erp.refresh_history_frame(spark, data_dir).result)


def top_divergent_items(spark: SparkSession, data_dir: str, k: int = TOP_ITEMS) -> DataFrame:
    """Per store, the ``k`` items with the largest total absolute difference over the kept 12 months."""
    return reports.top_divergent_items(erp.refresh_history_frame(spark, data_dir).result, k)


def count_divergence_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and count day of the dashboard count table: lines counted, lines whose
    reported difference is not zero, and the summed absolute difference.

    Partial aggregation combines per task, so a busy warehouse day costs one row per task
    in the shuffle.
    """
    from stocktake.plans import counts

    table = counts.consolidate_counts(spark, data_dir)
    return table.groupBy("almox", F.to_date("data_contagem").alias("dia_contagem")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("qtd_dif") != 0).alias("divergent_lines"),
        F.sum(F.abs("qtd_dif")).alias("sum_abs_dif"),
    )


def stale_history_metrics(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """History lines whose stored ``dif_abs`` or ``acuracia`` disagree with the values
    recomputed from their quantities (an earlier run's stale metrics)."""
    from stocktake.operators.reconcile import accuracy

    hist = read_table(spark, data_dir, INVENTORY_HISTORY)
    dif_abs, acc = accuracy(F.col("qtd_wms"), F.col("qtd_dif"))

    def differs(stored, fresh):
        return F.coalesce(F.abs(stored - fresh) > tolerance, stored.isNull() != fresh.isNull())

    return hist.select(
        "dt_inventario",
        "id",
        "loja",
        "item_id",
        F.col("dif_abs").alias("stored_dif_abs"),
        dif_abs.alias("dif_abs"),
        F.col("acuracia").alias("stored_acuracia"),
        acc.alias("acuracia"),
    ).filter(differs(F.col("stored_dif_abs"), F.col("dif_abs")) | differs(F.col("stored_acuracia"), F.col("acuracia")))


def count_divergence_by_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter (colaborador) and month of the dashboard count table: lines counted,
    lines with a non-zero reported difference and lines set aside ('Desconsiderado').

    A counter with many divergent or discarded lines points at counting problems.
    """
    from stocktake.plans import counts

    table = counts.consolidate_counts(spark, data_dir)
    return table.groupBy("colaborador", F.date_trunc("month", "data_contagem").cast("date").alias("mes")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("qtd_dif") != 0).alias("divergent_lines"),
        F.count_if(F.lower(F.col("situacao")) == "desconsiderado").alias("discarded_lines"),
    )


RECOUNT_KEY = ["almox", "endereco", "item", "lote"]


def recount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines that repeat the bin of the line just before them in the same file
    (a recount), with the first and the final counted quantity.

    Each line is paired with its predecessor by an equi-join on ``(file_id, line_no)``:
    the shuffle hashes both columns, so even a file holding a large share of all rows is
    spread over every task (a ``lag`` window partitioned by file would not be).
    """
    from stocktake.functions.numbers import parse_number_ptbr

    lines = read_table(spark, data_dir, "count_lines").select("file_id", "line_no", *RECOUNT_KEY, "qtd_fisico")
    previous = lines.select(
        "file_id",
        (F.col("line_no") + 1).alias("line_no"),
        F.col("line_no").alias("previous_line_no"),
        *[F.col(c).alias(f"_prev_{c}") for c in RECOUNT_KEY],
        F.col("qtd_fisico").alias("_prev_qtd"),
    )
    same_bin = F.lit(True)
    for c in RECOUNT_KEY:
        same_bin = same_bin & F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    some_key = F.coalesce(*[F.col(c) for c in RECOUNT_KEY]).isNotNull()
    pairs = lines.join(previous, ["file_id", "line_no"]).filter(same_bin & some_key)
    return pairs.select(
        "file_id",
        "line_no",
        "previous_line_no",
        *RECOUNT_KEY,
        parse_number_ptbr("_prev_qtd").alias("first_qtd_fisico"),
        parse_number_ptbr("qtd_fisico").alias("final_qtd_fisico"),
    )


BIN = ["almox", "endereco", "item_id", "lote"]


def last_counts(table: DataFrame, files: DataFrame, values: list[str], per: Sequence[str] = ()) -> DataFrame:
    """The most recent count of every bin, item and lot, however padded their texts are; with ``per``, for each of its values.

    Counts at the same time go by the file modified later, then by file id and row, so that a recount
    right below the first count wins.
    """
    files = files.select(F.col("file_id").alias("source_file"), "modified_at")
    trimmed = table.join(files, "source_file").withColumns({c: F.nullif(strip_text(c), F.lit("")) for c in BIN})
    # the largest struct of each bin: tasks send one candidate for it, not its rows
    order = ["data_contagem", "modified_at", "source_file", "source_row"]
    last = trimmed.groupBy(*BIN, *per).agg(F.max(F.struct(*order, *values)).alias("last"))
    return last.select(*BIN, *per, *(f"last.{c}" for c in (*values, "data_contagem", "source_file", "source_row")))


def latest_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock as last counted, from the count table (see :func:`last_counts`)."""
    table = counts.consolidate_counts(spark, data_dir)
    return last_counts(table, read_table(spark, data_dir, LANDING_FILES), ["descricao", "qtd_fisico", "situacao"])


def refresh_impact(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """History lines before and after a refresh, per store and inventory date, and why they changed.

    Shows stores whose whole day is gone because another store sent that date again. One aggregate
    over the keys compares both sides, nulls being equal.
    """
    r = erp.refresh_history_frame(spark, data_dir, as_of)
    key = [F.col(c) for c in HISTORY_KEY]
    valid = not r.sheets.per_file.where("accepted").isEmpty()
    before = r.history.select(*key, F.lit(True).alias("before"), F.lit(not valid).alias("after"))
    after = r.result.select(*key, F.lit(False).alias("before"), F.lit(True).alias("after"))
    lines = before.unionByName(after).groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    days = lines.groupBy("loja", "dt_inventario").agg(
        F.count_if("before").alias("lines_before"),
        F.count_if("after").alias("lines_after"),
        F.count_if(F.col("after") & ~F.col("before")).alias("added"),
        F.count_if(F.col("before") & ~F.col("after")).alias("removed"),
    )
    resent = r.lines.select("dt_inventario").distinct().withColumn("resent", F.lit(True))
    reason = F.when(F.lit(valid) & (F.col("dt_inventario") < month_cutoff(as_of)), "expired").when(F.col("resent"), "resent")
    days = days.join(F.broadcast(resent), "dt_inventario", "left").withColumn("reason", reason)
    lost = F.coalesce(F.col("reason") == "resent", F.lit(False)) & (F.col("lines_before") > 0) & (F.col("lines_after") == 0)
    return days.select("loja", "dt_inventario", "lines_before", "lines_after", "added", "removed", "reason", lost.alias("store_lost"))
