"""Streaming jobs run to completion over a data folder (available-now triggers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.plans.params import RUN_DAY, RUN_TS
from stocktake.sources.history import read_history
from stocktake.sources.tables import COUNT_LINES, INVENTORY_HISTORY, LANDING_FILES, SHEET_CELLS, read_table, table_files
from stocktake.sources.workspace import new_run_dir
from stocktake.streaming.count_ingest import read_counts, start_count_ingest
from stocktake.streaming.erp_refresh import start_erp_refresh


def stream_count_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every count-line file into a sink, then read the windowed count table."""
    run = new_run_dir(spark, "count-stream")
    folder, pattern = table_files(spark, data_dir, COUNT_LINES)
    query = start_count_ingest(spark, folder, f"{run}/sink", f"{run}/checkpoint", glob=pattern)
    query.awaitTermination()
    return read_counts(spark, f"{run}/sink")


def stream_erp_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ERP sheet cells into the kept history and read the current history."""
    run = new_run_dir(spark, "erp-stream")
    folder, pattern = table_files(spark, data_dir, SHEET_CELLS)
    query = start_erp_refresh(
        spark,
        lambda: read_table(spark, data_dir, LANDING_FILES),
        folder,
        f"{run}/history",
        read_table(spark, data_dir, INVENTORY_HISTORY),
        f"{run}/checkpoint",
        RUN_DAY,
        RUN_TS,
        glob=pattern,
    )
    query.awaitTermination()
    return read_history(spark, f"{run}/history")
