"""Applying ERP sheets to the kept history as they arrive, one micro-batch at a time.

Sheet cells stream in and are kept in a store with a folder for each date. A sheet may arrive in parts, and a date may
have sheets of several stores, so each micro-batch rebuilds every date that it touches from
all cells that have arrived for it, as one history refresh. The result is a new snapshot. A
batch that runs again after a restart stores its cells twice; repeated cells count once.
Sheets whose cells arrive before the file is listed wait, and join the first batch after that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktake.functions.dates import filename_date_ddmmyy
from stocktake.plans.erp import erp_sheets
from stocktake.plans.publish import run_refresh
from stocktake.sources.workspace import path_exists

#: Folder of sheets whose name has no date; the day of the run, which they count for, can change.
_UNDATED = dt.date(1970, 1, 1)


def start_erp_refresh(
    spark: SparkSession,
    files: Callable[[], DataFrame],
    cells_dir: str,
    history_root: str,
    initial_history: DataFrame,
    checkpoint: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the sheet-cell Parquet files matching ``glob`` in ``cells_dir`` into the history.

    ``files`` gives the file listing; it is called for each batch, so sheets listed later are
    found. The store of arrived cells lies beside ``checkpoint``.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(cells_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    arrived = f"{checkpoint.rstrip('/')}-cells"

    def waiting(batch_id: int) -> str:
        return f"{arrived}-unlisted/{batch_id}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id and path_exists(spark, waiting(batch_id - 1)):
            batch = batch.unionByName(spark.read.schema(schema).parquet(waiting(batch_id - 1)))
        listing = files()
        batch.join(listing, "file_id", "left_anti").write.mode("append").parquet(waiting(batch_id))

        name = F.col("file_name")
        sheets = erp_sheets(listing, listing.columns).withColumns({"_date": filename_date_ddmmyy(name, as_of), "_folder": filename_date_ddmmyy(name, _UNDATED)})
        new = batch.join(sheets.select("file_id", "_folder"), "file_id").select(*schema.names, "_folder")
        new.repartitionByRange("_folder", "file_id", "row_no").write.mode("append").partitionBy("_folder").parquet(arrived)

        touched = sheets.join(batch, "file_id", "left_semi").select("_date").distinct()
        sheets = sheets.join(touched, "_date", "left_semi")
        # a row for each day
        folders = [r[0] for r in sheets.select("_folder").distinct().collect()]
        cells = spark.read.schema(new.schema).parquet(arrived).where(F.col("_folder").isin(folders)).dropDuplicates(["file_id", "row_no"])
        run_refresh(sheets.select(*listing.columns), cells.select(*schema.names), initial_history, history_root, as_of, run_ts)

    return (
        reader.parquet(cells_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
