"""Landing-folder jobs: listing, classification, trial caps and file-name lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.dates import filename_date_ddmmyy, filename_date_iso, filename_iso_error, filename_store
from stocktake.plans.params import RUN_DAY
from stocktake.sources import manifest
from stocktake.sources.tables import LANDING_FILES, read_table

# Files per run when a trial run is capped; pass n=None for no cap.
DEFAULT_FILE_CAP = 450


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES)


def file_manifest(spark: SparkSession, data_dir: str, folder: str = manifest.COUNTS_FOLDER) -> DataFrame:
    """The files of one landing folder, unchanged and uncapped: the start of every ingest."""
    return manifest.file_manifest(_files(spark, data_dir), folder)


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind (native sheet, workbook, unknown) and legacy flag of every listed file."""
    return manifest.classify_files(_files(spark, data_dir))


def limit_files(
    spark: SparkSession, data_dir: str, folder: str = manifest.COUNTS_FOLDER, n: int | None = DEFAULT_FILE_CAP
) -> DataFrame:
    """The first ``n`` files of a folder by name and id, for capped trial runs."""
    return manifest.limit_files(_files(spark, data_dir), folder, n)


def filename_date(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Inventory date of every file name by the DDMMYY rule and by the ISO rule."""
    name = F.col("file_name")
    return _files(spark, data_dir).select(
        "file_id",
        filename_date_ddmmyy(name, as_of).alias("ddmmyy_date"),
        filename_date_iso(name, as_of).alias("iso_date"),
        filename_iso_error(name).alias("iso_error"),
    )


def filename_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store code of every file name, by the case-blind and the lower-case-only prefix rules."""
    name = F.col("file_name")
    return _files(spark, data_dir).select(
        "file_id",
        filename_store(name, any_case=True).alias("store_any_case"),
        filename_store(name, any_case=False).alias("store_exact"),
    )
