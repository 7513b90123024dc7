"""Count files that were uploaded more than once, and the count table with each upload counted once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import duplicates, grid
from stocktake.operators.joins import materialize
from stocktake.plans import counts, legacy, publish
from stocktake.plans.params import RUN_TS
from stocktake.sources.releases import Release
from stocktake.sources.tables import COUNT_LINES, LANDING_FILES, LEGACY_EXPORTS, SHEET_CELLS, read_table
from stocktake.sources.workspace import new_run_dir


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files whose rows another file had first, whatever their name or format, with that original."""
    rows = counts.consolidate(spark, data_dir)
    return duplicates.copies(duplicates.file_fingerprints(rows, grid.COUNT_LAYOUT), read_table(spark, data_dir, LANDING_FILES))


def run_full_counts(files: DataFrame, lines: DataFrame, cells: DataFrame, docs: DataFrame, root: str, run_ts: dt.datetime) -> Release:
    """The count table of all uploads, old exports included, with each upload counted once.

    The release's table ``files`` says of every file whether it was used, is a copy (``original_id``
    names the file it repeats), failed with an error, or has no rows.
    """
    current, old = counts.workbook_grid(files, cells), materialize(legacy.legacy_grid(files, docs))
    raw = counts.consolidate_frames(files, lines, cells).unionByName(counts.grid_count_rows(old).select(*counts.RAW_COUNT_COLUMNS))
    fingerprints = materialize(duplicates.file_fingerprints(raw, grid.COUNT_LAYOUT))
    copied = materialize(duplicates.copies(fingerprints, files))
    failed = counts.header_failures(current).unionByName(counts.header_failures(old))
    failed = failed.unionByName(legacy.conversion_statuses(files, docs).where("status = 'failed'"))
    release = Release(files.sparkSession, root)
    status = (
        files.where(F.col("folder").isin("contagens", "legado")).select("file_id")
        .join(failed.select("file_id", "error"), "file_id", "left")
        .join(fingerprints.select("file_id", "lines"), "file_id", "left")
        .join(copied.select("file_id", "original_id"), "file_id", "left")
        .select("file_id", F.expr("CASE WHEN error IS NOT NULL THEN 'failed' WHEN original_id IS NOT NULL THEN 'copy' WHEN lines > 0 THEN 'used' ELSE 'no_rows' END").alias("status"), "original_id", "error")
    )
    listed = release.write("files", status)
    kept = raw.join(copied.select(F.col("file_id").alias("source_file")), "source_file", "left_anti").select(*counts.RAW_COUNT_COLUMNS)
    return publish.run_counts(kept, listed.where("status = 'failed'").select("file_id", "status", "error"), root, run_ts, release)


def full_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count table of everything uploaded, old exports included, each upload counted once."""
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, COUNT_LINES, SHEET_CELLS, LEGACY_EXPORTS))
    return run_full_counts(*tables, new_run_dir(spark, "full-counts"), RUN_TS).read(publish.COUNTS)
