"""Joining small per-file tables to per-row data without skew.

Per-file tables (headers, column positions, file-name lineage) hold one row per file. Before
a join they are written once to the shared folder: the work behind them runs once, a lost
executor costs only a read, and Spark knows their size in bytes. It then broadcasts them if
they are below the session's threshold, and else shuffles on the file id, where its skew
handling splits a hot file over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocktake.sources.workspace import new_run_dir

_STORED = "_stocktake_stored"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table once and read it back from then on."""
    if getattr(df, _STORED, False):
        return df
    path = new_run_dir(df.sparkSession, "per-file")
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    setattr(stored, _STORED, True)
    return stored


def join_per_file(rows: DataFrame, per_file: DataFrame, on: str | list[str] = "file_id", how: str = "inner", checkpoint: bool = True) -> DataFrame:
    """Join a per-file table to row data.

    ``checkpoint=False`` joins it as it is: for a filter of the file listing, recomputing is as
    cheap as reading a stored copy.
    """
    return rows.join(materialize(per_file) if checkpoint else per_file, on, how)
