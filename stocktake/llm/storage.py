"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stocktake.sources.workspace import new_run_dir


class Scratch:
    """Tables of one run, each written once and read back, so that a lost executor costs no earlier step."""

    def __init__(self, df: DataFrame, purpose: str) -> None:
        self._spark = df.sparkSession
        self._root = new_run_dir(self._spark, purpose)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._root}/{self._count:03d}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
