"""Tables of one run that appear together, or not at all.

A release root holds the files of its tables and numbered commit records. A record lists each
table's columns and folders, so adding one switches every table of a run at once. Nothing is
overwritten or deleted: a run that stops before its record leaves the previous release whole.

A table may be kept by day, a folder for each. A run that only changes some days writes those
and lists the folders of the others again, so its cost follows the change and not the history.

    <root>/<table>/release=<id>/...     files that one run wrote for a table
    <root>/_versions/0000000001         commit records; the highest number is current
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktake.sources.workspace import POINTERS, add_version, read_text_file, versions


class EmptyOutputError(RuntimeError):
    """Raised instead of replacing an output with no rows."""


class Release:
    """The tables of one run. Those that it doesn't write stay as they are in the current release."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self.root, self._id = spark, root.rstrip("/"), uuid.uuid4().hex[:16]
        self._after = max(versions(spark, root), default=0)
        self._tables = _record(spark, root, self._after)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/release={self._id}"

    def write(self, table: str, rows: DataFrame, filled: bool = False, csv: tuple[dict[str, str], dict[str, str]] | None = None) -> DataFrame:
        """Replace a whole table and return it as written.

        ``filled`` refuses one without rows. ``csv`` makes it a table of CSV files, with these
        options for writing and for reading.
        """
        path = self.path(table)
        (rows.write.options(**csv[0]).csv if csv else rows.write.parquet)(path)
        entry = {"columns": rows.schema.jsonValue(), "folders": {"": [path[len(self.root) + 1 :], None]}, "csv": csv and csv[1]}
        written = _read(self._spark, self.root, table, entry)
        if filled and written.isEmpty():
            raise EmptyOutputError(f"refusing to replace {table} in {self.root} with an empty result")
        self._tables[table] = entry
        return written

    def write_days(self, table: str, rows: DataFrame, day: str, cluster: Sequence[str] = (), others: bool = False, since: dt.date | None = None, emptied: Sequence[str] = ()) -> DataFrame:
        """Replace a table kept by the date column ``day``; with ``others``, only the days in ``rows``.

        Rows are ranged by day and ``cluster``: a day has few files, yet a very large one is written
        by several tasks. Days before ``since`` leave the table, and so do those of ``emptied`` that
        ``rows`` doesn't hold. Returns the table as it will be.
        """
        path = self.path(table)
        rows.repartitionByRange(day, *cluster).write.partitionBy(day).parquet(path)
        written = self._spark.read.schema(rows.schema).parquet(path)
        folders = dict(self._tables[table]["folders"]) if others and table in self._tables else {}
        for name in emptied:
            folders.pop(name, None)
        # a row for each day
        for r in written.groupBy(F.col(day).cast("string").alias("day")).count().collect():
            name = r["day"] or "__HIVE_DEFAULT_PARTITION__"
            folders[name] = [f"{path[len(self.root) + 1 :]}/{day}={name}", r["count"]]
        if since:
            folders = {name: folder for name, folder in folders.items() if name >= since.isoformat()}
        self._tables[table] = {"columns": rows.schema.jsonValue(), "folders": folders, "csv": None}
        return self.read(table)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """A table as this release will show it."""
        return _read(self._spark, self.root, table, self._tables[table])

    def day_counts(self, table: str) -> dict[str, int]:
        """Rows of each day of a table."""
        return {day: count for day, (_, count) in self._tables.get(table, {"folders": {}})["folders"].items()}

    def commit(self) -> None:
        """Show all tables of this run. Fails if another run has committed since this one began."""
        add_version(self._spark, self.root, self._after + 1, json.dumps(self._tables, sort_keys=True))


def _record(spark: SparkSession, root: str, version: int) -> dict:
    return json.loads(read_text_file(spark, f"{root}/{POINTERS}/{version:010d}")) if version else {}


def _read(spark: SparkSession, root: str, table: str, entry: dict) -> DataFrame:
    columns = StructType.fromJson(entry["columns"])
    if not entry["folders"]:
        return spark.createDataFrame([], columns)
    reader = spark.read.schema(columns).option("basePath", f"{root}/{table}")
    paths = [f"{root}/{folder}" for folder, _ in entry["folders"].values()]
    found = reader.options(**entry["csv"]).csv(paths) if entry["csv"] else reader.parquet(*paths)
    return found.select(*columns.fieldNames())


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A table of the current release; None if it has none of that name."""
    root = root.rstrip("/")
    entry = _record(spark, root, max(versions(spark, root), default=0)).get(table)
    return None if entry is None else _read(spark, root, table, entry)
