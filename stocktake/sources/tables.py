"""Loading the landing tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.sources.workspace import is_folder

# The raw landing tables and their columns.
LANDING_FILES = "landing_files"
SHEET_CELLS = "sheet_cells"
COUNT_LINES = "count_lines"
LEGACY_EXPORTS = "legacy_exports"
INVENTORY_HISTORY = "inventory_history"

COUNT_LINE_FIELDS = [
    "almox",
    "endereco",
    "item",
    "descricao",
    "qtd_wms",
    "qtd_fisico",
    "qtd_dif",
    "lote",
    "situacao",
    "colaborador",
    "data_contagem",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's Parquet files, for streams. A table is one file or a folder of part files."""
    path = table_path(data_dir, name)
    return (path, "*") if is_folder(spark, path) else (data_dir, f"{name}.parquet")
