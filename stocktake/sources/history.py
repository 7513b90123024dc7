"""Reading the previous run's history.

The kept history is the table ``history`` of a release, with a folder for each inventory date
(see :mod:`stocktake.sources.releases`). Older runs exported it as CSV;
:func:`read_history_csv` imports such an export. A missing history is an empty one; a
history that exists but cannot be read is an error, never silently empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocktake.sources.releases import read_released
from stocktake.sources.workspace import path_exists

HISTORY = "history"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("dt_inventario", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("descricao", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("qtd_erp", T.DoubleType()),
        T.StructField("qtd_wms", T.DoubleType()),
        T.StructField("qtd_dif", T.DoubleType()),
        T.StructField("valor_dif", T.DoubleType()),
        T.StructField("motivo", T.StringType()),
        T.StructField("loja", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampNTZType()),
        T.StructField("dif_abs", T.DoubleType()),
        T.StructField("acuracia", T.DoubleType()),
    ]
)

HISTORY_CSV_OPTIONS = {
    "nullValue": "\u0000",
    "emptyValue": "",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history in the current release under ``root``; empty when none was ever written."""
    found = read_released(spark, root, HISTORY)
    return empty_history(spark) if found is None else found


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Import a history exported as CSV (header, byte-order mark, typed dates).

    A missing path gives an empty history with the same columns; malformed content
    fails the read (FAILFAST) instead of yielding an empty history.
    """
    if not path_exists(spark, path):
        return empty_history(spark)
    return spark.read.schema(HISTORY_SCHEMA).options(**HISTORY_CSV_OPTIONS).csv(path)
