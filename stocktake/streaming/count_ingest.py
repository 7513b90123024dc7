"""Continuous ingest of count rows as files land, restartable from a checkpoint.

Each micro-batch parses the new rows (times and Brazilian numbers) and appends them to a
Parquet sink. The file sink and the checkpoint together commit every batch exactly once,
so a stopped and restarted stream neither loses nor repeats a row. The 12-month window
depends on the latest time of *all* rows, so it is applied when the table is read, not
on arrival: a late file can never evict rows that were already dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators import cleaning

TYPED_COLUMNS = [
    "file_id",
    "line_no",
    "almox",
    "endereco",
    "item_id",
    "descricao",
    "qtd_wms",
    "qtd_fisico",
    "qtd_dif",
    "lote",
    "situacao",
    "colaborador",
    "data_contagem",
    "data_contagem_raw",
]


def typed_counts(raw: DataFrame) -> DataFrame:
    """Per-row typing shared by batch and stream: valid times only, numbers parsed."""
    renamed = raw.withColumnRenamed("item", "item_id")
    dated = cleaning.coerce_datetime(renamed, cleaning.COUNT_TIME)
    return cleaning.coerce_numeric_columns(dated, cleaning.COUNT_QUANTITIES).select(*TYPED_COLUMNS)


def start_count_ingest(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming the count-line Parquet files matching ``glob`` in ``source_dir`` into ``sink``."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = typed_counts(reader.parquet(source_dir))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The ingested count table: every committed row, then the 12-month data window."""
    rows = spark.read.parquet(sink)
    return cleaning.last_months_by_data(rows, cleaning.COUNT_TIME).select(*TYPED_COLUMNS)
