"""Folder manifests: listing, classifying and capping the files of a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.sources.workspace import new_run_dir

# MIME types the listing reports.
GSHEET_MIME = "application/vnd.google-apps.spreadsheet"
LEGACY_MIME = "application/vnd.ms-excel"

# Landing folder names.
COUNTS_FOLDER = "contagens"
ERP_FOLDER = "erp"
LEGACY_FOLDER = "legado"

#: Files and bytes that a task reads from a folder of small files.
_TASK_FILES, _TASK_BYTES = 1024, 32 << 20


def file_kind(file_name: Column, mime_type: Column) -> Column:
    """'gsheet' for a native sheet, 'xlsx' for a workbook name, else 'unknown'."""
    return (
        F.when(mime_type == GSHEET_MIME, F.lit("gsheet"))
        .when(F.lower(file_name).endswith(".xlsx"), F.lit("xlsx"))
        .otherwise(F.lit("unknown"))
    )


def is_legacy(file_name: Column, mime_type: Column) -> Column:
    """An old '.xls' export, by name suffix (any case) or MIME type."""
    return F.lower(file_name).endswith(".xls") | F.coalesce(mime_type == LEGACY_MIME, F.lit(False))


def file_manifest(files: DataFrame, folder: str) -> DataFrame:
    """All files of one folder, values unchanged, with no cap and no type filter."""
    return files.filter(F.col("folder") == folder).select(
        "file_id", "file_name", "mime_type", "size_bytes", "modified_at"
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Kind and legacy flag of every listed file; names are not trimmed."""
    return files.select(
        "file_id",
        file_kind(F.col("file_name"), F.col("mime_type")).alias("kind"),
        is_legacy(F.col("file_name"), F.col("mime_type")).alias("is_legacy"),
    )


def limit_files(files: DataFrame, folder: str, n: int | None = None) -> DataFrame:
    """The first ``n`` files of a folder by name then id (code point order); all if None.

    A cap is only for trial runs; ``orderBy(...).limit(n)`` plans as a top-k that keeps
    at most ``n`` rows per task before one small merge.
    """
    chosen = files.filter(F.col("folder") == folder).select("file_id", "file_name")
    if n is None:
        return chosen
    ordered = chosen.orderBy(
        F.col("file_name").cast("binary"), F.col("file_id").cast("binary")
    )
    return ordered.limit(n)


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file of a Hadoop folder: ``file_name, size_bytes, modified_at`` (UTC). Not recursive.

    Spark's file sources pass over zero-byte files and names that start with ``_`` or ``.``; here
    they are listed too, so that each upload can be accounted for.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(folder)
    rows = []
    while found.hasNext():
        status = found.next()
        if status.isFile():
            modified = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=status.getModificationTime())
            rows.append((status.getPath().getName(), status.getLen(), modified))
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint, modified_at timestamp_ntz")


def read_folder(spark: SparkSession, path: str, listed: DataFrame, suffix: str) -> DataFrame:
    """``path`` (the file's name) and ``content`` of the ``listed`` files whose names end in ``suffix``, in any case.

    Spark's readers pass over names that start with ``_`` or ``.``. Such files, few in a folder of
    uploads, are first copied as streams to the shared folder, under names with a letter in front.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    wanted = listed.where(F.lower("file_name").endswith(suffix.lower()))
    hidden = [r.file_name for r in wanted.where(F.col("file_name").rlike("^[_.]")).select("file_name").toLocalIterator()]
    name = F.element_at(F.split("path", "/"), -1)
    glob = "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    files = reader.load(path).where("length > 0").select(name.alias("path"), "content")
    if not hidden:
        return files
    copies = jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, "hidden-names"))
    source, target = jvm.org.apache.hadoop.fs.Path(path), copies.getFileSystem(conf)
    for file_name in hidden:
        jvm.org.apache.hadoop.fs.FileUtil.copy(
            source.getFileSystem(conf), jvm.org.apache.hadoop.fs.Path(source, file_name), target, jvm.org.apache.hadoop.fs.Path(copies, f"x{file_name}"), False, conf
        )
    return files.unionByName(reader.load(copies.toString()).select(F.substr(name, F.lit(2)).alias("path"), "content"))


def in_larger_tasks(files: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``files``, read from a folder listed by ``list_folder``, in tasks of up to 1,024 files or about 32 MB.

    Spark counts each small file as 4 MB, so that a task would get a few dozen of them and take
    longer to start than to work. At least three tasks are left for each core.
    """
    n, size = listed.agg(F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    return files.coalesce(max(3 * files.sparkSession.sparkContext.defaultParallelism, -(-n // _TASK_FILES), -(-size // _TASK_BYTES)))


def read_folder_manifest(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Manifest of a real Hadoop folder (not recursive) from the binary-file source.

    Only ``path``, ``length`` and ``modificationTime`` are selected, so file contents are
    never read.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(path).select("path", "length", "modificationTime")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return listed.select(
        F.col("path").alias("file_id"),
        F.url_decode(F.regexp_replace(name, r"\+", "%2B")).alias("file_name"),
        F.lit(None).cast("string").alias("mime_type"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
