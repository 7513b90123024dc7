"""Stock-count jobs: from native count sheets and count workbooks to one typed table.

Native sheets arrive with their header promoted (``count_lines``); workbooks arrive as
cell grids (``sheet_cells``) whose header row must be found. Both are projected onto the
count layout, stacked by name, and cleaned together with one global 12-month window.
Fact rows never shuffle: only per-file tables and global aggregates move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.dates import format_timestamp, month_cutoff
from stocktake.functions.dates import parse_timestamp_dayfirst as parse_timestamp_dayfirst_col
from stocktake.functions.numbers import parse_number_ptbr as parse_number_ptbr_col
from stocktake.functions.text import fold_text, slugify, strip_text
from stocktake.operators import cleaning, grid
from stocktake.operators.joins import join_per_file, materialize
from stocktake.operators.reconcile import differs_at_cents
from stocktake.sources import manifest
from stocktake.sources.workspace import new_run_dir
from stocktake.sources.tables import (
    COUNT_LINE_FIELDS,
    COUNT_LINES,
    INVENTORY_HISTORY,
    LANDING_FILES,
    SHEET_CELLS,
    read_table,
)

RAW_COUNT_COLUMNS = ["source_file", "source_row"] + grid.COUNT_LAYOUT


# ---------------------------------------------------------------------------------------
# Building blocks


def count_files(files: DataFrame) -> DataFrame:
    """Files of the counts folder with their kind."""
    return files.filter(F.col("folder") == manifest.COUNTS_FOLDER).select(
        "file_id",
        "modified_at",
        manifest.file_kind(F.col("file_name"), F.col("mime_type")).alias("kind"),
    )


def native_count_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-blank rows of native count sheets, named by the count layout (texts unchanged)."""
    sheets = count_files(files).filter(F.col("kind") == "gsheet").select("file_id")
    kept = join_per_file(lines, sheets, how="left_semi", checkpoint=False)
    kept = cleaning.drop_blank_rows(kept, COUNT_LINE_FIELDS)
    return kept.select(
        F.col("file_id").alias("source_file"),
        F.col("line_no").alias("source_row"),
        *[F.col(c).alias("item_id" if c == "item" else c) for c in COUNT_LINE_FIELDS],
    )


def workbook_grid(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Grid rows of the counts folder's workbooks."""
    books = count_files(files).filter(F.col("kind") == "xlsx").select("file_id")
    return join_per_file(cells, books, how="left_semi", checkpoint=False)


def grid_count_rows(grid_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Count rows of grid files (workbooks or converted legacy exports), by known ``headers`` if given.

    Per file: the header is found in the top rows; names are slugs with the alias table;
    blank-named columns and columns empty throughout that file are dropped; among equal
    names the leftmost remaining column is read; rows with no non-null cell are dropped.
    Files without a header give no rows (see :func:`header_failures`).
    """
    headers = materialize(grid.detect_header(grid_rows, include_missing=False) if headers is None else headers)
    rows = grid.data_rows(grid_rows, headers)
    names = grid.filled_duplicates(grid.header_names(headers), rows, grid.COUNT_LAYOUT)
    positions = materialize(grid.layout_positions(names, grid.COUNT_LAYOUT))
    wide = grid.project_layout(rows.filter(grid.non_blank_row("cells")), positions, grid.COUNT_LAYOUT)
    return wide.withColumnsRenamed({"file_id": "source_file", "row_no": "source_row"})


def header_failures(grid_rows: DataFrame) -> DataFrame:
    """Grid files whose header is not found in the top rows: ``file_id, status, error``."""
    headers = grid.detect_header(grid_rows)
    return headers.filter(F.col("header_row").isNull()).select(
        "file_id", F.lit("failed").alias("status"), F.lit("no_header").alias("error")
    )


def consolidate_frames(files: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Raw count rows of every usable count file, stacked by column name (texts)."""
    native = native_count_rows(files, lines)
    books = grid_count_rows(workbook_grid(files, cells))
    return native.select(*RAW_COUNT_COLUMNS).unionByName(books.select(*RAW_COUNT_COLUMNS))


def usable_count_files(files: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Count-folder files that can feed the count table, with their data-row counts."""
    kinds = count_files(files)
    native = (
        cleaning.drop_blank_rows(
            join_per_file(lines, kinds.filter(F.col("kind") == "gsheet").select("file_id"), how="left_semi", checkpoint=False),
            COUNT_LINE_FIELDS,
        )
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("kind", F.lit("gsheet"))
    )
    wb = workbook_grid(files, cells)
    rows = grid.data_rows(wb, materialize(grid.detect_header(wb, include_missing=False))).filter(grid.non_blank_row("cells"))
    books = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("xlsx"))
    return native.unionByName(books).select("file_id", "kind", "n_rows")


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNT_LINES)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows typed and windowed: valid day-first times, Brazilian numbers, last 12 months."""
    return cleaning.clean_counts(_lines(spark, data_dir))


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count times parsed day-first beside their raw text; rows whose time does not parse are dropped."""
    typed = cleaning.coerce_datetime(_lines(spark, data_dir))
    return typed.select("file_id", "line_no", "data_contagem", "data_contagem_raw")


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three count quantities parsed as Brazilian or plain numbers; unreadable values become null, no row is dropped."""
    typed = cleaning.coerce_numeric_columns(_lines(spark, data_dir))
    return typed.select("file_id", "line_no", *cleaning.COUNT_QUANTITIES)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with at least one non-null data field (file id and line number do not count)."""
    return cleaning.drop_blank_rows(_lines(spark, data_dir), COUNT_LINE_FIELDS)


def last_months_by_data(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Count lines within ``months`` months of the latest valid count time of all files."""
    dated = cleaning.coerce_datetime(_lines(spark, data_dir).select("file_id", "line_no", "data_contagem"))
    return cleaning.last_months_by_data(dated, "data_contagem", months).select(
        "file_id", "line_no", "data_contagem"
    )


def audit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the count cleaning: initial, bad dates, outside the window, kept."""
    return cleaning.audit_funnel(_lines(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest count time of the cleaned count table, and its row count."""
    clean = clean_inventory(spark, data_dir)
    return clean.agg(
        F.min("data_contagem").alias("data_min"),
        F.max("data_contagem").alias("data_max"),
        F.count(F.lit(1)).alias("rows"),
    )


def quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines set aside for correction because their count time does not parse, with the reason."""
    return cleaning.quarantine_bad_dates(_lines(spark, data_dir), ["file_id", "line_no"])


def count_difference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported difference against counted minus WMS quantity, compared at cents."""
    clean = clean_inventory(spark, data_dir)
    expected = F.col("qtd_fisico") - F.col("qtd_wms")
    return clean.select(
        "file_id",
        "line_no",
        expected.alias("expected"),
        F.col("qtd_dif").alias("reported"),
        differs_at_cents(expected, F.col("qtd_dif")).alias("flag"),
    )


def guard_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the cleaned count table, which may replace the outputs; without rows the job fails."""
    return non_empty(clean_inventory(spark, data_dir))


def non_empty(table: DataFrame) -> DataFrame:
    """One row: the number of rows and that they may be written. Reading it fails if there are none."""
    refused = F.raise_error(F.lit("refusing to replace the outputs with an empty result")).cast("boolean")
    return table.agg(F.count(F.lit(1)).alias("rows")).withColumn("written", F.when(F.col("rows") > 0, F.lit(True)).otherwise(refused))


def _stack(df: DataFrame, ids: list[str], cols: list[str]) -> DataFrame:
    return df.unpivot(ids, cols, "column_name", "raw_value")


def unparsed_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quantity texts that do not parse as numbers, per column, with their frequency."""
    long = _stack(_lines(spark, data_dir), [], cleaning.COUNT_QUANTITIES)
    v = F.col("raw_value")
    bad = long.filter(
        v.isNotNull()
        & (strip_text(v) != "")
        & parse_number_ptbr_col(v).isNull()
    )
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


PROFILE_SAMPLE = 20


def column_profile(spark: SparkSession, data_dir: str, sample: int = PROFILE_SAMPLE) -> DataFrame:
    """Per raw count column: non-null count, exact distinct count, first distinct values.

    Each file gets its position in file-id order (a distributed rank over the distinct
    ids), so a row's place in (file, line) order is one ``long`` and the first appearance
    of each value is a hash-aggregated ``min``. Values are grouped per column (map-side
    combined), then the ``sample`` values seen first are kept with a per-column
    row-number limit, which Spark pre-limits on each task before the shuffle.
    """
    from pyspark.sql.window import Window

    from stocktake.operators.reports import rank_by_time

    lines = _lines(spark, data_dir)
    file_order = rank_by_time(lines.select("file_id").distinct(), "file_id").select(
        "file_id", F.col("rank").alias("file_rank")
    )
    placed = join_per_file(lines, file_order).withColumn(
        "_pos", F.col("file_rank") * F.lit(1 << 32) + F.col("line_no")
    )
    long = _stack(placed, ["_pos"], COUNT_LINE_FIELDS).filter(F.col("raw_value").isNotNull())
    per_value = long.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first_seen")
    )
    totals = per_value.groupBy("column_name").agg(
        F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct")
    )
    w = Window.partitionBy("column_name").orderBy("first_seen", "raw_value")
    firsts = (
        per_value.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= sample)
        .groupBy("column_name")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "raw_value"))).alias("s"))
        .select("column_name", F.col("s.raw_value").alias("sample"))
    )
    names = lines.sparkSession.createDataFrame([(c,) for c in COUNT_LINE_FIELDS], "column_name string")
    return (
        names.join(totals, "column_name", "left")
        .join(firsts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
            F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
        )
    )


def column_profile_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per raw count column: exact non-null count and a sketch-based distinct estimate.

    One pass, no shuffle of values: each task builds a DataSketches HLL per column and
    only the sketches are merged. At lgConfigK 14 the relative error is about 0.8%; small
    cardinalities are counted exactly from the sketch's coupon list. Sketches skip empty
    texts, so each value gets a character in front.
    """
    lines = _lines(spark, data_dir)
    aggs = []
    for c in COUNT_LINE_FIELDS:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c), lg_config_k)).alias(f"{c}__d"))
    wide = lines.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__d").alias("d"))
            for c in COUNT_LINE_FIELDS
        ]
    )
    return wide.select(F.inline(rows)).select(
        "column_name", F.col("non_null").cast("bigint"), F.col("d").cast("double").alias("distinct_approx")
    )


def _distinct_texts(df: DataFrame, cols: list[str]) -> DataFrame:
    return _stack(df, [], cols).select("raw_value").filter(F.col("raw_value").isNotNull()).distinct()


def parse_number_ptbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw quantity text of the count lines with its parsed value."""
    texts = _distinct_texts(_lines(spark, data_dir), cleaning.COUNT_QUANTITIES)
    return texts.select("raw_value", parse_number_ptbr_col("raw_value").alias("value"))


def parse_timestamp_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw count-time text with its parsed zone-less timestamp."""
    texts = _distinct_texts(_lines(spark, data_dir), ["data_contagem"])
    return texts.select("raw_value", parse_timestamp_dayfirst_col("raw_value").alias("value"))


def _top_cells(spark: SparkSession, data_dir: str, max_rows: int = grid.HEADER_SEARCH_ROWS) -> DataFrame:
    cells = read_table(spark, data_dir, SHEET_CELLS).filter(F.col("row_no") < max_rows)
    return cells.select(F.explode("cells").alias("raw_text")).filter(F.col("raw_text").isNotNull()).distinct()


def fold_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct text of the top sheet rows with its header-matching fold."""
    return _top_cells(spark, data_dir).select("raw_text", fold_text("raw_text").alias("folded"))


def slugify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct text of the top sheet rows with its canonical column slug."""
    return _top_cells(spark, data_dir).select("raw_text", slugify("raw_text").alias("slug"))


def month_cutoff_job(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """The retention cutoff of every inventory date in the history (same day ``months`` earlier, clamped)."""
    hist = read_table(spark, data_dir, INVENTORY_HISTORY).select("dt_inventario").distinct()
    return hist.select("dt_inventario", month_cutoff("dt_inventario", months).alias("cutoff"))


# ---------------------------------------------------------------------------------------
# Consolidation over the landing folders


def _landing(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, LANDING_FILES),
        read_table(spark, data_dir, COUNT_LINES),
        read_table(spark, data_dir, SHEET_CELLS),
    )


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count rows of all usable native sheets and workbooks, stacked by name."""
    return consolidate_frames(*_landing(spark, data_dir))


class UnreadableFilesError(RuntimeError):
    """Raised by a run with ``on_error='fail'`` when some file cannot be ingested."""


def refuse_failures(failures: DataFrame) -> None:
    """Store the files that cannot be ingested as a table; stop and name it if there are any."""
    path = new_run_dir(failures.sparkSession, "quarantine")
    failures.write.parquet(path)
    count = failures.sparkSession.read.schema(failures.schema).parquet(path).count()
    if count:
        raise UnreadableFilesError(f"{count} workbooks without a header, listed in {path}")


def consolidate_counts(spark: SparkSession, data_dir: str, on_error: str = "skip") -> DataFrame:
    """The dashboard count table: every usable count file, typed, last 12 months of data.

    Workbooks without a header are left out (``on_error='skip'``, see
    :func:`header_failures`) or make the job fail before any row is read (``'fail'``).
    """
    files, lines, cells = _landing(spark, data_dir)
    if on_error == "fail":
        refuse_failures(header_failures(workbook_grid(files, cells)))
    raw = consolidate_frames(files, lines, cells)
    return cleaning.clean_counts(raw, key=("source_file", "source_row"))


def skip_unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-folder files that can feed the count table (known type, data rows), with their row counts."""
    return usable_count_files(*_landing(spark, data_dir))


def format_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export text of every distinct history load time (null included)."""
    times = read_table(spark, data_dir, INVENTORY_HISTORY).select("ingestion_ts").distinct()
    return times.select("ingestion_ts", format_timestamp("ingestion_ts").alias("text"))
