"""ERP reconciliation jobs: sheets to canonical lines, and the kept history refresh.

An ERP sheet keeps its header in the second row. Each sheet is named by slug, checked for
the three quantity columns, and projected onto the ERP layout; its inventory date and
store come from the file name. The history merge replaces re-sent dates, keeps the
latest line per key, applies the 12-month clock window and recomputes accuracy. Only
per-file tables and batch dates (bounded by the calendar) are broadcast; the one shuffle
is the keep-latest aggregate, which combines map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.dates import (
    filename_date_ddmmyy,
    filename_date_iso,
    filename_iso_error,
    filename_store,
    month_cutoff,
)
from stocktake.functions.numbers import decimal_literal, parse_number_comma, parse_number_or_zero
from stocktake.functions.text import strip_text
from stocktake.operators import cleaning, grid, history
from stocktake.operators.history import HISTORY_COLUMNS, HISTORY_KEY, METRIC_COLUMNS, TIE_BREAK_COLUMNS
from stocktake.operators.joins import join_per_file, materialize
from stocktake.operators.reconcile import accuracy_metrics, differs_at_cents, imputed
from stocktake.plans.params import RUN_DAY, RUN_TS
from stocktake.sources import manifest
from stocktake.sources.tables import INVENTORY_HISTORY, LANDING_FILES, SHEET_CELLS, read_table

ERP_QUANTITIES = ["qtd_erp", "qtd_wms", "qtd_dif"]
NORMALIZED_COLUMNS = ["source_file", "source_row"] + HISTORY_COLUMNS


def erp_sheets(files: DataFrame, columns: Sequence[str] = ("file_id", "file_name", "modified_at")) -> DataFrame:
    """Native ERP sheets of the landing listing."""
    return files.filter(
        (F.col("folder") == manifest.ERP_FOLDER) & (F.col("mime_type") == manifest.GSHEET_MIME)
    ).select(*columns)


def erp_grid(files: DataFrame, cells: DataFrame) -> DataFrame:
    return join_per_file(cells, erp_sheets(files).select("file_id"), how="left_semi", checkpoint=False)


def erp_names(headers: DataFrame, by_pattern: bool = False) -> DataFrame:
    """Named header positions of ERP sheets: slug and the alias table (or the older patterns)."""
    names = grid.header_names(headers, drop_unnamed=False)
    if by_pattern:
        name, _ = grid.rename_by_pattern(F.col("slug"))
        names = names.withColumn("name", name)
    return names


@dataclass
class ErpSheets:
    """The per-sheet table and the data rows of a set of ERP sheets."""

    per_file: DataFrame  # file_id, file_name, modified_at, has_header, missing, accepted, positions
    rows: DataFrame  # file_id, row_no, cells: non-blank rows after the header row


def read_erp_sheets(files: DataFrame, cells: DataFrame, by_pattern: bool = False) -> ErpSheets:
    sheets = erp_sheets(files)
    g = erp_grid(files, cells)
    headers = materialize(grid.erp_headers(g))
    names = erp_names(headers, by_pattern)
    positions = grid.layout_positions(names, grid.ERP_LAYOUT)
    required = F.array(*[F.lit(c) for c in grid.ERP_REQUIRED])
    missing = F.filter(
        required,
        lambda c: F.coalesce(~F.map_contains_key(F.col("positions"), c), F.lit(True)),
    )
    per_file = (
        sheets.join(headers.select("file_id", F.lit(True).alias("has_header")), "file_id", "left")
        .join(positions, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "modified_at",
            F.coalesce("has_header", F.lit(False)).alias("has_header"),
            missing.alias("missing"),
            F.coalesce(F.col("positions"), F.create_map().cast("map<string,bigint>")).alias("positions"),
        )
        .withColumn("accepted", F.col("has_header") & (F.size("missing") == 0))
    )
    per_file = materialize(per_file)
    rows = g.filter(F.col("row_no") > grid.ERP_HEADER_ROW).filter(grid.non_blank_row("cells"))
    return ErpSheets(per_file, rows)


def canonical_text_rows(sheets: ErpSheets, only_accepted: bool = False) -> DataFrame:
    """Data rows of sheets with a header, as the ERP layout's texts (null where absent)."""
    per_file = sheets.per_file.filter(F.col("has_header"))
    if only_accepted:
        per_file = per_file.filter(F.col("accepted"))
    per_file = per_file.select("file_id", "file_name", "modified_at", "positions")
    wide = grid.project_layout(
        sheets.rows, per_file, grid.ERP_LAYOUT, how="inner", keep=["file_name", "modified_at"]
    )
    return wide.withColumnsRenamed({"file_id": "source_file", "row_no": "source_row"})


def normalize_rows(text_rows: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Canonical ERP lines: comma numbers, imputed quantities, file-name date and store."""
    erp, wms, dif = imputed(*[parse_number_comma(c) for c in ERP_QUANTITIES])
    return text_rows.select(
        "source_file",
        "source_row",
        filename_date_ddmmyy(F.col("file_name"), as_of).alias("dt_inventario"),
        "id",
        "item_id",
        "descricao",
        "status",
        erp.alias("qtd_erp"),
        wms.alias("qtd_wms"),
        dif.alias("qtd_dif"),
        parse_number_comma("valor_dif").alias("valor_dif"),
        "motivo",
        filename_store(F.col("file_name"), any_case=True).alias("loja"),
        F.lit(run_ts).cast("timestamp_ntz").alias("ingestion_ts"),
        "modified_at",
    )


def normalize_frames(
    files: DataFrame, cells: DataFrame, as_of: dt.date, run_ts: dt.datetime, sheets: ErpSheets | None = None
) -> tuple[DataFrame, ErpSheets]:
    """Batch lines of every accepted ERP sheet (with ``modified_at`` for tie-breaks)."""
    sheets = sheets or read_erp_sheets(files, cells)
    return normalize_rows(canonical_text_rows(sheets, only_accepted=True), as_of, run_ts), sheets


def failed_sheets(sheets: ErpSheets) -> DataFrame:
    """Sheets that are left out whole: ``file_id, status, error``, naming the missing quantity columns."""
    error = F.when(F.col("has_header"), F.concat(F.lit("missing_columns: "), F.array_join("missing", ", "))).otherwise("no_header")
    return sheets.per_file.where(~F.col("accepted")).select("file_id", F.lit("failed").alias("status"), error.alias("error"))


def sheet_lines(sheets: ErpSheets, as_of: dt.date) -> DataFrame:
    """Accepted sheets with data: ``file_id, dt_inventario, lines``. Stored, so the rows are counted once."""
    accepted = sheets.per_file.where("accepted").select("file_id", filename_date_ddmmyy(F.col("file_name"), as_of).alias("dt_inventario"))
    lines = sheets.rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return materialize(accepted.join(lines, "file_id"))


def erp_rejections(sheets: ErpSheets, cells_present: DataFrame) -> DataFrame:
    """Status of every ERP sheet with grid rows: 'failed' with the missing quantity columns."""
    listed = sheets.per_file.join(cells_present, "file_id", "left_semi")
    error = F.when(
        ~F.col("accepted"), F.concat(F.lit("missing_columns: "), F.array_join("missing", ", "))
    )
    return listed.select(
        "file_id", F.when(error.isNull(), "ok").otherwise("failed").alias("status"), error.alias("error")
    )


@dataclass
class Refresh:
    batch: DataFrame
    history: DataFrame
    kept: DataFrame
    union: DataFrame
    deduped: DataFrame
    windowed: DataFrame
    result: DataFrame
    sheets: ErpSheets
    lines: DataFrame  # the batch's sheets with their date and number of lines


def refresh_frames(
    files: DataFrame,
    cells: DataFrame,
    previous: DataFrame,
    as_of: dt.date,
    run_ts: dt.datetime,
    replace_dates: bool = True,
    sheets: ErpSheets | None = None,
) -> Refresh:
    """Every stage of the history refresh, lazily.

    With ``replace_dates`` history lines on a re-sent date are dropped for every store
    before the union; otherwise old keys absent from the batch survive (plain upsert).
    When no sheet is accepted the result is empty and the history must stay as it was.
    """
    batch, sheets = normalize_frames(files, cells, as_of, run_ts, sheets)
    lines = sheet_lines(sheets, as_of)
    old = previous.select(*HISTORY_COLUMNS)
    kept = history.anti_join_dates(old, lines) if replace_dates else old
    cols = HISTORY_COLUMNS + TIE_BREAK_COLUMNS
    union = history.with_tie_break_columns(kept).select(*cols).unionByName(
        history.with_tie_break_columns(batch).select(*cols)
    )
    deduped = history.dedupe_keep_latest(union, HISTORY_KEY, "ingestion_ts", TIE_BREAK_COLUMNS)
    windowed = cleaning.last_months_by_clock(deduped, as_of)
    any_accepted = sheets.per_file.filter(F.col("accepted")).exists()
    result = accuracy_metrics(windowed.filter(any_accepted)).select(*HISTORY_COLUMNS, *METRIC_COLUMNS)
    return Refresh(batch, old, kept, union, deduped, windowed, result, sheets, lines)


# ---------------------------------------------------------------------------------------
# Jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LANDING_FILES), read_table(spark, data_dir, SHEET_CELLS)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVENTORY_HISTORY)


def add_lineage(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Inventory date, store and load time of every ERP sheet, from its file name."""
    sheets = erp_sheets(read_table(spark, data_dir, LANDING_FILES))
    return sheets.select(
        "file_id",
        filename_date_ddmmyy(F.col("file_name"), as_of).alias("dt_inventario"),
        filename_store(F.col("file_name"), any_case=True).alias("loja"),
        F.lit(run_ts).cast("timestamp_ntz").alias("ingestion_ts"),
    )


def add_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optional ERP columns each sheet lacks (added as nulls downstream), in order."""
    sheets = read_erp_sheets(*_inputs(spark, data_dir))
    optional = F.array(*[F.lit(c) for c in grid.ERP_OPTIONAL])
    added = F.filter(optional, lambda c: ~F.map_contains_key(F.col("positions"), c))
    return sheets.per_file.filter(F.col("has_header")).select("file_id", added.alias("added"))


def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERP data rows as the canonical column texts; other columns dropped."""
    rows = canonical_text_rows(read_erp_sheets(*_inputs(spark, data_dir)))
    return rows.select("source_file", "source_row", *grid.ERP_LAYOUT)


def _rows_with(sheets: ErpSheets, needed: list[str]) -> DataFrame:
    have = F.forall(F.array(*[F.lit(c) for c in needed]), lambda c: F.map_contains_key(F.col("positions"), c))
    subset = ErpSheets(sheets.per_file.filter(have), sheets.rows)
    return canonical_text_rows(subset)


def impute_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing quantities filled from the other two, for sheets with all three columns."""
    rows = _rows_with(read_erp_sheets(*_inputs(spark, data_dir)), ERP_QUANTITIES)
    erp, wms, dif = imputed(*[parse_number_comma(c) for c in ERP_QUANTITIES])
    return rows.select("source_file", "source_row", erp.alias("qtd_erp"), wms.alias("qtd_wms"), dif.alias("qtd_dif"))


def _recomputed(rows: DataFrame) -> tuple[Column, Column, Column]:
    erp = parse_number_or_zero("qtd_erp")
    wms = parse_number_or_zero("qtd_wms")
    return erp, wms, wms - erp


def recompute_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-defaulted ERP and WMS quantities and their difference, ignoring the reported one."""
    rows = _rows_with(read_erp_sheets(*_inputs(spark, data_dir)), ["qtd_erp", "qtd_wms"])
    erp, wms, dif = _recomputed(rows)
    return rows.select("source_file", "source_row", erp.alias("qtd_erp"), wms.alias("qtd_wms"), dif.alias("qtd_dif"))


def flag_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported difference (plain decimal text) against the recomputed one, at cents."""
    rows = _rows_with(read_erp_sheets(*_inputs(spark, data_dir)), ["qtd_erp", "qtd_wms"])
    _, _, computed = _recomputed(rows)
    reported = decimal_literal(strip_text("qtd_dif"))
    return rows.select(
        "source_file",
        "source_row",
        reported.alias("reported"),
        computed.alias("computed"),
        differs_at_cents(reported, computed).alias("flag"),
    )


def parse_number_comma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct quantity or value text of the ERP sheets with its comma-decimal parse."""
    rows = project_canonical(spark, data_dir)
    texts = rows.unpivot([], ERP_QUANTITIES + ["valor_dif"], "column_name", "raw_value")
    texts = texts.select("raw_value").filter(F.col("raw_value").isNotNull()).distinct()
    return texts.select("raw_value", parse_number_comma("raw_value").alias("value"))


def parse_number_or_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ERP and WMS quantity text (null included) with its zero-defaulted parse."""
    rows = project_canonical(spark, data_dir)
    texts = rows.unpivot([], ["qtd_erp", "qtd_wms"], "column_name", "raw_value").select("raw_value").distinct()
    return texts.select("raw_value", parse_number_or_zero("raw_value").alias("value"))


def normalize_erp(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Canonical lines of every accepted ERP sheet, with date, store and load time."""
    batch, _ = normalize_frames(*_inputs(spark, data_dir), as_of, run_ts)
    return batch.select(*NORMALIZED_COLUMNS)


def accuracy_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute difference and inventory accuracy of every normalised ERP line."""
    batch = normalize_erp(spark, data_dir)
    return accuracy_metrics(batch).select("source_file", "source_row", "dif_abs", "acuracia")


def distinct_dates(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """The inventory dates an ERP batch carries (the dates it will replace in the history)."""
    return history.batch_dates(normalize_erp(spark, data_dir, as_of))


def anti_join_dates(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """History lines whose inventory date is not re-sent by the ERP batch."""
    return history.anti_join_dates(_history(spark, data_dir), normalize_erp(spark, data_dir, as_of))


def dedupe_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history line per (date, id, store, item): the latest load wins."""
    return history.dedupe_keep_latest(_history(spark, data_dir))


def last_months_by_clock(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """History lines dated on or after the run day minus 12 months (no upper bound)."""
    return cleaning.last_months_by_clock(_history(spark, data_dir), as_of)


def upsert_history(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """History and ERP batch by key; old keys absent from the batch survive."""
    batch, _ = normalize_frames(*_inputs(spark, data_dir), as_of, run_ts)
    return history.upsert_history(_history(spark, data_dir), batch)


def replace_history_dates(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """History without re-sent dates, plus the whole ERP batch."""
    batch, _ = normalize_frames(*_inputs(spark, data_dir), as_of, run_ts)
    return history.replace_history_dates(_history(spark, data_dir), batch)


def refresh_history_frame(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> Refresh:
    files, cells = _inputs(spark, data_dir)
    return refresh_frames(files, cells, _history(spark, data_dir), as_of, run_ts)


def merge_figures(r: Refresh, as_of: dt.date) -> DataFrame:
    """Line counts of every merge stage and the dates of the result, as one row.

    Each line's key is tagged with the stage that it comes from, and one aggregate over the keys
    counts them all, so history and sheets are read once. When no sheet is accepted there is no
    result.
    """
    dates = r.lines.select("dt_inventario").distinct().withColumn("resent", F.lit(True))
    resent = F.coalesce("resent", F.lit(False))
    old = r.history.select(*HISTORY_KEY).join(F.broadcast(dates), "dt_inventario", "left")
    tagged = old.select(*HISTORY_KEY, F.when(resent, "replaced").otherwise("kept").alias("stage"))
    tagged = tagged.unionByName(r.batch.select(*HISTORY_KEY, F.lit("batch").alias("stage")))
    stages = [F.count_if(F.col("stage") == s).alias(s) for s in ("batch", "kept", "replaced")]
    keys = tagged.groupBy(*HISTORY_KEY).agg(*stages)
    merged = F.col("batch") + F.col("kept") > 0
    recent = merged & F.coalesce(F.col("dt_inventario") >= F.lit(month_cutoff(as_of, cleaning.RETENTION_MONTHS)), F.lit(False))
    sheets = r.sheets.per_file.agg(F.count(F.lit(1)).alias("found"), F.count_if("accepted").alias("accepted"))
    counts = keys.agg(
        *(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("batch", "kept", "replaced")),
        F.count_if(merged).alias("keys"),
        F.count_if(recent).alias("recent"),
        F.min(F.when(recent, F.col("dt_inventario"))).alias("first"),
        F.max(F.when(recent, F.col("dt_inventario"))).alias("last"),
    )
    return counts.select("*", sheets.select("found").scalar().alias("found"), sheets.select("accepted").scalar().alias("accepted"))


def merge_audit_frame(figures: DataFrame) -> DataFrame:
    return figures.selectExpr(
        "batch AS batch_rows",
        "kept + replaced AS history_rows",
        "kept AS history_kept",
        "batch + kept - keys AS removed_dedup",
        "keys - recent AS removed_window",
        "if(accepted > 0, recent, 0L) AS final_rows",
    )


def run_summary_frame(figures: DataFrame) -> DataFrame:
    return figures.selectExpr(
        "found AS arquivos_encontrados",
        "accepted AS arquivos_processados",
        "if(accepted > 0, recent, 0L) AS linhas_finais",
        "if(accepted > 0, first, null) AS data_min",
        "if(accepted > 0, last, null) AS data_max",
    )


def merge_audit(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Row counts at each stage of the history merge, without writing anything."""
    return merge_audit_frame(merge_figures(refresh_history_frame(spark, data_dir, as_of), as_of))


def run_summary(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY) -> DataFrame:
    """Files found and processed, final rows and date range of a history refresh, without writing."""
    return run_summary_frame(merge_figures(refresh_history_frame(spark, data_dir, as_of), as_of))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ERP sheet: rows after the header as read, non-blank, and kept by the transform."""
    files, cells = _inputs(spark, data_dir)
    sheets = read_erp_sheets(files, cells)
    g = erp_grid(files, cells).filter(F.col("row_no") > grid.ERP_HEADER_ROW)
    counts = g.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(grid.non_blank_row("cells")).alias("non_blank_rows")
    )
    joined = sheets.per_file.select("file_id", "accepted").join(counts, "file_id", "left")
    raw = F.coalesce("raw_rows", F.lit(0))
    non_blank = F.coalesce("non_blank_rows", F.lit(0))
    return joined.select(
        "file_id",
        raw.cast("bigint").alias("raw_rows"),
        non_blank.cast("bigint").alias("non_blank_rows"),
        F.when(F.col("accepted"), non_blank).otherwise(F.lit(0)).cast("bigint").alias("transformed_rows"),
    )


# ---------------------------------------------------------------------------------------
# The older upsert job: pattern aliases, zero-defaulted quantities, inconsistency flag


def reconcile_sheets(files: DataFrame, cells: DataFrame) -> ErpSheets:
    """ERP sheets by the older job's names. It needs a file date that exists, and ERP and WMS quantities."""
    sheets = read_erp_sheets(files, cells, by_pattern=True)
    missing = F.filter("missing", lambda c: c != "qtd_dif")
    bad_date = filename_iso_error(F.col("file_name"))
    per_file = sheets.per_file.withColumns({"missing": missing, "bad_date": bad_date, "accepted": F.col("has_header") & (F.size(missing) == 0) & ~bad_date})
    return ErpSheets(per_file, sheets.rows)


def failed_reconcile_sheets(sheets: ErpSheets) -> DataFrame:
    """Sheets that the older job leaves out whole, with the reason."""
    found = failed_sheets(sheets).join(sheets.per_file.select("file_id", "bad_date"), "file_id")
    return found.select("file_id", "status", F.when(F.col("bad_date"), "invalid_file_date").otherwise(F.col("error")).alias("error"))


def reconcile_batch(sheets: ErpSheets, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Batch lines of the older job."""
    text = canonical_text_rows(sheets, only_accepted=True)
    erp_q = parse_number_or_zero("qtd_erp")
    wms_q = parse_number_or_zero("qtd_wms")
    computed = wms_q - erp_q
    reported = decimal_literal(strip_text("qtd_dif"))
    return text.select(
        filename_date_iso(F.col("file_name"), as_of).alias("dt_inventario"),
        "id",
        "item_id",
        "descricao",
        "status",
        erp_q.alias("qtd_erp"),
        wms_q.alias("qtd_wms"),
        computed.alias("qtd_dif"),
        decimal_literal(strip_text("valor_dif")).alias("valor_dif"),
        "motivo",
        filename_store(F.col("file_name"), any_case=False).alias("loja"),
        F.lit(run_ts).cast("timestamp_ntz").alias("ingestion_ts"),
        differs_at_cents(reported, computed).alias("flag_inconsistencia"),
        "modified_at",
        "source_file",
        "source_row",
    )


def reconcile_frames(sheets: ErpSheets, previous: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Upsert by key (old keys survive), then the clock window and the accuracy metrics."""
    batch = reconcile_batch(sheets, as_of, run_ts)
    cols = HISTORY_COLUMNS + ["flag_inconsistencia"] + TIE_BREAK_COLUMNS
    old = history.with_tie_break_columns(
        previous.select(*HISTORY_COLUMNS).withColumn("flag_inconsistencia", F.lit(None).cast("boolean"))
    )
    union = old.select(*cols).unionByName(batch.select(*cols))
    deduped = history.dedupe_keep_latest(union, HISTORY_KEY, "ingestion_ts", TIE_BREAK_COLUMNS)
    windowed = cleaning.last_months_by_clock(deduped, as_of)
    return accuracy_metrics(windowed).select(*HISTORY_COLUMNS, "flag_inconsistencia", *METRIC_COLUMNS)


def reconcile_upsert(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DAY, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return reconcile_frames(reconcile_sheets(*_inputs(spark, data_dir)), _history(spark, data_dir), as_of, run_ts)
