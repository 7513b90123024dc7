"""Jobs that write: the count table, the history refresh, and what is kept beside them.

Each run writes its tables, the files it had to leave out and its counts to one release and
shows them together, so a stopped run leaves the previous release whole and running it again
gives the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.functions.dates import month_cutoff_date
from stocktake.operators import cleaning, history, sinks
from stocktake.operators.changes import apply_changes, line_changes
from stocktake.operators.history import HISTORY_KEY
from stocktake.operators.reconcile import accuracy_metrics
from stocktake.plans import counts, erp
from stocktake.plans.params import RERUN_TS, RUN_DAY, RUN_TS
from stocktake.sources.history import HISTORY, read_history
from stocktake.sources.releases import EmptyOutputError, Release
from stocktake.sources.tables import COUNT_LINES, INVENTORY_HISTORY, LANDING_FILES, SHEET_CELLS, read_table
from stocktake.sources.workspace import new_run_dir

FAILED_SHEETS, FAILED_FILES, DASHBOARD = "failed_sheets", "failed_files", "dashboard"
COUNT_AUDIT, MERGE_AUDIT, RUN_SUMMARY = "count_audit", "merge_audit", "run_summary"
COUNTS, COUNTS_CSV = "counts", "counts_csv"
LINES, CHANGES = "published_lines", "changes"
#: What a published line says beside its key; load times and derived metrics are no news.
LINE_VALUES = ["descricao", "status", "qtd_erp", "qtd_wms", "qtd_dif", "valor_dif", "motivo"]


# ---------------------------------------------------------------------------------------
# History refresh


def write_refresh(release: Release, files: DataFrame, cells: DataFrame, previous: DataFrame, as_of: dt.date, run_ts: dt.datetime) -> bool:
    """Refresh a release's history from ERP sheets; false if no sheet is valid, which leaves it as it is.

    A re-sent date is replaced for every store, so a history that earlier refreshes wrote only
    changes on the batch's dates: those are written, expired ones leave, and all others keep
    their files unread. ``previous`` is merged line by line where there is no such history yet.
    The release also gets the sheets left out, the run summary and the merge audit.
    """
    sheets = erp.read_erp_sheets(files, cells)
    release.write(FAILED_SHEETS, erp.failed_sheets(sheets))
    found, valid = sheets.per_file.agg(F.count(F.lit(1)), F.count_if("accepted")).first()
    if not valid:
        return False
    cutoff = month_cutoff_date(as_of, cleaning.RETENTION_MONTHS)
    if HISTORY in release:
        batch, _ = erp.normalize_frames(files, cells, as_of, run_ts, sheets)
        resent = {str(r["dt_inventario"]): r["lines"] for r in erp.sheet_lines(sheets, as_of).groupBy("dt_inventario").agg(F.sum("lines").alias("lines")).collect()}
        old = release.day_counts(HISTORY)
        kept = {day: count for day, count in old.items() if day not in resent}
        old_rows, kept_rows = sum(old.values()), sum(kept.values())
        expired = sum(count for day, count in kept.items() if day < cutoff.isoformat())
        if any(day < cutoff.isoformat() for day in resent):
            expired += batch.where(F.col("dt_inventario") < F.lit(cutoff)).select(*erp.HISTORY_KEY).distinct().count()
        merged = history.dedupe_keep_latest(batch, erp.HISTORY_KEY, "ingestion_ts", erp.TIE_BREAK_COLUMNS)
        result = accuracy_metrics(cleaning.last_months_by_clock(merged, as_of)).select(*erp.HISTORY_COLUMNS, *erp.METRIC_COLUMNS)
        batch_rows = sum(resent.values())
    else:
        r = erp.refresh_frames(files, cells, previous, as_of, run_ts, sheets=sheets)
        old_rows, kept_rows = previous.count(), r.kept.count()
        expired = r.union.where(F.col("dt_inventario") < F.lit(cutoff)).select(*erp.HISTORY_KEY).distinct().count()
        batch_rows = r.lines.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
        result = r.result
    release.write_days(HISTORY, result, "dt_inventario", ["loja", "item_id"], others=True, since=cutoff)
    days = release.day_counts(HISTORY)
    final = sum(days.values())
    if not final:
        raise EmptyOutputError(f"refusing to replace the history in {release.root} with an empty result")
    first, last = (dt.date.fromisoformat(pick(days)) for pick in (min, max))
    spark = files.sparkSession
    release.write(RUN_SUMMARY, spark.createDataFrame([(found, valid, final, first, last)], "arquivos_encontrados bigint, arquivos_processados bigint, linhas_finais bigint, data_min date, data_max date"))
    release.write(
        MERGE_AUDIT,
        spark.createDataFrame(
            [(batch_rows, old_rows, kept_rows, batch_rows + kept_rows - expired - final, expired, final)],
            "batch_rows bigint, history_rows bigint, history_kept bigint, removed_dedup bigint, removed_window bigint, final_rows bigint",
        ),
    )
    return True


def run_refresh(files: DataFrame, cells: DataFrame, previous: DataFrame, root: str, as_of: dt.date, run_ts: dt.datetime) -> Release:
    """Refresh the history under ``root`` (see :func:`write_refresh`) and publish it for dashboards."""
    release = Release(files.sparkSession, root)
    if write_refresh(release, files, cells, previous, as_of, run_ts):
        release.write(DASHBOARD, sinks.stamped(release.read(HISTORY), run_ts))
    release.commit()
    return release


def _refresh_once(spark: SparkSession, data_dir: str, root: str, run_ts: dt.datetime) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, SHEET_CELLS, INVENTORY_HISTORY))
    run_refresh(*tables, root, RUN_DAY, run_ts)
    return read_history(spark, root)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the kept history from the ERP sheets and return the new current history."""
    return _refresh_once(spark, data_dir, new_run_dir(spark, "history"), RUN_TS)


def write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed history as read back from its folders by date."""
    return refresh_history(spark, data_dir)


def rerun_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second refresh over the first one's output: only the batch's load times change."""
    root = new_run_dir(spark, "history")
    _refresh_once(spark, data_dir, root, RUN_TS)
    return _refresh_once(spark, data_dir, root, RERUN_TS)


def publish_changes(changes: DataFrame, root: str) -> DataFrame:
    """Bring the published lines under ``root`` up to date from ``changes`` alone, and store both in one release.

    Only the days with a change are read and written again. Publishing the same changes twice leaves
    the lines as after once.
    """
    release = Release(changes.sparkSession, root)
    stored = release.write(CHANGES, changes)
    days = stored.select("dt_inventario").distinct()
    touched = release.read(LINES).join(F.broadcast(days), "dt_inventario", "left_semi").select(*HISTORY_KEY, *LINE_VALUES)
    # a row for each day
    emptied = [r[0].isoformat() for r in days.collect()]
    release.write_days(LINES, apply_changes(touched, stored, HISTORY_KEY), "dt_inventario", ["loja", "item_id"], others=True, emptied=emptied)
    release.commit()
    return stored


def run_history_changes(files: DataFrame, cells: DataFrame, previous: DataFrame, root: str, as_of: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The lines that a refresh of ``previous`` inserts, updates or deletes, published under ``root``.

    A root without published lines starts with those of ``previous``. Without a valid sheet nothing changes.
    """
    release = Release(files.sparkSession, root)
    if LINES not in release:
        lines = history.dedupe_keep_latest(previous.select(*erp.HISTORY_COLUMNS)).select(*HISTORY_KEY, *LINE_VALUES)
        release.write_days(LINES, lines, "dt_inventario", ["loja", "item_id"])
        release.commit()
    r = erp.refresh_frames(files, cells, previous, as_of, run_ts)
    changes = line_changes(previous, r.result, HISTORY_KEY, LINE_VALUES, "ingestion_ts")
    return publish_changes(changes.where(r.sheets.per_file.where("accepted").exists()), root)


def history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh inserts, updates and deletes in the history, applied to its published lines."""
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, SHEET_CELLS, INVENTORY_HISTORY))
    return run_history_changes(*tables, new_run_dir(spark, "changes"), RUN_DAY, RUN_TS)


def run_replace_dates(batch: DataFrame, previous: DataFrame, root: str) -> DataFrame:
    """Save a history in which the batch's dates hold exactly the batch's lines. Other dates keep their files.

    ``previous`` is the history to start from if ``root`` has none yet.
    """
    release = Release(batch.sparkSession, root)
    lines = batch.select(*erp.HISTORY_COLUMNS) if HISTORY in release else history.replace_history_dates(previous, batch)
    release.write_days(HISTORY, lines, "dt_inventario", ["loja", "item_id"], others=True)
    if not release.day_counts(HISTORY):
        raise EmptyOutputError(f"refusing to replace the history in {root} with an empty result")
    release.commit()
    return release.read(HISTORY)


def replace_history_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the history without re-sent dates, plus the whole ERP batch, and return it."""
    return run_replace_dates(erp.normalize_erp(spark, data_dir), read_table(spark, data_dir, INVENTORY_HISTORY), new_run_dir(spark, "replaced"))


def normalize_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical lines of every accepted ERP sheet. Rejected ones are stored with the columns they lack."""
    files, cells = read_table(spark, data_dir, LANDING_FILES), read_table(spark, data_dir, SHEET_CELLS)
    batch, sheets = erp.normalize_frames(files, cells, RUN_DAY, RUN_TS)
    release = Release(spark, new_run_dir(spark, "erp-lines"))
    release.write(FAILED_SHEETS, erp.failed_sheets(sheets))
    release.commit()
    return batch.select(*erp.NORMALIZED_COLUMNS)


def run_reconcile(files: DataFrame, cells: DataFrame, previous: DataFrame, root: str, as_of: dt.date, run_ts: dt.datetime) -> Release:
    """The older upsert job: its result becomes the next history, with the sheets that it left out beside it."""
    sheets = erp.reconcile_sheets(files, cells)
    release = Release(files.sparkSession, root)
    release.write(FAILED_SHEETS, erp.failed_reconcile_sheets(sheets))
    release.write_days(HISTORY, erp.reconcile_frames(sheets, previous, as_of, run_ts), "dt_inventario", ["loja", "item_id"])
    if not release.day_counts(HISTORY):
        raise EmptyOutputError(f"refusing to replace the history in {root} with an empty result")
    release.commit()
    return release


def reconcile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ERP sheets into the history the older way and return the saved history."""
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, SHEET_CELLS, INVENTORY_HISTORY))
    return run_reconcile(*tables, new_run_dir(spark, "reconciled"), RUN_DAY, RUN_TS).read(HISTORY)


# ---------------------------------------------------------------------------------------
# Count table


CONSOLIDATED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("almox", T.StringType()),
        T.StructField("endereco", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("descricao", T.StringType()),
        T.StructField("qtd_wms", T.DoubleType()),
        T.StructField("qtd_fisico", T.DoubleType()),
        T.StructField("qtd_dif", T.DoubleType()),
        T.StructField("lote", T.StringType()),
        T.StructField("situacao", T.StringType()),
        T.StructField("colaborador", T.StringType()),
        T.StructField("data_contagem", T.TimestampNTZType()),
        T.StructField("data_contagem_raw", T.StringType()),
    ]
)


def export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table with export-safe cells."""
    return sinks.export_values(counts.consolidate_counts(spark, data_dir))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count table as a CSV snapshot and read the current CSV back."""
    root = new_run_dir(spark, "counts-csv")
    sinks.write_csv(counts.consolidate_counts(spark, data_dir), root)
    return sinks.read_csv_table(spark, root, CONSOLIDATED_SCHEMA)


def publish_table(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Replace the dashboard table with the exported count rows and read it back."""
    root = new_run_dir(spark, "dashboard")
    sinks.publish_table(counts.consolidate_counts(spark, data_dir), root, run_ts)
    schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "data_contagem" else f.dataType) for f in CONSOLIDATED_SCHEMA]
        + [T.StructField("_last_pipeline_update", T.StringType())]
    )
    return sinks.read_table_root(spark, root, schema)


def write_counts(release: Release, raw: DataFrame, failed: DataFrame) -> DataFrame:
    """Clean raw count rows into a release, with the funnel of row counts and the files left out."""
    release.write(FAILED_FILES, failed)
    table, funnel = cleaning.audited_counts(raw, key=("source_file", "source_row"))
    release.write(COUNT_AUDIT, funnel)
    return release.write(COUNTS, table, filled=True)


def run_counts(raw: DataFrame, failed: DataFrame, root: str, run_ts: dt.datetime, release: Release | None = None) -> Release:
    """The count run: clean, write the table as Parquet and CSV, and publish it with its run time.

    ``release`` is one under ``root`` that already holds other tables of the run.
    """
    release = release or Release(raw.sparkSession, root)
    table = write_counts(release, raw, failed)
    first = table.columns[0]
    release.write(COUNTS_CSV, table.withColumnRenamed(first, sinks.BOM + first), csv=(sinks.CSV_WRITE_OPTIONS, sinks.CSV_READ_OPTIONS))
    release.write(DASHBOARD, sinks.stamped(table, run_ts))
    release.commit()
    return release


def run_consolidate_counts(files: DataFrame, lines: DataFrame, cells: DataFrame, root: str, run_ts: dt.datetime, on_error: str = "skip") -> Release:
    """The count run over every usable count file.

    Workbooks whose header is not found are set aside and named (``on_error='skip'``) or
    stop the run before anything is written (``'fail'``).
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    failed = counts.header_failures(counts.workbook_grid(files, cells))
    if on_error == "fail":
        counts.refuse_failures(failed)
    return run_counts(counts.consolidate_frames(files, lines, cells), failed, root, run_ts)


def consolidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard count table of every usable count file, as its run has stored it."""
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, COUNT_LINES, SHEET_CELLS))
    return run_consolidate_counts(*tables, new_run_dir(spark, "counts"), RUN_TS).read(COUNTS)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines typed and windowed, with the funnel of row counts stored beside."""
    table, funnel = cleaning.audited_counts(read_table(spark, data_dir, COUNT_LINES))
    release = Release(spark, new_run_dir(spark, "count-audit"))
    release.write(COUNT_AUDIT, funnel)
    release.commit()
    return table


def quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines whose count time does not parse, stored in a table of their own for correction."""
    release = Release(spark, new_run_dir(spark, "bad-dates"))
    bad = release.write("bad_dates", counts.quarantine_bad_dates(spark, data_dir))
    release.commit()
    return bad


# ---------------------------------------------------------------------------------------
# Both at once


def run_nightly(files: DataFrame, lines: DataFrame, cells: DataFrame, previous: DataFrame, root: str, as_of: dt.date, run_ts: dt.datetime) -> Release:
    """The count table and the refreshed history as one release, with every file that failed.

    Readers see the tables of one night, never a mix of two. Without a valid sheet the history stays
    as it was.
    """
    spark = files.sparkSession
    release = Release(spark, root)
    if not write_refresh(release, files, cells, previous, as_of, run_ts) and HISTORY not in release:
        release.write_days(HISTORY, previous, "dt_inventario", ["loja", "item_id"])
    failed = counts.header_failures(counts.workbook_grid(files, cells))
    write_counts(release, counts.consolidate_frames(files, lines, cells), failed.unionByName(release.read(FAILED_SHEETS)))
    release.commit()
    return release


def nightly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly release and describe its tables as read back: lines, first and last day."""
    tables = (read_table(spark, data_dir, name) for name in (LANDING_FILES, COUNT_LINES, SHEET_CELLS, INVENTORY_HISTORY))
    release = run_nightly(*tables, new_run_dir(spark, "nightly"), RUN_DAY, RUN_TS)

    def described(table: str, day: str | None) -> DataFrame:
        days = F.to_date(day) if day else F.lit(None).cast("date")
        return release.read(table).agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("lines"), F.min(days).alias("first_date"), F.max(days).alias("last_date"))

    return described(COUNTS, "data_contagem").unionByName(described(HISTORY, "dt_inventario")).unionByName(described(FAILED_FILES, None))
