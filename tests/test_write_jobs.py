"""Writing jobs: round trips, snapshot switching, refusal to write nothing, restarts."""

import glob
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from stocktake.plans import counts, erp, publish, expected_sql as R, streams
from stocktake.plans.params import RERUN_TS, RUN_DAY, RUN_TS
from stocktake.sources.history import read_history
from stocktake.streaming.count_ingest import read_counts, start_count_ingest
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_write_csv_round_trip(spark, small_dir):
    got = publish.write_csv(spark, small_dir)
    want = counts.consolidate_counts(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_write_history_equals_expected_sql(spark, small_dir):
    got = publish.write_history(spark, small_dir)
    want = rows_of_duck(duck(small_dir), R.REFRESH_HISTORY_SQL)
    assert_same_rows(rows_of_spark(got), want)


def test_history_snapshot_is_partitioned_by_date(spark, small_dir):
    root = tempfile.mkdtemp(prefix="hist-root-")
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    prev = spark.read.parquet(f"{small_dir}/inventory_history.parquet")
    run = publish.run_refresh(files, cells, prev, root, RUN_DAY, RUN_TS)
    assert glob.glob(f"{run.path('history')}/dt_inventario=*")
    audit = run.read("merge_audit").first()
    assert audit.final_rows == audit.batch_rows + audit.history_kept - audit.removed_dedup - audit.removed_window
    assert audit.final_rows == read_history(spark, root).count()


def test_refresh_without_valid_sheet_leaves_history(spark, small_dir):
    root = tempfile.mkdtemp(prefix="hist-root-")
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet").filter(F.col("folder") != "erp")
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    prev = spark.read.parquet(f"{small_dir}/inventory_history.parquet")
    run = publish.run_refresh(files, cells, prev, root, RUN_DAY, RUN_TS)
    assert "history" not in run and read_history(spark, root).count() == 0
    s = erp.run_summary_frame(erp.merge_figures(erp.refresh_frames(files, cells, prev, RUN_DAY, RUN_TS), RUN_DAY)).first()
    assert s.arquivos_processados == 0 and s.linhas_finais == 0 and s.data_min is None


def test_rerun_changes_only_batch_load_times(spark, small_dir):
    first = publish.refresh_history(spark, small_dir)
    second = publish.rerun_refresh_history(spark, small_dir)
    shifted = first.withColumn(
        "ingestion_ts",
        F.when(F.col("ingestion_ts") == F.lit(RUN_TS), F.lit(RERUN_TS)).otherwise(F.col("ingestion_ts")),
    )
    assert_same_rows(rows_of_spark(second), rows_of_spark(shifted))


def test_publish_table_stamps_run_time(spark, small_dir):
    got = publish.publish_table(spark, small_dir)
    stamps = {r[0] for r in got.select("_last_pipeline_update").distinct().collect()}
    assert stamps == {RUN_TS.strftime("%Y-%m-%d %H:%M:%S")}
    assert got.count() == counts.consolidate_counts(spark, small_dir).count()


def test_stream_count_ingest_equals_batch(spark, small_dir):
    got = streams.stream_count_ingest(spark, small_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(counts.clean_inventory(spark, small_dir)))


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    lines = spark.read.parquet(f"{small_dir}/count_lines.parquet")
    parts = lines.randomSplit([1.0, 1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{work}/staging-{i}")
        os.rename(glob.glob(f"{work}/staging-{i}/part-*.parquet")[0], f"{work}/p{i}.parquet")
    os.makedirs(source)
    for i in range(2):
        os.rename(f"{work}/p{i}.parquet", f"{source}/p{i}.parquet")
    q = start_count_ingest(spark, source, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{work}/staging-{i}")
        os.rename(glob.glob(f"{work}/staging-{i}/part-*.parquet")[0], f"{source}/p{i}.parquet")
    q = start_count_ingest(spark, source, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = read_counts(spark, f"{work}/sink")
    assert_same_rows(rows_of_spark(got), rows_of_spark(counts.clean_inventory(spark, small_dir)))


NS = "{urn:schemas-microsoft-com:office:spreadsheet}"


def _grid_by_elementtree(content):
    try:
        root = ET.fromstring(content.lstrip("﻿").encode())
    except ET.ParseError:
        return None
    ws = root.find(NS + "Worksheet")
    table = ws.find(NS + "Table") if ws is not None else None
    out = []
    for row in table.findall(NS + "Row") if table is not None else []:
        cells = []
        for c in row.findall(NS + "Cell"):
            idx = c.get(NS + "Index")
            if idx:
                cells += [None] * (int(idx) - 1 - len(cells))
            d = c.find(NS + "Data")
            t = None if d is None else d.text
            cells.append(t if t else None)
        out.append(cells)
    return out


# Made-up documents for the test: index jumps, blank-only and entity text, an empty
# cell, a second worksheet, and a truncated document.
CRAFTED = [
    ("a", '﻿<?xml version="1.0"?><s:Workbook xmlns:s="urn:schemas-microsoft-com:office:spreadsheet"><s:Worksheet><s:Table>'
     '<s:Row><s:Cell s:MergeAcross="3"><s:Data s:Type="String">Título</s:Data></s:Cell></s:Row>'
     '<s:Row><s:Cell><s:Data s:Type="String">  a &amp;amp; b  </s:Data></s:Cell><s:Cell s:Index="4"><s:Data s:Type="String">x</s:Data></s:Cell>'
     '<s:Cell><s:Data s:Type="String"/></s:Cell><s:Cell/><s:Cell><s:Data s:Type="String">   </s:Data></s:Cell></s:Row><s:Row/>'
     '</s:Table></s:Worksheet><s:Worksheet><s:Table><s:Row><s:Cell><s:Data>other</s:Data></s:Cell></s:Row></s:Table></s:Worksheet></s:Workbook>'),
    ("b", '<?xml version="1.0"?><s:Workbook xmlns:s="urn:schemas-microsoft-com:office:spreadsheet"><s:Worksheet><s:Table><s:Row><s:Cell><s:Data>cut'),
]


def test_written_audit_equals_stage_counts(spark, small_dir):
    root = tempfile.mkdtemp(prefix="hist-root-")
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    prev = spark.read.parquet(f"{small_dir}/inventory_history.parquet")
    run = publish.run_refresh(files, cells, prev, root, RUN_DAY, RUN_TS)
    for _ in range(2):  # the second run only changes the batch's dates
        figures = erp.merge_figures(erp.refresh_frames(files, cells, prev, RUN_DAY, RUN_TS), RUN_DAY)
        assert run.read("merge_audit").first() == erp.merge_audit_frame(figures).first()
        assert run.read("run_summary").first() == erp.run_summary_frame(figures).first()
        assert run.read("run_summary").first().linhas_finais == read_history(spark, root).count() > 0
        prev = read_history(spark, root)
        before = {f for f in prev.inputFiles()}
        run = publish.run_refresh(files, cells, prev, root, RUN_DAY, RERUN_TS)
    assert before & set(read_history(spark, root).inputFiles())
    assert run.read("dashboard").count() == read_history(spark, root).count()
    failed = {r.file_id: r.error for r in run.read("failed_sheets").collect()}
    assert all(e.startswith("missing_columns: qtd_") or e == "no_header" for e in failed.values())


def test_read_folder_manifest_lists_one_folder(spark):
    from stocktake.sources.manifest import classify_files, read_folder_manifest

    folder = tempfile.mkdtemp(prefix="landing-")
    # made-up file names and contents for the test
    for name, data in [("Contagem031125.xlsx", b"PK"), ("a b+c.XLSX", b"PK"), ("notes.pdf", b"%PDF"), ("empty.xls", b"")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "inner.xlsx"), "wb") as fh:
        fh.write(b"PK")
    listed = read_folder_manifest(spark, folder)
    names = {r.file_name: r.size_bytes for r in listed.collect()}
    assert names == {"Contagem031125.xlsx": 2, "a b+c.XLSX": 2, "notes.pdf": 4}
    kinds = {r.file_id.rsplit("/", 1)[-1]: r.kind for r in classify_files(listed).collect()}
    assert kinds["notes.pdf"] == "unknown" and kinds["Contagem031125.xlsx"] == "xlsx"


def test_history_csv_missing_is_empty_and_garbage_fails(spark):
    from stocktake.sources.history import HISTORY_SCHEMA, read_history_csv

    folder = tempfile.mkdtemp(prefix="hist-csv-")
    missing = read_history_csv(spark, os.path.join(folder, "absent"))
    assert missing.count() == 0 and missing.schema == HISTORY_SCHEMA
    bad = os.path.join(folder, "bad")
    os.makedirs(bad)
    # a made-up, corrupted export for the test
    with open(os.path.join(bad, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("dt_inventario,id\nnot-a-date,1\n")
    with pytest.raises(Exception):
        read_history_csv(spark, bad).collect()


def test_older_upsert_names_the_sheets_it_leaves_out(spark, mid_dir):
    tables = [spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("landing_files", "sheet_cells", "inventory_history")]
    run = publish.run_reconcile(*tables, tempfile.mkdtemp(prefix="reconciled-"), RUN_DAY, RUN_TS)
    failed = {r.file_id: r.error for r in run.read("failed_sheets").collect()}
    names = {r.file_id: r.file_name for r in tables[0].collect()}
    for file_id, error in failed.items():
        assert error in ("no_header", "invalid_file_date", *(f"missing_columns: {c}" for c in ("qtd_erp", "qtd_wms", "qtd_erp, qtd_wms"))), names[file_id]


def test_replaced_dates_are_saved_and_others_keep_their_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="replaced-")
    history, batch = spark.read.parquet(f"{small_dir}/inventory_history.parquet"), erp.normalize_erp(spark, small_dir)
    assert_same_rows(rows_of_spark(publish.run_replace_dates(batch, history, root)), rows_of_spark(erp.replace_history_dates(spark, small_dir)))
    before = read_history(spark, root)
    day = batch.agg(F.min("dt_inventario")).first()[0]
    again = publish.run_replace_dates(batch.where(F.col("dt_inventario") == day).limit(1), history, root)
    assert again.where(F.col("dt_inventario") == day).count() == 1
    assert_same_rows(rows_of_spark(again.where(F.col("dt_inventario") != day)), rows_of_spark(before.where(F.col("dt_inventario") != day)))
    assert len(set(before.inputFiles()) - set(again.inputFiles())) <= 8
