"""Sheets that arrive in parts, refused empty outputs, and results that no cluster size changes."""

import datetime as dt
import glob
import os

import pytest
from stocktake.plans import counts, publish, streams
from stocktake.plans.params import RUN_DAY, RUN_TS
from stocktake.sources.history import HISTORY_SCHEMA, read_history
from stocktake.sources.manifest import ERP_FOLDER, GSHEET_MIME
from stocktake.sources.tables import COUNT_LINE_FIELDS
from stocktake.streaming.erp_refresh import start_erp_refresh
from tests.compare import assert_same_rows, rows_of_spark


def test_refresh_stream_equals_one_refresh(spark, small_dir, tmp_path):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    source = tmp_path / "source"
    source.mkdir()

    def listing():
        return spark.read.parquet(f"{small_dir}/landing_files.parquet")

    history = spark.read.parquet(f"{small_dir}/inventory_history.parquet")
    # header and data rows of one sheet, and sheets of one date, land in different files
    for i, part in enumerate(cells.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
        os.rename(glob.glob(f"{tmp_path}/part-{i}/part-*.parquet")[0], source / f"{i}.parquet")
        if i != 1:  # the second run starts from the checkpoint of the first
            start_erp_refresh(spark, listing, str(source), str(tmp_path / "history"), history, str(tmp_path / "ckpt"), RUN_DAY, RUN_TS, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(rows_of_spark(read_history(spark, str(tmp_path / "history"))), rows_of_spark(publish.refresh_history(spark, small_dir)))


def test_stream_keeps_cells_of_unlisted_files(spark, small_dir, tmp_path):
    cells = spark.read.parquet(f"{small_dir}/sheet_cells.parquet")
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet")
    history = spark.read.parquet(f"{small_dir}/inventory_history.parquet")
    late = files.where("folder = 'erp'").agg({"file_id": "min"}).first()[0]
    source = tmp_path / "source"
    source.mkdir()
    for i, part in enumerate((cells.where(f"file_id = '{late}'"), cells.where(f"file_id != '{late}'"))):
        part.coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
        os.rename(glob.glob(f"{tmp_path}/part-{i}/part-*.parquet")[0], source / f"{i}.parquet")
        # the first batch brings the cells of a file that is listed before the second one
        listed = files if i else files.where(f"file_id != '{late}'")
        start_erp_refresh(spark, lambda: listed, str(source), str(tmp_path / "history"), history, str(tmp_path / "ckpt"), RUN_DAY, RUN_TS).awaitTermination()
    assert_same_rows(rows_of_spark(read_history(spark, str(tmp_path / "history"))), rows_of_spark(publish.refresh_history(spark, small_dir)))


def test_count_stream_reads_a_table_of_part_files(spark, tmp_path):
    # count lines made up for the test
    lines = [("f", n, "A1", "R1", f"i{n}", "x", "1", "2", "1", "", "", "ana", f"{n:02d}/03/2024 10:00:00") for n in range(1, 13)]
    names = "file_id string, line_no long, " + ", ".join(f"{c} string" for c in COUNT_LINE_FIELDS)
    spark.createDataFrame(lines, names).repartition(3, "line_no").write.parquet(f"{tmp_path}/count_lines.parquet")
    got = rows_of_spark(streams.stream_count_ingest(spark, str(tmp_path)))
    assert len(got) == 12
    assert_same_rows(got, rows_of_spark(counts.clean_inventory(spark, str(tmp_path))))


def test_refresh_stream_reads_tables_of_part_files(spark, tmp_path):
    # two sheets made up for the test
    day = dt.datetime(2025, 7, 2)
    files = [(f"f{k}", ERP_FOLDER, f"loja-ab 0{k}0725", GSHEET_MIME, 1, day) for k in (1, 2)]
    head = ["id", "item", "qtd_erp", "qtd_wms", "qtd_dif"]
    cells = [(f"f{k}", row, [["title"], head, ["1", "10", "3", "2", "-1"], ["2", "11", "1", "1", "0"]][row]) for k in (1, 2) for row in range(4)]
    listing = spark.createDataFrame(files, "file_id string, folder string, file_name string, mime_type string, size_bytes long, modified_at timestamp_ntz")
    grid = spark.createDataFrame(cells, "file_id string, row_no long, cells array<string>")
    for name, table in (("landing_files", listing), ("sheet_cells", grid), ("inventory_history", spark.createDataFrame([], HISTORY_SCHEMA))):
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = rows_of_spark(streams.stream_erp_refresh(spark, str(tmp_path)))
    assert len(got) == 4
    assert_same_rows(got, rows_of_spark(publish.refresh_history(spark, str(tmp_path))))


def test_sketches_count_empty_texts(spark, tmp_path):
    columns = ["file_id", "line_no", *counts.COUNT_LINE_FIELDS]
    rows = [("f", n, *[v] * len(counts.COUNT_LINE_FIELDS)) for n, v in enumerate(["", "a", "b", "a", None])]
    spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in columns)).write.parquet(str(tmp_path / "count_lines.parquet"))
    assert {r["distinct_approx"] for r in counts.column_profile_approx(spark, str(tmp_path)).collect()} == {3.0}


def test_failed_run_names_every_workbook(spark, tmp_path):
    failures = spark.createDataFrame([(f"file{k}", "no header") for k in range(50)], "file_id string, error string")
    with pytest.raises(counts.UnreadableFilesError, match="50 workbooks") as stopped:
        counts.refuse_failures(failures)
    assert spark.read.parquet(str(stopped.value).rsplit(" ", 1)[1]).count() == 50
