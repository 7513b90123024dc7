"""Header, quarantine and export jobs against plain Python over the same small tables."""

import math
import os
import re
import unicodedata
from collections import Counter

import duckdb
import pytest

from stocktake.plans import counts, erp, publish
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark

NATIVE = "application/vnd.google-apps.spreadsheet"
QUANTITIES = ["qtd_erp", "qtd_wms", "qtd_dif"]
OPTIONAL = ["valor_dif", "status", "descricao", "motivo"]
ERP_LAYOUT = ["id", "item_id", "descricao", "status", *QUANTITIES, "valor_dif", "motivo"]
KNOWN = {"item", "almox", "endereco", "descricao", "qtd_wms", "qtd_fisico", "qtd_dif", "data_contagem", "qtd_erp", "valor_dif", "status", "motivo", "id"}
PATTERNS = [
    ("qtd._erp?", "qtd_erp"),
    ("qtd._wms?", "qtd_wms"),
    ("qtd._dif.?", "qtd_dif"),
    ("valor_dif.?", "valor_dif"),
    ("status", "status"),
    ("id", "id"),
    ("item", "item_id"),
    ("descrição|descricao", "descricao"),
    ("motivo", "motivo"),
]


def _ascii(text):
    return unicodedata.normalize("NFKD", text.strip().lower()).encode("ascii", "ignore").decode()


def _slug(text):
    return re.sub("[^a-z0-9]+", "_", _ascii(text)).strip("_")


def _name(text):
    slug = _slug(text)
    return "item_id" if slug == "item" else slug


class Sheets:
    """Grids of count workbooks and ERP sheets, with the header of each that has one."""

    def __init__(self, data_dir):
        self.dir = data_dir
        self.grids, self.layout, self.header_row = {}, {}, {}
        rows = duckdb.sql(
            f"""SELECT file_id, l.folder, row_no, cells FROM '{data_dir}/sheet_cells.parquet'
                JOIN '{data_dir}/landing_files.parquet' l USING (file_id)
                WHERE l.folder = 'contagens' OR (l.folder = 'erp' AND l.mime_type = '{NATIVE}')"""
        ).fetchall()
        for file_id, folder, row_no, cells in rows:
            self.grids.setdefault(file_id, {})[row_no] = list(cells or [])
            self.layout[file_id] = "erp" if folder == "erp" else "count"
        for file_id, grid in self.grids.items():
            found = (1 if 1 in grid else None) if self.layout[file_id] == "erp" else brute.find_header(grid)
            if found is not None:
                self.header_row[file_id] = found

    def headers(self):
        return {f: self.grids[f][r] for f, r in self.header_row.items()}

    def names(self):
        """For each file its canonical names and the positions that have them."""
        out = {}
        for file_id, header in self.headers().items():
            out[file_id] = {}
            for at, text in enumerate(header):
                if text and _name(text):
                    out[file_id].setdefault(_name(text), []).append(at)
        return out

    def cells(self):
        for file_id, header in self.headers().items():
            for row_no, row in self.grids[file_id].items():
                if row_no > self.header_row[file_id]:
                    for at in range(max(len(header), len(row))):
                        yield file_id, row_no, at, (header[at] or None) if at < len(header) else None, row[at] if at < len(row) else None


@pytest.fixture(scope="module")
def sheets(small_dir):
    return Sheets(small_dir)


def _check(df, want):
    assert want
    assert_same_rows(rows_of_spark(df), [tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in want])


def test_skip_unusable_files(spark, sheets):
    listed = duckdb.sql(f"SELECT file_id, file_name, mime_type FROM '{sheets.dir}/landing_files.parquet' WHERE folder = 'contagens'").fetchall()
    lines = Counter()
    for file_id, _, *fields in duckdb.sql(f"SELECT * FROM '{sheets.dir}/count_lines.parquet'").fetchall():
        lines[file_id] += any(v is not None for v in fields)
    want = []
    for file_id, name, mime in listed:
        if mime == NATIVE:
            kind, rows = "gsheet", lines[file_id]
        elif (name or "").lower().endswith(".xlsx") and file_id in sheets.header_row:
            below = [row for at, row in sheets.grids[file_id].items() if at > sheets.header_row[file_id]]
            kind, rows = "xlsx", sum(any(v is not None for v in row) for row in below)
        else:
            continue
        if rows:
            want.append((file_id, kind, rows))
    _check(counts.skip_unusable_files(spark, sheets.dir), want)


def test_export_values(spark, small_dir):
    def exported(value):
        if hasattr(value, "strftime"):
            return value.strftime("%Y-%m-%d %H:%M:%S")
        return None if isinstance(value, float) and not math.isfinite(value) else value

    want = [tuple(map(exported, row)) for row in rows_of_spark(counts.consolidate_counts(spark, small_dir))]
    _check(publish.export_values(spark, small_dir), want)


def test_sheets_cover_both_layouts(sheets):
    assert {sheets.layout[f] for f in sheets.header_row} == {"erp", "count"}
    assert os.path.isdir(sheets.dir)
