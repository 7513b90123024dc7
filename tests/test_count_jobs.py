"""Count-side jobs against brute-force Python over the same small tables."""

import os

import duckdb
import pytest

from stocktake.plans import counts
from tests import brute
from tests.compare import assert_same_rows, rows_of_spark


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


def _grids(data_dir, where):
    rows = duckdb.sql(
        f"""SELECT s.file_id, s.row_no, s.cells FROM '{data_dir}/sheet_cells.parquet' s
            JOIN '{data_dir}/landing_files.parquet' l USING (file_id) WHERE {where}"""
    ).fetchall()
    grids = {}
    for fid, r, cells in rows:
        grids.setdefault(fid, {})[r] = list(cells or [])
    return grids


XLSX_IN_COUNTS = (
    "l.folder = 'contagens' AND (l.mime_type IS NULL OR l.mime_type <> 'application/vnd.google-apps.spreadsheet')"
    " AND lower(l.file_name) LIKE '%.xlsx'"
)


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_consolidate_counts(spark, data_dir):
    grids = _grids(data_dir, XLSX_IN_COUNTS)
    raw = []
    for fid, rows in grids.items():
        raw += [(fid, r, v) for r, v in brute.workbook_rows(rows)]
    native = duckdb.sql(
        f"""SELECT c.* FROM '{data_dir}/count_lines.parquet' c JOIN '{data_dir}/landing_files.parquet' l USING (file_id)
            WHERE l.folder = 'contagens' AND l.mime_type = 'application/vnd.google-apps.spreadsheet'"""
    ).fetchall()
    fields = ["almox", "endereco", "item_id", "descricao", "qtd_wms", "qtd_fisico", "qtd_dif", "lote", "situacao", "colaborador", "data_contagem"]
    for row in native:
        values = dict(zip(fields, row[2:]))
        if any(v is not None for v in values.values()):
            raw.append((row[0], row[1], values))
    want = brute.clean(raw)
    got = rows_of_spark(counts.consolidate_counts(spark, data_dir))
    assert_same_rows(got, [tuple(x) for x in want])


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_consolidate_keeps_raw_texts(spark, data_dir):
    raw = counts.consolidate(spark, data_dir)
    typed = counts.consolidate_counts(spark, data_dir)
    assert typed.count() <= raw.count()
    assert raw.select("source_file", "source_row").distinct().count() == raw.count() or "odd" in data_dir


def test_slugify_job_matches_python(spark, small_dir):
    for r in counts.slugify_job(spark, small_dir).collect():
        assert r.slug == brute.slugify_text(r.raw_text)


def test_column_profile_approx_close(spark, mid_dir):
    exact = {r.column_name: (r.non_null, r.distinct) for r in counts.column_profile(spark, mid_dir).collect()}
    for r in counts.column_profile_approx(spark, mid_dir).collect():
        n, d = exact[r.column_name]
        assert r.non_null == n
        if d <= 100:
            assert r.distinct_approx == d
        else:
            assert abs(r.distinct_approx - d) <= 0.05 * d


def test_audit_funnel_law(spark, small_dir):
    a = counts.audit_funnel(spark, small_dir).first()
    assert a.linhas_iniciais == a.removidas_data_invalida + a.removidas_fora_janela + a.linhas_finais
    assert a.linhas_finais == counts.clean_inventory(spark, small_dir).count()


def test_quarantine_partitions_count_lines(spark, small_dir):
    kept = counts.coerce_datetime(spark, small_dir).count()
    bad = counts.quarantine_bad_dates(spark, small_dir).count()
    assert kept + bad == spark.read.parquet(f"{small_dir}/count_lines.parquet").count()


def test_count_divergence_by_warehouse(spark, small_dir):
    from collections import defaultdict

    from stocktake.plans import reports

    want = defaultdict(lambda: [0, 0, 0.0])
    for r in counts.consolidate_counts(spark, small_dir).collect():
        k = (r.almox, r.data_contagem.date())
        want[k][0] += 1
        want[k][1] += int(r.qtd_dif is not None and r.qtd_dif != 0)
        want[k][2] += abs(r.qtd_dif) if r.qtd_dif is not None else 0.0
    got = {(r.almox, r.dia_contagem): r for r in reports.count_divergence_by_warehouse(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (lines, div, total) in want.items():
        assert got[k].lines == lines and got[k].divergent_lines == div
        assert abs((got[k].sum_abs_dif or 0.0) - total) < 1e-6


def test_count_divergence_by_counter(spark, small_dir):
    from collections import Counter

    from stocktake.plans import reports

    rows = counts.consolidate_counts(spark, small_dir).collect()
    lines = Counter((r.colaborador, r.data_contagem.date().replace(day=1)) for r in rows)
    got = {(r.colaborador, r.mes): r for r in reports.count_divergence_by_counter(spark, small_dir).collect()}
    assert {k: v.lines for k, v in got.items()} == dict(lines)
    discarded = Counter(
        (r.colaborador, r.data_contagem.date().replace(day=1)) for r in rows if (r.situacao or "").lower() == "desconsiderado"
    )
    assert all(got[k].discarded_lines == discarded.get(k, 0) for k in got)


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_recount_pairs_against_python(spark, data_dir):
    from stocktake.plans import reports

    rows = duckdb.sql(
        f"SELECT file_id, line_no, almox, endereco, item, lote, qtd_fisico FROM '{data_dir}/count_lines.parquet'"
    ).fetchall()
    by_pos = {}
    for r in rows:
        by_pos.setdefault((r[0], r[1]), []).append(r)
    want = []
    for (fid, ln), here in by_pos.items():
        for cur in here:
            for prev in by_pos.get((fid, ln - 1), []):
                if cur[2:6] == prev[2:6] and any(v is not None for v in cur[2:6]):
                    want.append((fid, ln, ln - 1, *cur[2:6], brute.ptbr(prev[6]), brute.ptbr(cur[6])))
    got = rows_of_spark(reports.recount_pairs(spark, data_dir))
    assert_same_rows(got, want)
