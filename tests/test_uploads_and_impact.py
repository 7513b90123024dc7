"""Copies of uploads, last counts of bins, the impact of a refresh and the nightly release, against plain Python."""

import os

import pytest

from stocktake.operators.duplicates import copies, file_fingerprints
from stocktake.plans import counts, erp, publish, reports, uploads
from stocktake.plans.params import RUN_DAY, RUN_TS
from stocktake.sources.releases import read_released
from tests.brute import months_back

WHITE = " \t\n\x0b\x0c\r\xa0 "


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _first_copies(rows, modified):
    """``{file: (original, lines)}`` by comparing whole files."""
    files = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        files.setdefault(r[0], []).append(tuple(r[2:]))
    groups = {}
    for f in sorted(files, key=lambda f: (modified[f], f)):
        groups.setdefault(tuple(files[f]), []).append(f)
    return {f: (g[0], len(content)) for content, g in groups.items() for f in g[1:]}


def test_duplicate_uploads(spark, folder):
    modified = {r.file_id: r.modified_at for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()}
    want = _first_copies(counts.consolidate(spark, folder).collect(), modified)
    got = {r.file_id: (r.original_id, r.lines) for r in uploads.duplicate_uploads(spark, folder).collect()}
    assert got == want
    table = {r[0] for r in uploads.full_count_table(spark, folder).select("source_file").distinct().collect()}
    assert not table & set(want)


def test_fingerprints_follow_order_and_nulls(spark):
    texts = {"a": ["x", None, "y"], "b": ["x", None, "y"], "c": [None, "x", "y"], "d": ["x", "", "y"], "e": ["x", "y"], "f": ["y", None, "x"]}
    # row numbers differ, have gaps and reach beyond one stretch
    rows = [(f, k * (5000 if f == "b" else 1) + ord(f), v, None if v else "z") for f, values in texts.items() for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "source_file string, source_row long, t string, u string")
    files = spark.createDataFrame([(f, RUN_TS) for f in texts], "file_id string, modified_at timestamp_ntz")
    assert [tuple(r) for r in copies(file_fingerprints(table, ["t", "u"]), files).collect()] == [("b", "a", 3)]


def test_latest_bin_counts(spark, folder):
    modified = {r.file_id: r.modified_at for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()}
    want = {}
    for r in counts.consolidate_counts(spark, folder).collect():
        key = tuple((r[c] or "").strip(WHITE) or None for c in reports.BIN)
        order = (r.data_contagem, modified[r.source_file], r.source_file, r.source_row)
        if key not in want or order > want[key][0]:
            want[key] = (order, (r.descricao, r.qtd_fisico, r.situacao, r.data_contagem, r.source_file, r.source_row))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.latest_bin_counts(spark, folder).collect()}
    assert got == {k: v for k, (_, v) in want.items()}


def test_refresh_impact(spark, folder):
    key = erp.HISTORY_KEY
    before = {tuple(r) for r in spark.read.parquet(f"{folder}/inventory_history.parquet").select(*key).collect()}
    after = {tuple(r) for r in erp.refresh_history_frame(spark, folder).result.select(*key).collect()}
    resent = {r[0] for r in erp.distinct_dates(spark, folder).collect()}
    got = {(r.loja, r.dt_inventario): tuple(r)[2:] for r in reports.refresh_impact(spark, folder).collect()}
    want = {}
    for p in {(line[2], line[0]) for line in before | after}:
        b, a = ({line for line in side if (line[2], line[0]) == p} for side in (before, after))
        reason = "expired" if p[1] < months_back(RUN_DAY, 12) else "resent" if p[1] in resent else None
        want[p] = (len(b), len(a), len(a - b), len(b - a), reason, reason == "resent" and bool(b) and not a)
    assert got == want
    assert all(n_after == n_before + added - removed for n_before, n_after, added, removed, *_ in got.values())


def test_nightly_release_is_whole_or_absent(spark, small_dir, tmp_path, monkeypatch):
    names = ("landing_files", "count_lines", "sheet_cells", "inventory_history")
    tables = [spark.read.parquet(f"{small_dir}/{name}.parquet") for name in names]
    root = str(tmp_path)
    with monkeypatch.context() as stopped:
        stopped.setattr(publish, "write_counts", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            publish.run_nightly(*tables, root, RUN_DAY, RUN_TS)
    assert read_released(spark, root, "history") is None
    publish.run_nightly(*tables, root, RUN_DAY, RUN_TS)
    assert read_released(spark, root, "counts").count() == counts.consolidate_counts(spark, small_dir).count()
    assert read_released(spark, root, "history").count() == erp.refresh_history_frame(spark, small_dir).result.count()
    for name in ("count_audit", "merge_audit", "run_summary"):
        assert read_released(spark, root, name).count() == 1
    assert {r.table_name for r in publish.nightly_release(spark, small_dir).collect()} == {"counts", "history", "failed_files"}
