"""Change lists, open differences, misplaced stock and the item catalogue, against plain Python."""

import datetime as dt
import os

import pytest

from stocktake.operators.changes import line_changes
from stocktake.plans import counts, erp, publish, reports, stock
from stocktake.plans.params import RUN_DAY, RUN_TS
from stocktake.sources.releases import read_released
from tests.test_uploads_and_impact import WHITE

D = [dt.date(2025, 3, day) for day in range(1, 10)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _trimmed(text):
    return (text or "").strip(WHITE) or None


def _last(text):
    return (text is None, text or "")


def test_history_changes(spark, folder, tmp_path):
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("landing_files", "sheet_cells", "inventory_history")]
    key, values = publish.HISTORY_KEY, publish.LINE_VALUES
    before, latest = {}, {}
    for r in tables[2].collect():
        k, loaded = tuple(r[c] for c in key), (r.ingestion_ts is None, r.ingestion_ts or dt.datetime.min)
        if loaded > latest.get(k, (False, dt.datetime.min)):
            latest[k], before[k] = loaded, set()
        if loaded == latest[k]:
            before[k].add(tuple(r[c] for c in values))
    after = {tuple(r[c] for c in key): tuple(r[c] for c in values) for r in erp.refresh_history_frame(spark, folder).result.collect()}
    want = {k: ("delete", *[None] * len(values)) for k in before.keys() - after.keys()}
    want |= {k: ("update" if k in before else "insert", *row) for k, row in after.items() if row not in before.get(k, ())}
    root = str(tmp_path)
    changes = publish.run_history_changes(*tables, root, RUN_DAY, RUN_TS)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in changes.collect()}
    assert got == want
    for _ in range(2):  # the second time nothing is left to change
        lines = {tuple(r[c] for c in key): tuple(r[c] for c in values) for r in read_released(spark, root, publish.LINES).collect()}
        assert lines.keys() == after.keys()
        assert all(lines[k] == row or row in before[k] for k, row in after.items())
        publish.publish_changes(changes, root)
    impact = reports.refresh_impact(spark, folder).groupBy().sum("added", "removed").first()
    kinds = [row[0] for row in got.values()]
    assert (kinds.count("insert"), kinds.count("delete")) == tuple(impact)


def test_changes_of_tied_and_superseded_rows(spark):
    t = [dt.datetime(2025, 1, day) for day in (1, 2)]
    before = [("tie", 1, t[1]), ("tie", 2, t[1]), ("old", 1, t[0]), ("old", 2, t[1]), ("unknown", 1, None), ("unknown", 2, t[1]), (None, None, t[0]), ("gone", 1, t[0]), ("gone", 1, t[0])]
    after = [("tie", 1), ("old", 1), ("unknown", 1), (None, None), ("new", None)]
    changes = line_changes(spark.createDataFrame(before, "k string, v int, at timestamp_ntz"), spark.createDataFrame(after, "k string, v int"), ["k"], ["v"], "at")
    assert {tuple(r) for r in changes.collect()} == {("old", "update", 1), ("gone", "delete", None), ("new", "insert", None)}


def test_open_divergences(spark, folder):
    items = {}
    for r in erp.refresh_history_frame(spark, folder).result.collect():
        items.setdefault((r.loja, r.item_id), {}).setdefault(r.dt_inventario, []).append(r)
    want = {}
    for item, days in items.items():
        series = []
        for day in sorted(days, reverse=True):
            if not any(r.qtd_dif for r in days[day]):
                break
            series.append(day)
        if series:
            last = days[series[0]]
            worth = [r.valor_dif for r in last if r.valor_dif is not None]
            want[item] = (series[-1], series[0], len(series), pytest.approx(sum(r.dif_abs for r in last)), pytest.approx(sum(worth)) if worth else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in stock.open_divergences(spark, folder).collect()} == want


def test_series_ends_at_the_last_agreement(spark):
    rows = [("s", "a", D[0], 1.0), ("s", "a", D[1], 0.0), ("s", "a", D[3], 2.0), ("s", "a", D[5], -1.0), ("s", "a", D[5], 0.0), ("s", "b", D[0], 5.0), ("s", "b", D[1], 0.0), (None, None, D[2], 3.0)]
    lines = spark.createDataFrame([(*r, abs(r[3]), None) for r in rows], "loja string, item_id string, dt_inventario date, qtd_dif double, dif_abs double, valor_dif double")
    assert {tuple(r) for r in stock.unresolved(lines).collect()} == {("s", "a", D[3], D[5], 2, 1.0, None), (None, None, D[2], D[2], 1, 3.0, None)}
    assert stock.unresolved(lines.limit(0)).count() == 0


def _misplaced(rows, modified):
    last = {}
    for r in rows:
        warehouse, address, item, lot = (_trimmed(r[c]) for c in reports.BIN)
        key = (warehouse, item, r.data_contagem.date(), address, lot)
        order = (r.data_contagem, modified[r.source_file], r.source_file, r.source_row)
        if warehouse and item and (key not in last or order > last[key][0]):
            last[key] = (order, None if None in (r.qtd_fisico, r.qtd_wms) else round(r.qtd_fisico - r.qtd_wms, 3))
    sides = {}
    for (warehouse, item, day, *place), (_, difference) in last.items():
        if difference:
            sides.setdefault((warehouse, item, day, abs(difference)), ([], []))[difference < 0].append(tuple(place))
    pairs = set()
    for (*group, quantity), both in sides.items():
        over, short = (sorted(side, key=lambda place: [_last(c) for c in place]) for side in both)
        pairs |= {(*group, *a, *b, quantity) for a, b in zip(over, short)}
    return pairs


def test_misplaced_stock(spark, folder):
    modified = {r.file_id: r.modified_at for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()}
    want = _misplaced(counts.consolidate_counts(spark, folder).collect(), modified)
    assert {tuple(r) for r in stock.misplaced_stock(spark, folder).collect()} == want


def test_bins_are_paired_in_order(spark):
    at = dt.datetime(2025, 3, 1, 8)
    # bin, lot, counted and expected quantity; the second count of B counts, F has no counterpart
    bins = [("C", "1", 7.0, 5.0), ("A", None, 7.0, 5.0), (" A ", "1", 7.0, 5.0), ("B", "1", 9.0, 9.5), ("B", "1", 3.0, 5.0), ("E", None, 1.0, 3.0), ("F", None, 1.0, 1.5), ("G", None, None, 1.0), ("H", None, 1.0, 1.0)]
    rows = [("f", k, "01", address, "10", lot, counted, expected, at) for k, (address, lot, counted, expected) in enumerate(bins)]
    rows += [("f", 20, None, "X", "10", None, 3.0, 1.0, at), ("f", 21, "02", "X", "10", None, 1.0, 3.0, at)]
    table = spark.createDataFrame(rows, "source_file string, source_row long, almox string, endereco string, item_id string, lote string, qtd_fisico double, qtd_wms double, data_contagem timestamp_ntz")
    files = spark.createDataFrame([("f", at)], "file_id string, modified_at timestamp_ntz")
    got = {tuple(r)[3:] for r in stock.misplaced(table, files).collect()}
    assert got == {("A", "1", "B", "1", 2.0), ("A", None, "E", None, 2.0)}
    assert got == {p[3:] for p in _misplaced(table.collect(), {"f": at})}


def test_item_catalogue(spark, folder):
    counted = {(r.item_id, r.descricao, r.data_contagem) for r in counts.consolidate(spark, folder).collect()}
    days = {r.raw: r.day for r in spark.createDataFrame([(t,) for *_, t in counted], "raw string").distinct().select("raw", stock.F.to_date(stock.parse_timestamp_dayfirst("raw")).alias("day")).collect()}
    rows = [(i, d, days[t], 0) for i, d, t in counted]
    rows += [(r.item_id, r.descricao, r.dt_inventario, 1) for table in (spark.read.parquet(f"{folder}/inventory_history.parquet"), erp.normalize_erp(spark, folder)) for r in table.collect()]
    items = {}
    for item, text, day, side in rows:
        if _trimmed(item):
            items.setdefault(_trimmed(item), []).append((_trimmed(text), day, side))
    want = {}
    for item, found in items.items():
        named = [(day is None, -day.toordinal() if day else 0, text) for text, day, _ in found if text]
        known = [day for _, day, _ in found if day]
        want[item] = (min(named)[2] if named else None, len({n[2] for n in named}), any(s == 0 for *_, s in found), any(s == 1 for *_, s in found), min(known, default=None), max(known, default=None))
    assert {r[0]: tuple(r)[1:] for r in stock.item_catalogue(spark, folder).collect()} == want
