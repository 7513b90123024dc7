"""Releases: tables that appear together, days that keep their files, and runs that stop halfway."""

import datetime as dt
import glob

import pytest

from stocktake.sources.releases import EmptyOutputError, Release, read_released

DAYS = [dt.date(2025, 1, k) for k in range(1, 6)]


def _rows(spark, days, note):
    return spark.createDataFrame([(d, note, k) for d in days for k in range(3)], "day date, note string, n int")


def _notes(table):
    return {r["day"]: r["note"] for r in table.distinct().collect()}


def test_tables_switch_together(spark, tmp_path):
    root = str(tmp_path)
    assert read_released(spark, root, "a") is None
    first = Release(spark, root)
    first.write("a", _rows(spark, DAYS, "old"), filled=True)
    assert read_released(spark, root, "a") is None  # stopped here, nothing is shown
    first.write("b", _rows(spark, DAYS[:1], "old"))
    first.commit()
    second = Release(spark, root)
    second.write("a", _rows(spark, DAYS, "new"))
    with pytest.raises(EmptyOutputError):
        second.write("b", _rows(spark, [], "new"), filled=True)
    assert set(_notes(read_released(spark, root, "a")).values()) == {"old"}
    third = Release(spark, root)
    third.write("a", _rows(spark, DAYS, "third"))
    third.commit()
    assert set(_notes(read_released(spark, root, "a")).values()) == {"third"}
    assert read_released(spark, root, "b").count() == 3
    with pytest.raises(OSError, match="another run"):
        second.commit()


def test_untouched_days_keep_their_files(spark, tmp_path):
    root = str(tmp_path)
    run = Release(spark, root)
    run.write_days("t", _rows(spark, [*DAYS, None], "old"), "day", ["n"])
    run.commit()
    files = set(glob.glob(f"{root}/t/*/*/*.parquet"))
    run = Release(spark, root)
    shown = run.write_days("t", _rows(spark, [DAYS[2], dt.date(2025, 2, 1)], "new"), "day", ["n"], others=True, since=DAYS[1])
    assert run.day_counts("t")["2025-01-02"] == 3
    run.commit()
    want = {DAYS[1]: "old", DAYS[2]: "new", DAYS[3]: "old", DAYS[4]: "old", dt.date(2025, 2, 1): "new", None: "old"}
    table = read_released(spark, root, "t")
    assert _notes(table) == _notes(shown) == want and table.columns == ["day", "note", "n"]
    assert files < set(glob.glob(f"{root}/t/*/*/*.parquet"))
    read = {f.split("/t/")[1] for f in table.inputFiles()}
    assert len([f for f in read if any(old.endswith(f) for old in files)]) >= 4
    empty = Release(spark, root)
    assert empty.write_days("t", _rows(spark, [], "none"), "day").count() == 0
