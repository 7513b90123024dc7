"""Properties over generated inputs: parsers agree with plain Python, metrics stay in
range, slugs are idempotent, and keep-latest does not depend on partitioning."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocktake.functions import parse_number_ptbr, parse_timestamp_dayfirst, slugify_text
from stocktake.operators.history import dedupe_keep_latest
from stocktake.operators.reconcile import accuracy
from tests import brute

SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))

number_text = st.one_of(
    st.from_regex(r"\s{0,3}[+-]?[0-9]{1,4}([.,][0-9]{1,3}){0,3}\s{0,3}", fullmatch=True),
    st.text(alphabet="0123456789.,- R$naif\t ", max_size=12),
)
time_text = st.one_of(
    st.from_regex(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?", fullmatch=True),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?", fullmatch=True),
    st.text(alphabet="0123456789/-: n", max_size=20),
)


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=30))
def test_ptbr_matches_python(spark, texts):
    got = _column(spark, texts, parse_number_ptbr)
    for t, g in zip(texts, got):
        want = brute.ptbr(t)
        assert (g is None and want is None) or (g is not None and want is not None and math.isclose(g, want)), t


@SETTINGS
@given(st.lists(time_text, min_size=1, max_size=30))
def test_dayfirst_matches_python(spark, texts):
    got = _column(spark, texts, parse_timestamp_dayfirst)
    assert got == [brute.dayfirst(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(-1e6, 1e6)), st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=1, max_size=30))
def test_accuracy_is_null_or_in_unit_range(spark, pairs):
    df = spark.createDataFrame(pairs, "w double, d double")
    _, acc = accuracy(F.col("w"), F.col("d"))
    for r in df.select(acc.alias("a")).collect():
        assert r.a is None or 0.0 <= r.a <= 1.0


@SETTINGS
@given(st.text(max_size=20))
def test_slug_is_idempotent(text):
    once = slugify_text(text)
    assert slugify_text(once) == once


def test_keep_latest_ignores_partitioning_and_hot_keys(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    # A third of the rows share one key; the rest spread over many keys, with ties.
    for i in range(3000):
        key = ("HOT", "1") if i % 3 == 0 else (f"S{i % 17}", str(i % 101))
        ts = None if i % 997 == 0 else base + dt.timedelta(minutes=i % 50)
        rows.append((dt.date(2025, 1, 1 + i % 3), key[1], key[0], f"item{i % 7}", float(i % 13), ts))
    df = spark.createDataFrame(rows, "dt_inventario date, id string, loja string, item_id string, qtd double, ingestion_ts timestamp_ntz")
    one = sorted(map(tuple, dedupe_keep_latest(df.repartition(1)).collect()), key=repr)
    many = sorted(map(tuple, dedupe_keep_latest(df.repartition(13, "qtd")).collect()), key=repr)
    assert one == many
    want = {}
    for r in rows:
        k = (r[0], r[1], r[2], r[3])
        order = (r[5] is None, r[5] or dt.datetime.min, r[0], r[1], r[2], r[3], r[4])
        if k not in want or order > want[k][0]:
            want[k] = (order, r)
    assert sorted((tuple(v[1]) for v in want.values()), key=repr) == sorted(
        (tuple(x) for x in dedupe_keep_latest(df).select(df.columns).collect()), key=repr
    )


def test_rank_by_time_matches_counting(spark):
    from stocktake.operators.reports import rank_by_time

    base = dt.datetime(2025, 3, 1)
    times = [None if i % 41 == 0 else base + dt.timedelta(seconds=(i * 7919) % 1500) for i in range(4000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, ts timestamp_ntz").repartition(5)
    got = {r.i: r.rank for r in rank_by_time(df, "ts").collect()}
    known = sorted(t for t in times if t is not None)
    import bisect

    for i, t in enumerate(times):
        want = 1 + (len(known) if t is None else bisect.bisect_left(known, t))
        assert got[i] == want
