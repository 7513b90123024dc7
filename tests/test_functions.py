"""Edge cases of the scalar parsers and formatters, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stocktake.functions import (
    filename_date_ddmmyy,
    filename_date_iso,
    filename_store,
    finite_or_null,
    fold_text,
    format_timestamp,
    month_cutoff,
    parse_number_comma,
    parse_number_or_zero,
    parse_number_ptbr,
    parse_timestamp_dayfirst,
    slugify,
    slugify_text,
)
from stocktake.functions.dates import filename_iso_error
from stocktake.operators.reconcile import accuracy, differs_at_cents, imputed


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


NUMBER_CASES = [
    # text, ptbr, comma, or_zero
    ("46.000", 46.0, 46.0, 46.0),
    ("1,5", 1.5, 1.5, 0.0),
    ("1.234,56", 1234.56, None, 0.0),
    ("1,234.56", 1.23456, None, 0.0),
    ("1.234.567", None, None, 0.0),
    ("R$ 5", None, None, 0.0),
    ("", None, None, 0.0),
    ("   ", None, None, 0.0),
    (None, None, None, 0.0),
    ("nan", None, None, 0.0),
    ("NaN", None, None, 0.0),
    ("None", None, None, 0.0),
    ("inf", None, None, 0.0),
    ("1d", None, None, 0.0),
    ("0x1p3", None, None, 0.0),
    ("  -3  ", -3.0, -3.0, -3.0),
    (" 12,5\t", 12.5, 12.5, 0.0),
    ("      123.450", 123.45, 123.45, 123.45),
    ("12a", None, None, 0.0),
    ("#REF!", None, None, 0.0),
]


def test_number_parsers(spark):
    texts = [c[0] for c in NUMBER_CASES]
    assert _eval(spark, texts, parse_number_ptbr) == [c[1] for c in NUMBER_CASES]
    assert _eval(spark, texts, parse_number_comma) == [c[2] for c in NUMBER_CASES]
    assert _eval(spark, texts, parse_number_or_zero) == [c[3] for c in NUMBER_CASES]


def test_parse_timestamp_dayfirst(spark):
    cases = [
        ("06/11/2024 21:31:39", dt.datetime(2024, 11, 6, 21, 31, 39)),
        ("6/1/2024 1:02", dt.datetime(2024, 1, 6, 1, 2)),
        ("06/11/2024", dt.datetime(2024, 11, 6)),
        ("2025-03-04", dt.datetime(2025, 3, 4)),
        ("2025-03-04 10:11:12", dt.datetime(2025, 3, 4, 10, 11, 12)),
        ("  29/02/2024 00:00:00 ", dt.datetime(2024, 2, 29)),
        ("31/02/2025 10:00:00", None),
        ("00/00/0000 00:00:00", None),
        ("1/1/0000", None),
        ("0000-01-01 10:00", None),
        ("2025-13-01", None),
        ("01/01/2025 24:00:00", None),
        ("01/01/2025 10:60", None),
        ("01/01/2025 10:00:60", None),
        ("n/d", None),
        ("", None),
        (None, None),
        ("01-01-2025", None),
    ]
    assert _eval(spark, [c[0] for c in cases], parse_timestamp_dayfirst) == [c[1] for c in cases]


def test_month_cutoff_clamps_to_month_end(spark):
    days = [dt.date(2024, 2, 29), dt.date(2025, 3, 31), dt.date(2025, 11, 28)]
    out = _eval(spark, days, lambda c: month_cutoff(c, 12), "date")
    assert out == [dt.date(2023, 2, 28), dt.date(2024, 3, 31), dt.date(2024, 11, 28)]
    out1 = _eval(spark, [dt.date(2025, 3, 31)], lambda c: month_cutoff(c, 1), "date")
    assert out1 == [dt.date(2025, 2, 28)]


def test_format_timestamp_drops_fraction(spark):
    values = [dt.datetime(2025, 1, 2, 3, 4, 5, 999999), None]
    assert _eval(spark, values, format_timestamp, "timestamp_ntz") == ["2025-01-02 03:04:05", None]


def test_finite_or_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None, -0.0]
    out = _eval(spark, values, finite_or_null, "double")
    assert out[0] == 1.5 and out[1] is None and out[2] is None and out[3] is None and out[4] is None
    assert out[5] == 0.0


def test_fold_text(spark):
    cases = [
        (" Qtd. Físico ", "qtd. fisico"),
        ("DESCRIÇÃO", "descricao"),
        (" Item\t", "item"),
        ("Ação õ ü", "acao õ ü"),
    ]
    out = _eval(spark, [c[0] for c in cases], fold_text)
    assert out == [c[1] for c in cases]
    assert _eval(spark, out, fold_text) == out


@pytest.mark.parametrize(
    "raw,slug",
    [
        ("Qtd. Físico", "qtd_fisico"),
        ("Qtd. Dif.", "qtd_dif"),
        ("Data contagem", "data_contagem"),
        ("Data  contagem", "data_contagem"),
        ("Nº", "no"),
        ("%", ""),
        (" item ", "item"),
        ("QTD. FISICO", "qtd_fisico"),
        ("ﬁm", "fim"),
    ],
)
def test_slugify_text(raw, slug):
    assert slugify_text(raw) == slug
    assert slugify_text(slug) == slug


def test_slugify_column_matches_python(spark):
    texts = ["Qtd. Físico", "Descrição", "Nº", "%", None, "Ｆｕｌｌ", "ﬁm", "  Valor Dif. "]
    assert _eval(spark, texts, slugify) == [slugify_text(t) for t in texts]


def test_filename_rules(spark):
    as_of = dt.date(2025, 12, 1)
    names = [
        "Contagem031125.xlsx",
        "Contagem310225.xlsx",
        "Contagem20251103.xlsx",
        "inv_2025-11-09_loja-abc.xlsx",
        "loja-abc_031125.xlsx",
        "LOJA-abc.xlsx",
        "x_2025-02-30.xlsx",
        "loja-.xlsx",
    ]
    ddmmyy = _eval(spark, names, lambda c: filename_date_ddmmyy(c, as_of))
    assert ddmmyy == [dt.date(2025, 11, 3), as_of, as_of, as_of, dt.date(2025, 11, 3), as_of, as_of, as_of]
    iso = _eval(spark, names, lambda c: filename_date_iso(c, as_of))
    assert iso == [as_of, as_of, as_of, dt.date(2025, 11, 9), as_of, as_of, None, as_of]
    assert _eval(spark, names, filename_iso_error) == [False] * 6 + [True, False]
    any_case = _eval(spark, names, lambda c: filename_store(c, True))
    exact = _eval(spark, names, lambda c: filename_store(c, False))
    assert any_case == [None, None, None, "ABC", "ABC_031125", "ABC", None, None]
    assert exact == [None, None, None, "ABC", "ABC_031125", None, None, None]


def test_imputation_cases(spark):
    rows = [
        ((10.0, 12.0, 5.0), (10.0, 12.0, 5.0)),
        ((None, 12.0, 5.0), (7.0, 12.0, 5.0)),
        ((10.0, None, 5.0), (10.0, 15.0, 5.0)),
        ((10.0, 12.0, None), (10.0, 12.0, 2.0)),
        ((None, None, 5.0), (0.0, 5.0, 5.0)),
        ((None, 12.0, None), (0.0, 12.0, 12.0)),
        ((10.0, None, None), (10.0, 0.0, -10.0)),
        ((None, None, None), (0.0, 0.0, 0.0)),
    ]
    df = spark.createDataFrame([(i, *r[0]) for i, r in enumerate(rows)], "i int, e double, w double, d double")
    e, w, d = imputed(F.col("e"), F.col("w"), F.col("d"))
    out = [(r.e, r.w, r.d) for r in df.select("i", e.alias("e"), w.alias("w"), d.alias("d")).orderBy("i").collect()]
    assert out == [r[1] for r in rows]


def test_accuracy_cases(spark):
    cases = [((10.0, 0.0), 1.0), ((10.0, -2.0), 0.8), ((10.0, 25.0), 0.0), ((0.0, 0.0), None), ((0.0, 3.0), None), ((-10.0, 2.0), 1.0), ((None, 1.0), None)]
    df = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(cases)], "i int, w double, d double")
    dif_abs, acc = accuracy(F.col("w"), F.col("d"))
    out = [r.a for r in df.select("i", acc.alias("a")).orderBy("i").collect()]
    for got, (_, want) in zip(out, cases):
        assert (got is None and want is None) or math.isclose(got, want)


def test_differs_at_cents(spark):
    cases = [((1.0, 1.004), False), ((1.0, 1.01), True), ((None, 1.0), True), ((0.125, 0.12), False), ((2.0, None), True)]
    df = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(cases)], "i int, a double, b double")
    out = [r.f for r in df.select("i", differs_at_cents(F.col("a"), F.col("b")).alias("f")).orderBy("i").collect()]
    assert out == [c[1] for c in cases]
