"""Number parsers for the three text conventions found in the spreadsheets.

All of them accept only a plain decimal literal after rewriting (optional sign, digits,
optional point and digits), so Spark's lenient casts ('1d', '0x1p3', 'inf', 'NaN') never
leak through. Everything stays a built-in expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import _col, strip_text

DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def decimal_literal(c: Column | str) -> Column:
    """Value of a text that is exactly a decimal literal, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_LITERAL), c.cast("double"))


def parse_number_ptbr(c: Column | str) -> Column:
    """Brazilian or plain number text.

    With both '.' and ',' the dots are thousands separators and the comma is the decimal
    mark; with only ',' each comma becomes a point; otherwise the text is read as is.
    '46.000' -> 46.0, '1,5' -> 1.5, '1.234,56' -> 1234.56, '1,234.56' -> 1.23456,
    '1.234.567', 'R$ 5', blank, 'nan' -> null.
    """
    s = strip_text(c)
    rewritten = (
        F.when(s.contains(".") & s.contains(","), F.translate(s, ",.", "."))
        .when(s.contains(","), F.translate(s, ",", "."))
        .otherwise(s)
    )
    return decimal_literal(rewritten)


def parse_number_comma(c: Column | str) -> Column:
    """ERP number text: every ',' becomes '.', then a decimal literal or null."""
    return decimal_literal(F.translate(strip_text(c), ",", "."))


def parse_number_or_zero(c: Column | str) -> Column:
    """Plain dot-decimal text; anything unreadable or missing counts as 0."""
    return F.coalesce(decimal_literal(strip_text(c)), F.lit(0.0))


def finite_or_null(c: Column | str) -> Column:
    """NaN and +/-infinity become null, so exported cells are always valid numbers."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
