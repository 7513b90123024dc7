"""Text normalisation for header matching and column naming."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip() removes: ASCII white space and separators, the
# next-line and no-break spaces, and the Unicode space and line separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accented letters folded for header matching, and their plain replacements.
FOLD_FROM = "çãáàâéêíóôú"
FOLD_TO = "caaaaeeioou"

_NON_SLUG = re.compile(r"[^a-z0-9]+")

# The slug UDF is shipped to Python workers by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove outer white space, including tabs and no-break spaces (unlike ``trim``).

    ``btrim`` with an explicit character set is a plain string scan, no regex.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))




def fold_text(c: Column | str) -> Column:
    """Trim, lower-case and fold the fixed set of Portuguese accents used in headers.

    Other accents (õ, ü, ...) are left alone, so folding twice equals folding once.
    """
    return F.translate(F.lower(strip_text(c)), FOLD_FROM, FOLD_TO)


def slugify_text(text: str | None) -> str | None:
    """Canonical ASCII snake-case name of a header text (plain Python)."""
    if text is None:
        return None
    s = text.strip().lower()
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return _NON_SLUG.sub("_", s).strip("_")


def ascii_fold_text(text: str | None) -> str | None:
    """Stripped, lower-cased, NFKD-decomposed text with non-ASCII characters dropped."""
    if text is None:
        return None
    s = text.strip().lower()
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _ascii_fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(ascii_fold_text, na_action="ignore")


def ascii_fold(c: Column | str) -> Column:
    """Column form of :func:`ascii_fold_text` (an Arrow-batched UDF, for header cells)."""
    return _ascii_fold_batch(_col(c))


@F.pandas_udf(T.StringType())
def _slugify_batch(texts: pd.Series) -> pd.Series:
    return texts.map(slugify_text, na_action="ignore")


def slugify(c: Column | str) -> Column:
    """Column form of :func:`slugify_text`.

    Spark has no Unicode NFKD normalisation, so this is an Arrow-batched pandas UDF.
    It is meant for header cells (one row per file), never for data rows.
    """
    return _slugify_batch(_col(c))
