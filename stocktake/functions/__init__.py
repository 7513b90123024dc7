"""Column -> Column functions. Nothing here triggers a Spark action."""

from stocktake.functions.dates import (
    filename_date_ddmmyy,
    filename_date_iso,
    filename_store,
    format_timestamp,
    month_cutoff,
    month_cutoff_ts,
    parse_timestamp_dayfirst,
)
from stocktake.functions.numbers import (
    decimal_literal,
    finite_or_null,
    parse_number_comma,
    parse_number_or_zero,
    parse_number_ptbr,
)
from stocktake.functions.text import fold_text, slugify, slugify_text, strip_text

__all__ = [
    "decimal_literal",
    "filename_date_ddmmyy",
    "filename_date_iso",
    "filename_store",
    "finite_or_null",
    "fold_text",
    "format_timestamp",
    "month_cutoff",
    "month_cutoff_ts",
    "parse_number_comma",
    "parse_number_or_zero",
    "parse_number_ptbr",
    "parse_timestamp_dayfirst",
    "slugify",
    "slugify_text",
    "strip_text",
]
