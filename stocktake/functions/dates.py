"""Date and time parsing, retention cutoffs and file-name lineage."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import _col, strip_text

# Count times: day-first d/M/yyyy or ISO yyyy-MM-dd, each with an optional H:m or H:m:s.
COUNT_TIME_FORMS = (
    r"^(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?$"
)


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _bind(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` computed once per row.

    A one-element ``transform`` binds the value to a lambda variable, so an expression
    that uses it many times carries no copies. Spark removes repeated subexpressions in
    projections but not in filter conditions, where a parse would otherwise run once
    per reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_timestamp_dayfirst(c: Column | str) -> Column:
    """Parse 'd/M/yyyy[ H:m[:s]]' or 'yyyy-MM-dd[ H:m[:s]]' into a zone-less timestamp.

    Impossible dates ('31/02/2025', any in year 0), times outside 00:00:00-23:59:59, junk and blanks give
    null. The fields come from one split on a single separator and are assembled with
    ``try_make_timestamp_ntz``, which neither throws under ANSI mode nor applies a zone.
    """

    def from_text(text: Column) -> Column:
        def from_parts(parts: Column) -> Column:
            def field(k: int) -> Column:
                return _int(F.get(parts, k))

            iso = F.substring(text, 5, 1) == "-"
            year = F.when(iso, field(0)).otherwise(field(2))
            day = F.when(iso, field(2)).otherwise(field(0))
            hour, minute, second = (F.coalesce(field(k), F.lit(0)) for k in (3, 4, 5))
            in_range = (year > 0) & (hour < 24) & (minute < 60) & (second < 60)
            return F.when(in_range, F.try_make_timestamp_ntz(year, field(1), day, hour, minute, second))

        # One separator, so the split takes Java's single-character fast path (no regex).
        parts = F.split(F.translate(text, "/:-", "   "), " ")
        return F.when(text.rlike(COUNT_TIME_FORMS), _bind(parts, from_parts))

    return _bind(strip_text(c), from_text)


def month_cutoff(day: Column | str | dt.date, months: int = 12) -> Column:
    """The same day ``months`` calendar months earlier, clamped to that month's end."""
    c = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.add_months(F.to_date(c), -months)


def month_cutoff_date(day: dt.date, months: int = 12) -> dt.date:
    """:func:`month_cutoff` of a known day, for filters that have to be literals."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_cutoff_ts(day: Column | str | dt.date, months: int = 12) -> Column:
    """:func:`month_cutoff` as a timestamp bound at 00:00:00."""
    return month_cutoff(day, months).cast("timestamp_ntz")


def format_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text; fractions of a second are dropped; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def _as_date(value: Column | dt.date) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def filename_date_ddmmyy(name: Column | str, as_of: Column | dt.date) -> Column:
    """Date from the first run of six digits read as DDMMYY (year 2000+YY).

    No run, or one that is no calendar date ('310225', '202511' read as 20/25/11),
    gives ``as_of``.
    """
    six = F.regexp_extract(_col(name), "([0-9]{6})", 1)
    parsed = F.to_date(
        F.try_make_timestamp_ntz(
            _int(F.substring(six, 5, 2)) + 2000,
            _int(F.substring(six, 3, 2)),
            _int(F.substring(six, 1, 2)),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
    )
    return F.when(six != "", F.coalesce(parsed, _as_date(as_of))).otherwise(_as_date(as_of))


_ISO_IN_NAME = "([0-9]{4})-([0-9]{2})-([0-9]{2})"


def filename_iso_text(name: Column | str) -> Column:
    """The first 'YYYY-MM-DD' in a file name, or '' when there is none."""
    return F.regexp_extract(_col(name), _ISO_IN_NAME, 0)


def filename_date_iso(name: Column | str, as_of: Column | dt.date) -> Column:
    """Date from the first 'YYYY-MM-DD' in a file name.

    None gives ``as_of``; an impossible date gives null (see :func:`filename_iso_error`).
    """
    text = filename_iso_text(name)
    parsed = F.to_date(
        F.try_make_timestamp_ntz(
            _int(F.substring(text, 1, 4)),
            _int(F.substring(text, 6, 2)),
            _int(F.substring(text, 9, 2)),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )
    )
    return F.when(text == "", _as_date(as_of)).otherwise(parsed)


def filename_iso_error(name: Column | str) -> Column:
    """True when the file name holds a 'YYYY-MM-DD' that is no calendar date."""
    return (filename_iso_text(name) != "") & filename_date_iso(name, dt.date(2000, 1, 1)).isNull()


def filename_store(name: Column | str, any_case: bool = True) -> Column:
    """Upper-cased run of ASCII letters, digits, '_' and '-' after the first 'loja-'.

    ``any_case`` matches the prefix in any case ('LOJA-abc' -> 'ABC'); otherwise only the
    lower-case prefix counts. No prefix, or an empty run, gives null.
    """
    prefix = "(?i:loja-)" if any_case else "loja-"
    run = F.regexp_extract(_col(name), prefix + "([A-Za-z0-9_-]*)", 1)
    return F.upper(F.nullif(run, F.lit("")))
