"""Typing and windowing of raw count rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.dates import month_cutoff, month_cutoff_date, month_cutoff_ts, parse_timestamp_dayfirst
from stocktake.functions.numbers import parse_number_ptbr
from stocktake.functions.text import strip_text

COUNT_QUANTITIES = ["qtd_wms", "qtd_fisico", "qtd_dif"]
COUNT_TIME = "data_contagem"
RETENTION_MONTHS = 12


def drop_blank_rows(df: DataFrame, data_cols: list[str]) -> DataFrame:
    """Keep rows with at least one non-null data column; lineage columns do not count."""
    return df.filter(F.coalesce(*[F.col(c) for c in data_cols]).isNotNull())


def coerce_datetime(df: DataFrame, col: str = COUNT_TIME) -> DataFrame:
    """Parse ``col`` day-first, keep the raw text in ``<col>_raw``, drop unparseable rows."""
    typed = df.withColumns({f"{col}_raw": F.col(col), col: parse_timestamp_dayfirst(col)})
    return typed.filter(F.col(col).isNotNull())


def coerce_numeric_columns(df: DataFrame, cols: list[str] = COUNT_QUANTITIES, parser=parse_number_ptbr) -> DataFrame:
    """Parse the listed columns that exist; bad values become null and the row stays."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parser(c) for c in present})


def last_months_by_data(df: DataFrame, ts_col: str = COUNT_TIME, months: int = RETENTION_MONTHS) -> DataFrame:
    """Keep rows at or after midnight of the latest ``ts_col`` minus ``months`` months.

    The anchor is one global maximum, evaluated as an uncorrelated scalar subquery (a
    partial max per task, then one tiny merge); no rows move. Empty in, empty out; rows
    without a time never pass.

    The bound is written as ``coalesce(ts >= cutoff, false)``: a bare comparison makes
    Spark infer an extra ``isnotnull(ts)`` filter, and when ``ts`` is a parse pushed
    into the filter, that would evaluate the parse twice per row.
    """
    cutoff = df.select(month_cutoff_ts(F.max(ts_col), months)).scalar()
    return df.filter(F.coalesce(F.col(ts_col) >= cutoff, F.lit(False)))


def last_months_by_clock(
    df: DataFrame, as_of: dt.date, date_col: str = "dt_inventario", months: int = RETENTION_MONTHS
) -> DataFrame:
    """Keep rows dated on or after ``as_of`` minus ``months`` months; no upper bound.

    The bound is a literal, so on a table partitioned by ``date_col`` whole partitions
    are pruned at planning time.
    """
    return df.filter(F.col(date_col) >= month_cutoff(as_of, months))


def clean_counts(
    raw: DataFrame, key: tuple[str, str] = ("file_id", "line_no"), months: int = RETENTION_MONTHS, cutoff: dt.date | None = None
) -> DataFrame:
    """Type and window raw count rows. A known ``cutoff`` saves finding the latest time first.

    The count time is parsed day-first (raw text kept beside it) and rows without a valid
    time are dropped; the last ``months`` months anchored on the latest remaining time are
    kept; quantities are parsed as Brazilian numbers; ``item`` becomes ``item_id``. Texts
    are kept exactly and repeated rows stay (recounts are real).
    """
    if "item" in raw.columns:
        raw = raw.withColumnRenamed("item", "item_id")
    # No separate not-null filter: the window bound rejects rows without a valid time.
    dated = raw.withColumns({f"{COUNT_TIME}_raw": F.col(COUNT_TIME), COUNT_TIME: parse_timestamp_dayfirst(COUNT_TIME)})
    if cutoff:
        windowed = dated.filter(F.coalesce(F.col(COUNT_TIME) >= F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)))
    else:
        windowed = last_months_by_data(dated, COUNT_TIME, months)
    typed = coerce_numeric_columns(windowed, COUNT_QUANTITIES)
    k1, k2 = key
    return typed.select(
        k1,
        k2,
        "almox",
        "endereco",
        "item_id",
        "descricao",
        "qtd_wms",
        "qtd_fisico",
        "qtd_dif",
        "lote",
        "situacao",
        "colaborador",
        COUNT_TIME,
        f"{COUNT_TIME}_raw",
    )


def audit_funnel(raw: DataFrame, ts_col: str = COUNT_TIME, months: int = RETENTION_MONTHS) -> DataFrame:
    """Row counts of the count cleaning in one pass: initial, bad dates, windowed out, kept.

    ``linhas_iniciais = removidas_data_invalida + removidas_fora_janela + linhas_finais``.
    """
    parsed = raw.select(parse_timestamp_dayfirst(ts_col).alias("ts"))
    cutoff = parsed.select(month_cutoff_ts(F.max("ts"), months)).scalar()
    ts = F.col("ts")
    return parsed.agg(
        F.count(F.lit(1)).alias("linhas_iniciais"),
        F.count(F.lit(1)).alias("apos_normalizacao"),
        F.count_if(ts.isNull()).alias("removidas_data_invalida"),
        F.count_if(ts.isNotNull() & (ts < cutoff)).alias("removidas_fora_janela"),
        F.count_if(ts >= cutoff).alias("linhas_finais"),
    )


def audited_counts(raw: DataFrame, key: tuple[str, str] = ("file_id", "line_no"), months: int = RETENTION_MONTHS) -> tuple[DataFrame, DataFrame]:
    """The cleaned count rows and their funnel (see :func:`audit_funnel`), in no more passes than cleaning takes.

    The window starts at midnight, so the rows of each day tell both where it starts and how many
    rows it removes. There are as many days as the calendar has.
    """
    days = {r["day"]: r["count"] for r in raw.groupBy(F.to_date(parse_timestamp_dayfirst(COUNT_TIME)).alias("day")).count().collect()}
    total, bad = sum(days.values()), days.pop(None, 0)
    cutoff = month_cutoff_date(max(days), months) if days else dt.date.max
    kept = sum(count for day, count in days.items() if day >= cutoff)
    names = ("linhas_iniciais", "apos_normalizacao", "removidas_data_invalida", "removidas_fora_janela", "linhas_finais")
    audit = raw.sparkSession.createDataFrame([(total, total, bad, total - bad - kept, kept)], ", ".join(f"{n} bigint" for n in names))
    return clean_counts(raw, key, months, cutoff), audit


def quarantine_bad_dates(df: DataFrame, key: list[str], ts_col: str = COUNT_TIME) -> DataFrame:
    """Rows whose count time does not parse, with the raw text and 'missing' or 'invalid'."""
    raw = F.col(ts_col)
    reason = F.when(raw.isNull() | (strip_text(raw) == ""), "missing")
    return df.filter(parse_timestamp_dayfirst(ts_col).isNull()).select(
        *key,
        raw.alias(f"{ts_col}_raw"),
        reason.otherwise("invalid").alias("reason"),
    )
