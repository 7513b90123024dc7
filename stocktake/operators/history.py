"""Merging ERP batches into the kept inventory history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_KEY = ["dt_inventario", "id", "loja", "item_id"]
HISTORY_COLUMNS = [
    "dt_inventario",
    "id",
    "item_id",
    "descricao",
    "status",
    "qtd_erp",
    "qtd_wms",
    "qtd_dif",
    "valor_dif",
    "motivo",
    "loja",
    "ingestion_ts",
]
METRIC_COLUMNS = ["dif_abs", "acuracia"]
# Batch lineage used only to break ties between lines loaded at the same time.
TIE_BREAK_COLUMNS = ["modified_at", "source_file", "source_row"]


def batch_dates(batch: DataFrame, date_col: str = "dt_inventario") -> DataFrame:
    return batch.select(date_col).distinct()


def anti_join_dates(history: DataFrame, batch: DataFrame, date_col: str = "dt_inventario") -> DataFrame:
    """History lines whose date is not re-sent in the batch (the key is the date alone).

    The distinct batch dates are bounded by the calendar, not by the data volume (file
    names give DDMMYY dates in 2000-2099, so at most 36,525 values plus the run day), so
    they are broadcast and the history never shuffles.
    """
    return history.join(F.broadcast(batch_dates(batch, date_col)), date_col, "left_anti")


def latest_order(ts_col: str = "ingestion_ts", tie_cols: list[str] | None = None) -> list[Column]:
    """Ordering for keep-latest: a null load time ranks above every time, then ties by lineage."""
    ts = F.col(ts_col)
    return [ts.isNull(), ts] + [F.col(c) for c in (tie_cols or [])]


def dedupe_keep_latest(
    df: DataFrame,
    keys: list[str] = HISTORY_KEY,
    ts_col: str = "ingestion_ts",
    tie_cols: list[str] | None = None,
) -> DataFrame:
    """One row per key (nulls equal): the greatest ``ts_col``, null ranking highest.

    Implemented as the largest struct of each group rather than a window: the aggregate
    combines map-side, so a hot key sends one candidate per task to the shuffle instead of
    all its rows. The keys come from the grouping, so a filter on them reaches the scan. The row's own values (greatest first, null lowest) are the
    last tie-break, so the choice between distinct tied rows is deterministic and does
    not depend on partitioning; equal rows collapse to one.
    """
    cols = df.columns
    no_time, *order = latest_order(ts_col, tie_cols)
    rest = [F.col(c) for c in cols if c not in {ts_col, *(tie_cols or []), *keys}]
    best = df.groupBy(*keys).agg(F.max(F.struct(no_time.alias("_no_time"), *order, *rest)).alias("_best"))
    return best.select(*[F.col(c if c in keys else f"_best.{c}").alias(c) for c in cols])


def with_tie_break_columns(df: DataFrame) -> DataFrame:
    """History rows carry null lineage so that they union with batch rows."""
    missing = {c: F.lit(None) for c in TIE_BREAK_COLUMNS if c not in df.columns}
    typed = {
        "modified_at": "timestamp_ntz",
        "source_file": "string",
        "source_row": "bigint",
    }
    return df.withColumns({c: v.cast(typed[c]) for c, v in missing.items()})


def upsert_history(history: DataFrame, batch: DataFrame, keys: list[str] = HISTORY_KEY) -> DataFrame:
    """History and batch by key: the latest line wins; old keys absent from the batch survive."""
    cols = HISTORY_COLUMNS + TIE_BREAK_COLUMNS
    union = with_tie_break_columns(history.select(*HISTORY_COLUMNS)).select(*cols).unionByName(
        with_tie_break_columns(batch).select(*cols)
    )
    return dedupe_keep_latest(union, keys, "ingestion_ts", TIE_BREAK_COLUMNS).select(*HISTORY_COLUMNS)


def replace_history_dates(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History without re-sent dates plus the whole batch (bag union, no dedup)."""
    kept = anti_join_dates(history, batch).select(*HISTORY_COLUMNS)
    return kept.unionByName(batch.select(*HISTORY_COLUMNS))
