"""Quantity reconciliation between ERP and WMS, and inventory accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.numbers import parse_number_or_zero


def imputed(erp: Column, wms: Column, dif: Column) -> tuple[Column, Column, Column]:
    """Fill each missing quantity from the other two, in order, defaulting to 0.

    ``erp' = erp | wms - dif | 0``; ``wms' = wms | erp' + dif | 0``;
    ``dif' = dif | wms' - erp'``. A complete but inconsistent line is left as it is.
    """
    erp2 = F.coalesce(erp, wms - dif, F.lit(0.0))
    wms2 = F.coalesce(wms, erp2 + dif, F.lit(0.0))
    dif2 = F.coalesce(dif, wms2 - erp2)
    return erp2, wms2, dif2


def impute_quantities(df: DataFrame, erp="qtd_erp", wms="qtd_wms", dif="qtd_dif") -> DataFrame:
    e, w, d = imputed(F.col(erp), F.col(wms), F.col(dif))
    return df.withColumns({erp: e, wms: w, dif: d})


def recompute_difference(df: DataFrame, erp="qtd_erp", wms="qtd_wms", dif="qtd_dif") -> DataFrame:
    """Zero-defaulted ERP and WMS quantities from text, and ``dif = wms - erp``."""
    e = parse_number_or_zero(erp)
    w = parse_number_or_zero(wms)
    return df.withColumns({erp: e, wms: w}).withColumn(dif, F.col(wms) - F.col(erp))


def differs_at_cents(a: Column, b: Column) -> Column:
    """True when either side is null or the two differ after rounding half to even to 2 decimals."""
    return F.coalesce(F.rint(a * 100) != F.rint(b * 100), F.lit(True))


def accuracy(wms: Column, dif: Column) -> tuple[Column, Column]:
    """``dif_abs = |dif|`` and ``acuracia = 1 - dif_abs / wms`` clipped to [0, 1].

    ``acuracia`` is null when ``wms`` is 0 or null (even with no difference).
    """
    dif_abs = F.abs(dif)
    raw = F.lit(1.0) - F.try_divide(dif_abs, wms)
    clipped = F.when(raw < 0, F.lit(0.0)).when(raw > 1, F.lit(1.0)).otherwise(raw)
    acc = F.when(wms.isNull() | (wms == 0), F.lit(None).cast("double")).otherwise(clipped)
    return dif_abs, acc


def accuracy_metrics(df: DataFrame, wms="qtd_wms", dif="qtd_dif") -> DataFrame:
    dif_abs, acc = accuracy(F.col(wms), F.col(dif))
    return df.withColumns({"dif_abs": dif_abs, "acuracia": acc})
