"""Cell grids: finding headers, naming columns and projecting files onto a layout.

A grid is ``(file_id, row_no, cells array<string>)``: every decoded sheet of every file in
one DataFrame, so all files are processed by one plan. Only per-file tables (one row per
file) are ever built from headers; data rows stay where they are and are projected with
``get(cells, position)`` after a size-checked join to those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.text import fold_text, slugify
from stocktake.operators.joins import join_per_file

HEADER_SEARCH_ROWS = 30
ERP_HEADER_ROW = 1

# Canonical columns of a count export, in output order.
COUNT_LAYOUT = [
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
    "data_contagem",
]
# Canonical columns of an ERP reconciliation sheet, in output order.
ERP_LAYOUT = [
    "id",
    "item_id",
    "descricao",
    "status",
    "qtd_erp",
    "qtd_wms",
    "qtd_dif",
    "valor_dif",
    "motivo",
]
ERP_REQUIRED = ["qtd_erp", "qtd_wms", "qtd_dif"]
ERP_OPTIONAL = ["valor_dif", "status", "descricao", "motivo"]
COUNT_REQUIRED = ["data_contagem"]

# The alias table: slugs renamed to project names. Every other slug keeps its name.
KNOWN_RENAMES = {"item": "item_id"}
# Slugs that the alias table recognises as project columns.
KNOWN_SLUGS = [
    "almox",
    "endereco",
    "item",
    "descricao",
    "qtd_wms",
    "qtd_fisico",
    "qtd_dif",
    "data_contagem",
    "qtd_erp",
    "valor_dif",
    "status",
    "motivo",
    "id",
]
# Ordered regular-expression aliases of the older ERP job, matched against whole slugs.
PATTERN_ALIASES = [
    ("qtd._erp?", "qtd_erp"),
    ("qtd._wms?", "qtd_wms"),
    ("qtd._dif.?", "qtd_dif"),
    ("valor_dif.?", "valor_dif"),
    ("status", "status"),
    ("id", "id"),
    ("item", "item_id"),
    ("descrição|descricao", "descricao"),
    ("motivo", "motivo"),
]


def non_blank_row(cells: Column | str = "cells") -> Column:
    """At least one non-null cell (an empty string is a value)."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.exists(c, lambda x: x.isNotNull())


def rename_known(slug: Column) -> Column:
    expr = slug
    for old, new in KNOWN_RENAMES.items():
        expr = F.when(slug == old, F.lit(new)).otherwise(expr)
    return expr


def rename_by_pattern(slug: Column) -> tuple[Column, Column]:
    """(name, matched) by the first pattern that matches the whole slug."""
    name = None
    matched = None
    for pattern, target in PATTERN_ALIASES:
        cond = slug.rlike(f"^(?:{pattern})$")
        name = (F.when(cond, F.lit(target))) if name is None else name.when(cond, F.lit(target))
        matched = F.when(cond, F.lit(True)) if matched is None else matched.when(cond, F.lit(True))
    return name.otherwise(slug), matched.otherwise(F.lit(False))


def is_header_row(cells: Column | str = "cells") -> Column:
    """A row holding a cell equal to 'item' and one equal to 'descricao' after folding."""
    c = F.col(cells) if isinstance(cells, str) else cells
    folded = F.transform(c, fold_text)
    return F.coalesce(
        F.array_contains(folded, "item") & F.array_contains(folded, "descricao"), F.lit(False)
    )


def detect_header(grid: DataFrame, max_rows: int = HEADER_SEARCH_ROWS, include_missing: bool = True) -> DataFrame:
    """Per file, the first of its top ``max_rows`` rows that is a header row.

    Returns ``file_id, header_row, header``. Only the top rows are read and folded (the
    filter on ``row_no`` reaches the Parquet scan). With ``include_missing`` every file
    with grid rows is listed, with nulls when no row qualifies; that needs one pass over
    all rows, which callers that only use found headers skip.
    """
    top = grid.filter(F.col("row_no") < max_rows).filter(is_header_row("cells"))
    found = top.groupBy("file_id").agg(
        F.min("row_no").alias("header_row"), F.min_by("cells", "row_no").alias("header")
    )
    if not include_missing:
        return found
    files = grid.select("file_id").distinct()
    return files.join(found, "file_id", "left")


def erp_headers(grid: DataFrame, header_row: int = ERP_HEADER_ROW) -> DataFrame:
    """ERP sheets keep their header in a fixed row."""
    return grid.filter(F.col("row_no") == header_row).groupBy("file_id").agg(
        F.lit(header_row).cast("bigint").alias("header_row"), F.first("cells").alias("header")
    )


def header_cells(headers: DataFrame) -> DataFrame:
    """Long form of headers: ``file_id, col_pos, raw_name`` for every header position."""
    return headers.filter(F.col("header").isNotNull()).select(
        "file_id", F.posexplode("header").alias("col_pos", "raw_name")
    ).withColumn("col_pos", F.col("col_pos").cast("bigint"))


def is_unnamed(raw_name: Column) -> Column:
    """A blank header, or the generated 'Unnamed' name of one."""
    return raw_name.isNull() | (raw_name == "") | F.lower(raw_name).startswith("unnamed")


def header_names(headers: DataFrame, drop_unnamed: bool = True) -> DataFrame:
    """Named header positions: ``file_id, col_pos, raw_name, slug, name``.

    Blank and generated names are dropped; ``name`` is the slug after the alias table.
    The slug UDF runs on header cells only, one row per file and column.
    """
    cells = header_cells(headers)
    keep = ~is_unnamed(F.col("raw_name")) if drop_unnamed else F.col("raw_name").isNotNull() & (
        F.col("raw_name") != ""
    )
    named = cells.filter(keep).withColumn("slug", slugify(F.col("raw_name")))
    return named.withColumn("name", rename_known(F.col("slug")))


def data_rows(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Grid rows below each file's header row (rows above it are dropped)."""
    per_file = headers.filter(F.col("header_row").isNotNull()).select("file_id", "header_row")
    joined = join_per_file(grid, per_file)
    return joined.filter(F.col("row_no") > F.col("header_row")).drop("header_row")


def promote_header(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data cell named by its header: ``file_id, row_no, col_pos, name, value``.

    Positions run below the greater of the header's and the row's length; a blank header
    cell or one beyond the header gives a null name, a cell beyond the row a null value.
    """
    per_file = headers.filter(F.col("header_row").isNotNull()).select(
        "file_id", "header_row", "header"
    )
    rows = join_per_file(grid, per_file).filter(F.col("row_no") > F.col("header_row"))
    width = F.greatest(F.size("header"), F.size("cells"))
    positions = F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(
        F.array().cast("array<int>")
    )
    long = rows.select("file_id", "row_no", "header", "cells", F.explode(positions).alias("p"))
    name = F.get(F.col("header"), F.col("p"))
    return long.select(
        "file_id",
        "row_no",
        F.col("p").cast("bigint").alias("col_pos"),
        F.when(name != "", name).alias("name"),
        F.get(F.col("cells"), F.col("p")).alias("value"),
    )


def column_fill(rows: DataFrame) -> DataFrame:
    """Non-null count of every column position of every file: ``file_id, col_pos, non_null``.

    Partial aggregation runs before the shuffle, so a hot file sends one row per column
    and task, not its rows.
    """
    cells = rows.select("file_id", F.posexplode("cells").alias("col_pos", "value"))
    return (
        cells.filter(F.col("value").isNotNull())
        .groupBy("file_id", "col_pos")
        .agg(F.count(F.lit(1)).alias("non_null"))
        .withColumn("col_pos", F.col("col_pos").cast("bigint"))
    )


def filled_duplicates(names: DataFrame, rows: DataFrame, layout: list[str]) -> DataFrame:
    """Names kept after dropping columns empty throughout their file, checking only where it matters.

    A column that is empty throughout a file reads as null whether it is kept or not,
    except when another column of the file has the same name: then the leftmost
    *non-empty* one must be read. So cells are probed only at positions whose name is
    repeated within a file, and only in those files' rows.
    """
    cand = names.filter(F.col("name").isin(layout))
    repeated = cand.groupBy("file_id", "name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    probe_pos = cand.join(repeated, ["file_id", "name"], "left_semi")
    probe = probe_pos.groupBy("file_id").agg(F.collect_list("col_pos").alias("probe"))
    seen = join_per_file(rows, probe).select(
        "file_id", F.explode(F.filter("probe", lambda p: F.get(F.col("cells"), p.cast("int")).isNotNull())).alias("col_pos")
    ).distinct()
    unique = cand.join(repeated, ["file_id", "name"], "left_anti")
    return unique.unionByName(probe_pos.join(seen, ["file_id", "col_pos"], "left_semi"))


def leftmost_names(names: DataFrame) -> DataFrame:
    """Among equal non-empty names of a file keep the leftmost: ``file_id, name, col_pos, dropped``."""
    return (
        names.filter(F.col("name") != "")
        .groupBy("file_id", "name")
        .agg(F.min("col_pos").alias("col_pos"), (F.count(F.lit(1)) - 1).alias("dropped"))
    )


def layout_positions(names: DataFrame, layout: list[str]) -> DataFrame:
    """Per file, a map from layout column to the position it is read from."""
    chosen = leftmost_names(names.filter(F.col("name").isin(layout)))
    return chosen.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "col_pos"))).alias("positions")
    )


def project_layout(
    rows: DataFrame,
    per_file: DataFrame,
    layout: list[str],
    how: str = "left",
    keep: list[str] | None = None,
) -> DataFrame:
    """Wide rows: each layout column read from its file's position (null when absent).

    ``per_file`` holds ``file_id, positions`` (see :func:`layout_positions`) and any
    per-file columns listed in ``keep``, which are carried onto every row.
    """
    joined = join_per_file(rows, per_file, how=how)
    cols = [
        F.get(F.col("cells"), F.try_element_at(F.col("positions"), F.lit(c)).cast("int")).alias(c)
        for c in layout
    ]
    return joined.select("file_id", "row_no", *(keep or []), *cols)

