"""SQL (DuckDB dialect) stating what each job returns, used by the tests.

Each constant is one query over views named like the landing tables. Shared parsing
rules are written once as SQL fragments below and spliced in, so a rule reads the same
in every query that uses it. Run parameters equal :mod:`stocktake.plans.params`.
"""

from __future__ import annotations

from stocktake.functions.text import WHITESPACE
from stocktake.plans.params import RUN_DAY, RUN_TS

_WS = WHITESPACE.replace("'", "''")
_DAY = f"DATE '{RUN_DAY.isoformat()}'"
_TS = f"TIMESTAMP '{RUN_TS.isoformat(sep=' ')}'"


def _strip(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def _decimal(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END)"


def _ptbr(x: str) -> str:
    s = _strip(x)
    rewritten = (
        f"(CASE WHEN strpos({s}, '.') > 0 AND strpos({s}, ',') > 0 THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN strpos({s}, ',') > 0 THEN replace({s}, ',', '.') ELSE {s} END)"
    )
    return _decimal(rewritten)


def _comma(x: str) -> str:
    return _decimal(f"replace({_strip(x)}, ',', '.')")


def _or_zero(x: str) -> str:
    return f"coalesce({_decimal(_strip(x))}, 0.0)"


def _dayfirst(x: str) -> str:
    s = _strip(x)
    forms = "(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?"
    fmts = "['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']"
    return f"(CASE WHEN regexp_full_match({s}, '{forms}') AND NOT regexp_matches({s}, '(^|/)0000') THEN try_strptime({s}, {fmts}) END)"


def _cutoff(day: str, months: int = 12) -> str:
    return f"CAST(CAST({day} AS DATE) - INTERVAL {months} MONTH AS DATE)"


def _cents_differ(a: str, b: str) -> str:
    return f"coalesce(round_even(({a}) * 100, 0) <> round_even(({b}) * 100, 0), true)"


def _ddmmyy(name: str, as_of: str = _DAY) -> str:
    six = f"regexp_extract({name}, '([0-9]{{6}})', 1)"
    made = (
        f"try(make_date(2000 + CAST(substr({six}, 5, 2) AS INT), CAST(substr({six}, 3, 2) AS INT), "
        f"CAST(substr({six}, 1, 2) AS INT)))"
    )
    return f"(CASE WHEN {six} = '' THEN {as_of} ELSE coalesce({made}, {as_of}) END)"


def _iso_text(name: str) -> str:
    return f"regexp_extract({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0)"


def _iso(name: str, as_of: str = _DAY) -> str:
    t = _iso_text(name)
    made = f"try(make_date(CAST(substr({t}, 1, 4) AS INT), CAST(substr({t}, 6, 2) AS INT), CAST(substr({t}, 9, 2) AS INT)))"
    return f"(CASE WHEN {t} = '' THEN {as_of} ELSE {made} END)"


def _store(name: str, any_case: bool = True) -> str:
    prefix = "(?i:loja-)" if any_case else "loja-"
    return f"upper(nullif(regexp_extract({name}, '{prefix}([A-Za-z0-9_-]*)', 1), ''))"


def _fold(x: str) -> str:
    return f"translate(lower({_strip(x)}), 'çãáàâéêíóôú', 'caaaaeeioou')"


def _slug(x: str) -> str:
    # Header texts here are Latin; accent stripping equals NFKD + ASCII for them.
    return f"trim(regexp_replace(strip_accents(lower({_strip(x)})), '[^a-z0-9]+', '_', 'g'), '_')"


_FIELDS = ["almox", "endereco", "item", "descricao", "qtd_wms", "qtd_fisico", "qtd_dif", "lote", "situacao", "colaborador", "data_contagem"]
_GSHEET = "'application/vnd.google-apps.spreadsheet'"

# ---------------------------------------------------------------------------------------
# Count lines

DROP_BLANK_ROWS_SQL = f"""
SELECT * FROM count_lines WHERE coalesce({', '.join(_FIELDS)}) IS NOT NULL
"""

COERCE_DATETIME_SQL = f"""
SELECT file_id, line_no, {_dayfirst('data_contagem')} AS data_contagem, data_contagem AS data_contagem_raw
FROM count_lines WHERE {_dayfirst('data_contagem')} IS NOT NULL
"""

COERCE_NUMERIC_COLUMNS_SQL = f"""
SELECT file_id, line_no, {_ptbr('qtd_wms')} AS qtd_wms, {_ptbr('qtd_fisico')} AS qtd_fisico, {_ptbr('qtd_dif')} AS qtd_dif
FROM count_lines
"""

_DATED = f"""dated AS (
  SELECT *, {_dayfirst('data_contagem')} AS ts FROM count_lines
), kept AS (
  SELECT * FROM dated
  WHERE ts IS NOT NULL AND ts >= (SELECT CAST({_cutoff('max(ts)')} AS TIMESTAMP) FROM dated)
)"""

LAST_MONTHS_BY_DATA_SQL = f"""
WITH {_DATED}
SELECT file_id, line_no, ts AS data_contagem FROM kept
"""

CLEAN_INVENTORY_SQL = f"""
WITH {_DATED}
SELECT file_id, line_no, almox, endereco, item AS item_id, descricao,
  {_ptbr('qtd_wms')} AS qtd_wms, {_ptbr('qtd_fisico')} AS qtd_fisico, {_ptbr('qtd_dif')} AS qtd_dif,
  lote, situacao, colaborador, ts AS data_contagem, data_contagem AS data_contagem_raw
FROM kept
"""

AUDIT_FUNNEL_SQL = f"""
WITH dated AS (SELECT {_dayfirst('data_contagem')} AS ts FROM count_lines),
cut AS (SELECT CAST({_cutoff('max(ts)')} AS TIMESTAMP) AS c FROM dated)
SELECT count(*) AS linhas_iniciais, count(*) AS apos_normalizacao,
  count(*) FILTER (WHERE ts IS NULL) AS removidas_data_invalida,
  count(*) FILTER (WHERE ts IS NOT NULL AND ts < (SELECT c FROM cut)) AS removidas_fora_janela,
  count(*) FILTER (WHERE ts >= (SELECT c FROM cut)) AS linhas_finais
FROM dated
"""

DATE_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_INVENTORY_SQL})
SELECT min(data_contagem) AS data_min, max(data_contagem) AS data_max, count(*) AS rows FROM clean
"""

GUARD_NON_EMPTY_SQL = f"""
WITH clean AS ({CLEAN_INVENTORY_SQL})
SELECT count(*) AS rows, count(*) > 0 AS written FROM clean
"""

QUARANTINE_BAD_DATES_SQL = f"""
SELECT file_id, line_no, data_contagem AS data_contagem_raw,
  CASE WHEN data_contagem IS NULL OR {_strip('data_contagem')} = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM count_lines WHERE {_dayfirst('data_contagem')} IS NULL
"""

COUNT_DIFFERENCE_CHECK_SQL = f"""
WITH clean AS ({CLEAN_INVENTORY_SQL})
SELECT file_id, line_no, qtd_fisico - qtd_wms AS expected, qtd_dif AS reported,
  {_cents_differ('qtd_fisico - qtd_wms', 'qtd_dif')} AS flag
FROM clean
"""

_QTY_LONG = """(
  SELECT 'qtd_wms' AS column_name, qtd_wms AS raw_value FROM count_lines
  UNION ALL SELECT 'qtd_fisico', qtd_fisico FROM count_lines
  UNION ALL SELECT 'qtd_dif', qtd_dif FROM count_lines
)"""

UNPARSED_NUMBER_REPORT_SQL = f"""
SELECT column_name, raw_value, count(*) AS rows FROM {_QTY_LONG} q
WHERE raw_value IS NOT NULL AND {_strip('raw_value')} <> '' AND {_ptbr('raw_value')} IS NULL
GROUP BY column_name, raw_value
"""

PARSE_NUMBER_PTBR_SQL = f"""
SELECT DISTINCT raw_value, {_ptbr('raw_value')} AS value FROM {_QTY_LONG} q WHERE raw_value IS NOT NULL
"""

PARSE_TIMESTAMP_DAYFIRST_SQL = f"""
SELECT DISTINCT data_contagem AS raw_value, {_dayfirst('data_contagem')} AS value
FROM count_lines WHERE data_contagem IS NOT NULL
"""

COLUMN_PROFILE_SQL = """
WITH long AS (
  {unions}
), per_value AS (
  SELECT column_name, raw_value, count(*) AS n, min(file_id || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first_seen
  FROM long WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_seen, raw_value) AS rn FROM per_value
), names AS (SELECT * FROM (VALUES {names}) t(column_name, ord))
SELECT names.column_name,
  coalesce((SELECT sum(n) FROM per_value p WHERE p.column_name = names.column_name), 0)::BIGINT AS non_null,
  (SELECT count(*) FROM per_value p WHERE p.column_name = names.column_name) AS "distinct",
  coalesce((SELECT list(raw_value ORDER BY rn) FROM ranked r WHERE r.column_name = names.column_name AND rn <= 20), []) AS sample
FROM names
""".format(
    unions="\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value, file_id, line_no FROM count_lines" for c in _FIELDS),
    names=", ".join(f"('{c}', {i})" for i, c in enumerate(_FIELDS)),
)

FOLD_TEXT_SQL = f"""
SELECT DISTINCT t AS raw_text, {_fold('t')} AS folded
FROM (SELECT unnest(cells) AS t FROM sheet_cells WHERE row_no < 30) WHERE t IS NOT NULL
"""

MONTH_CUTOFF_SQL = f"""
SELECT DISTINCT dt_inventario, {_cutoff('dt_inventario')} AS cutoff FROM inventory_history
"""

FORMAT_TIMESTAMP_SQL = """
SELECT DISTINCT ingestion_ts, strftime(ingestion_ts, '%Y-%m-%d %H:%M:%S') AS text FROM inventory_history
"""

# ---------------------------------------------------------------------------------------
# Landing listing

FILE_MANIFEST_SQL = """
SELECT file_id, file_name, mime_type, size_bytes, modified_at FROM landing_files WHERE folder = 'contagens'
"""

CLASSIFY_FILES_SQL = f"""
SELECT file_id,
  CASE WHEN mime_type = {_GSHEET} THEN 'gsheet' WHEN lower(file_name) LIKE '%.xlsx' THEN 'xlsx' ELSE 'unknown' END AS kind,
  lower(file_name) LIKE '%.xls' OR coalesce(mime_type = 'application/vnd.ms-excel', false) AS is_legacy
FROM landing_files
"""

LIMIT_FILES_SQL = """
SELECT file_id, file_name FROM landing_files WHERE folder = 'contagens'
ORDER BY encode(file_name), encode(file_id) LIMIT 450
"""

FILENAME_DATE_SQL = f"""
SELECT file_id, {_ddmmyy('file_name')} AS ddmmyy_date, {_iso('file_name')} AS iso_date,
  ({_iso_text('file_name')} <> '' AND {_iso('file_name')} IS NULL) AS iso_error
FROM landing_files
"""

FILENAME_STORE_SQL = f"""
SELECT file_id, {_store('file_name', True)} AS store_any_case, {_store('file_name', False)} AS store_exact
FROM landing_files
"""

ADD_LINEAGE_SQL = f"""
SELECT file_id, {_ddmmyy('file_name')} AS dt_inventario, {_store('file_name')} AS loja, {_TS} AS ingestion_ts
FROM landing_files WHERE folder = 'erp' AND mime_type = {_GSHEET}
"""

# ---------------------------------------------------------------------------------------
# History

LAST_MONTHS_BY_CLOCK_SQL = f"""
SELECT * FROM inventory_history WHERE dt_inventario >= {_cutoff(_DAY)}
"""

ORDER_BY_INGESTION_SQL = """
SELECT rank() OVER (ORDER BY ingestion_ts ASC NULLS LAST) AS rank,
  dt_inventario, id, item_id, loja, ingestion_ts, qtd_wms
FROM inventory_history ORDER BY rank
"""

# ---------------------------------------------------------------------------------------
# ERP sheets

_ERP_SHEETS = f"""erp_files AS (
  SELECT file_id, file_name, modified_at FROM landing_files WHERE folder = 'erp' AND mime_type = {_GSHEET}
), erp_header AS (
  SELECT s.file_id, any_value(s.cells) AS header FROM sheet_cells s JOIN erp_files USING (file_id)
  WHERE s.row_no = 1 GROUP BY s.file_id
), erp_names AS (
  SELECT file_id, pos, CASE WHEN slug = 'item' THEN 'item_id' ELSE slug END AS name FROM (
    SELECT file_id, generate_subscripts(header, 1) - 1 AS pos, unnest(header) AS raw FROM erp_header
  ) h, LATERAL (SELECT {_slug('raw')} AS slug) s
  WHERE raw IS NOT NULL AND raw <> ''
), erp_pos AS (
  SELECT file_id, name, min(pos) AS pos FROM erp_names WHERE name <> '' GROUP BY file_id, name
), erp_sheet AS (
  SELECT f.file_id, f.file_name, f.modified_at, h.file_id IS NOT NULL AS has_header,
    {', '.join(f"(SELECT pos FROM erp_pos p WHERE p.file_id = f.file_id AND p.name = '{c}') AS p_{c}" for c in ['id', 'item_id', 'descricao', 'status', 'qtd_erp', 'qtd_wms', 'qtd_dif', 'valor_dif', 'motivo'])}
  FROM erp_files f LEFT JOIN erp_header h USING (file_id)
), erp_text AS (
  SELECT s.file_id AS source_file, s.row_no AS source_row, e.file_name, e.modified_at,
    e.p_qtd_erp IS NOT NULL AND e.p_qtd_wms IS NOT NULL AND e.p_qtd_dif IS NOT NULL AS accepted,
    {', '.join(f"s.cells[e.p_{c} + 1] AS {c}" for c in ['id', 'item_id', 'descricao', 'status', 'qtd_erp', 'qtd_wms', 'qtd_dif', 'valor_dif', 'motivo'])},
    e.p_qtd_erp IS NOT NULL AS has_erp, e.p_qtd_wms IS NOT NULL AS has_wms
  FROM sheet_cells s JOIN erp_sheet e USING (file_id)
  WHERE e.has_header AND s.row_no > 1 AND len(list_filter(s.cells, lambda x: x IS NOT NULL)) > 0
), erp_norm AS (
  SELECT source_file, source_row, modified_at,
    {_ddmmyy('file_name')} AS dt_inventario, id, item_id, descricao, status,
    coalesce({_comma('qtd_erp')}, {_comma('qtd_wms')} - {_comma('qtd_dif')}, 0.0) AS e2,
    {_comma('qtd_wms')} AS w, {_comma('qtd_dif')} AS d,
    {_comma('valor_dif')} AS valor_dif, motivo, {_store('file_name')} AS loja, {_TS} AS ingestion_ts
  FROM erp_text WHERE accepted
), erp_batch AS (
  SELECT source_file, source_row, dt_inventario, id, item_id, descricao, status,
    e2 AS qtd_erp, coalesce(w, e2 + d, 0.0) AS qtd_wms, coalesce(d, coalesce(w, e2 + d, 0.0) - e2) AS qtd_dif,
    valor_dif, motivo, loja, ingestion_ts, modified_at
  FROM erp_norm
)"""

_HIST_COLS = "dt_inventario, id, item_id, descricao, status, qtd_erp, qtd_wms, qtd_dif, valor_dif, motivo, loja, ingestion_ts"

PROJECT_CANONICAL_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, id, item_id, descricao, status, qtd_erp, qtd_wms, qtd_dif, valor_dif, motivo FROM erp_text
"""

IMPUTE_QUANTITIES_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, e2 AS qtd_erp, coalesce(w, e2 + d, 0.0) AS qtd_wms,
  coalesce(d, coalesce(w, e2 + d, 0.0) - e2) AS qtd_dif
FROM (
  SELECT source_file, source_row, coalesce({_comma('qtd_erp')}, {_comma('qtd_wms')} - {_comma('qtd_dif')}, 0.0) AS e2,
    {_comma('qtd_wms')} AS w, {_comma('qtd_dif')} AS d
  FROM erp_text WHERE accepted
)
"""

RECOMPUTE_DIFFERENCE_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, {_or_zero('qtd_erp')} AS qtd_erp, {_or_zero('qtd_wms')} AS qtd_wms,
  {_or_zero('qtd_wms')} - {_or_zero('qtd_erp')} AS qtd_dif
FROM erp_text WHERE has_erp AND has_wms
"""

FLAG_INCONSISTENCY_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, {_decimal(_strip('qtd_dif'))} AS reported,
  {_or_zero('qtd_wms')} - {_or_zero('qtd_erp')} AS computed,
  {_cents_differ(_decimal(_strip('qtd_dif')), f"({_or_zero('qtd_wms')} - {_or_zero('qtd_erp')})")} AS flag
FROM erp_text WHERE has_erp AND has_wms
"""

NORMALIZE_ERP_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, {_HIST_COLS} FROM erp_batch
"""

ACCURACY_METRICS_SQL = f"""
WITH {_ERP_SHEETS}
SELECT source_file, source_row, abs(qtd_dif) AS dif_abs,
  CASE WHEN qtd_wms IS NULL OR qtd_wms = 0 THEN NULL ELSE greatest(0.0, least(1.0, 1 - abs(qtd_dif) / qtd_wms)) END AS acuracia
FROM erp_batch
"""

DISTINCT_DATES_SQL = f"""
WITH {_ERP_SHEETS}
SELECT DISTINCT dt_inventario FROM erp_batch
"""

ANTI_JOIN_DATES_SQL = f"""
WITH {_ERP_SHEETS}
SELECT * FROM inventory_history WHERE dt_inventario NOT IN (SELECT dt_inventario FROM erp_batch)
"""

REPLACE_HISTORY_DATES_SQL = f"""
WITH {_ERP_SHEETS}
SELECT {_HIST_COLS} FROM inventory_history WHERE dt_inventario NOT IN (SELECT dt_inventario FROM erp_batch)
UNION ALL SELECT {_HIST_COLS} FROM erp_batch
"""

# Last tie-break of keep-latest: the row's values, greatest first, null lowest.
_VALUE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["dt_inventario", "id", "item_id", "descricao", "status", "qtd_erp", "qtd_wms", "qtd_dif", "valor_dif", "motivo", "loja"]
)

DEDUPE_KEEP_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dt_inventario, id, loja, item_id
    ORDER BY ingestion_ts IS NULL DESC, ingestion_ts DESC, {_VALUE_ORDER}, dif_abs DESC NULLS LAST, acuracia DESC NULLS LAST) AS rn
  FROM inventory_history) WHERE rn = 1
"""

_MERGED = f"""merged AS (
  SELECT {_HIST_COLS}, NULL::TIMESTAMP AS modified_at, NULL::VARCHAR AS source_file, NULL::BIGINT AS source_row
  FROM inventory_history {{where}}
  UNION ALL SELECT {_HIST_COLS}, modified_at, source_file, source_row FROM erp_batch
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dt_inventario, id, loja, item_id
      ORDER BY ingestion_ts IS NULL DESC, ingestion_ts DESC, modified_at DESC NULLS LAST,
        source_file DESC NULLS LAST, source_row DESC NULLS LAST, {_VALUE_ORDER}) AS rn
    FROM merged) WHERE rn = 1
)"""

UPSERT_HISTORY_SQL = f"""
WITH {_ERP_SHEETS}, {_MERGED.format(where='')}
SELECT {_HIST_COLS} FROM latest
"""

REFRESH_HISTORY_SQL = f"""
WITH {_ERP_SHEETS}, {_MERGED.format(where='WHERE dt_inventario NOT IN (SELECT dt_inventario FROM erp_batch)')}
SELECT {_HIST_COLS}, abs(qtd_dif) AS dif_abs,
  CASE WHEN qtd_wms IS NULL OR qtd_wms = 0 THEN NULL ELSE greatest(0.0, least(1.0, 1 - abs(qtd_dif) / qtd_wms)) END AS acuracia
FROM latest WHERE dt_inventario >= {_cutoff(_DAY)} AND EXISTS (SELECT 1 FROM erp_text WHERE accepted)
"""

ACCURACY_BY_STORE_DATE_SQL = f"""
WITH refreshed AS ({REFRESH_HISTORY_SQL})
SELECT loja, dt_inventario, count(*) AS lines, count(*) FILTER (WHERE qtd_dif <> 0) AS divergent_lines,
  sum(dif_abs) AS sum_dif_abs, sum(valor_dif) AS sum_valor_dif, avg(acuracia) AS mean_acuracia
FROM refreshed GROUP BY loja, dt_inventario
"""

TOP_DIVERGENT_ITEMS_SQL = f"""
WITH refreshed AS ({REFRESH_HISTORY_SQL}),
totals AS (SELECT loja, item_id, sum(dif_abs) AS total, count(*) AS lines FROM refreshed GROUP BY loja, item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY loja ORDER BY total DESC, item_id ASC NULLS LAST) AS rank FROM totals)
SELECT loja, rank, item_id, total, lines FROM ranked WHERE rank <= 10
"""

FILE_ROW_COUNTS_SQL = f"""
WITH {_ERP_SHEETS},
counts AS (
  SELECT file_id, count(*) AS raw_rows,
    count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) AS non_blank_rows
  FROM sheet_cells WHERE row_no > 1 GROUP BY file_id
), acc AS (
  SELECT file_id, has_header AND p_qtd_erp IS NOT NULL AND p_qtd_wms IS NOT NULL AND p_qtd_dif IS NOT NULL AS accepted
  FROM erp_sheet
)
SELECT a.file_id, coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.non_blank_rows, 0) AS non_blank_rows,
  CASE WHEN a.accepted THEN coalesce(c.non_blank_rows, 0) ELSE 0 END AS transformed_rows
FROM acc a LEFT JOIN counts c USING (file_id)
"""

RUN_SUMMARY_SQL = f"""
WITH {_ERP_SHEETS}, {_MERGED.format(where='WHERE dt_inventario NOT IN (SELECT dt_inventario FROM erp_batch)')},
refreshed AS (
  SELECT * FROM latest WHERE dt_inventario >= {_cutoff(_DAY)} AND EXISTS (SELECT 1 FROM erp_text WHERE accepted)
)
SELECT (SELECT count(*) FROM erp_sheet) AS arquivos_encontrados,
  (SELECT count(*) FROM erp_sheet WHERE has_header AND p_qtd_erp IS NOT NULL AND p_qtd_wms IS NOT NULL AND p_qtd_dif IS NOT NULL) AS arquivos_processados,
  (SELECT count(*) FROM refreshed) AS linhas_finais,
  (SELECT min(dt_inventario) FROM refreshed) AS data_min,
  (SELECT max(dt_inventario) FROM refreshed) AS data_max
"""

PREVIEW_SQL = f"""
WITH refreshed AS ({REFRESH_HISTORY_SQL})
SELECT * FROM refreshed
ORDER BY ingestion_ts ASC NULLS LAST, dt_inventario ASC NULLS LAST, loja ASC NULLS LAST, id ASC NULLS LAST, item_id ASC NULLS LAST
LIMIT 100
"""

STALE_HISTORY_METRICS_SQL = """
WITH m AS (
  SELECT dt_inventario, id, loja, item_id, dif_abs AS stored_dif_abs, abs(qtd_dif) AS fresh_dif_abs,
    acuracia AS stored_acuracia,
    CASE WHEN qtd_wms IS NULL OR qtd_wms = 0 THEN NULL ELSE greatest(0.0, least(1.0, 1 - abs(qtd_dif) / qtd_wms)) END AS fresh_acuracia
  FROM inventory_history
)
SELECT dt_inventario, id, loja, item_id, stored_dif_abs, fresh_dif_abs AS dif_abs, stored_acuracia, fresh_acuracia AS acuracia
FROM m
WHERE coalesce(abs(stored_dif_abs - fresh_dif_abs) > 1e-9, (stored_dif_abs IS NULL) <> (fresh_dif_abs IS NULL))
   OR coalesce(abs(stored_acuracia - fresh_acuracia) > 1e-9, (stored_acuracia IS NULL) <> (fresh_acuracia IS NULL))
"""

# The older job names columns by ordered patterns matched against whole slugs.
_PATTERN_NAME = (
    "CASE WHEN regexp_full_match(slug, 'qtd._erp?') THEN 'qtd_erp' "
    "WHEN regexp_full_match(slug, 'qtd._wms?') THEN 'qtd_wms' "
    "WHEN regexp_full_match(slug, 'qtd._dif.?') THEN 'qtd_dif' "
    "WHEN regexp_full_match(slug, 'valor_dif.?') THEN 'valor_dif' "
    "WHEN slug = 'status' THEN 'status' WHEN slug = 'id' THEN 'id' WHEN slug = 'item' THEN 'item_id' "
    "WHEN regexp_full_match(slug, 'descrição|descricao') THEN 'descricao' WHEN slug = 'motivo' THEN 'motivo' "
    "ELSE slug END"
)
_ERP_SHEETS_BY_PATTERN = _ERP_SHEETS.replace("CASE WHEN slug = 'item' THEN 'item_id' ELSE slug END", _PATTERN_NAME)
_V1_COMPUTED = f"({_or_zero('qtd_wms')} - {_or_zero('qtd_erp')})"

RECONCILE_UPSERT_SQL = f"""
WITH {_ERP_SHEETS_BY_PATTERN},
v1_batch AS (
  SELECT {_iso('file_name')} AS dt_inventario, id, item_id, descricao, status,
    {_or_zero('qtd_erp')} AS qtd_erp, {_or_zero('qtd_wms')} AS qtd_wms, {_V1_COMPUTED} AS qtd_dif,
    {_decimal(_strip('valor_dif'))} AS valor_dif, motivo, {_store('file_name', False)} AS loja, {_TS} AS ingestion_ts,
    {_cents_differ(_decimal(_strip('qtd_dif')), _V1_COMPUTED)} AS flag_inconsistencia,
    modified_at, source_file, source_row
  FROM erp_text WHERE has_erp AND has_wms AND NOT ({_iso_text('file_name')} <> '' AND {_iso('file_name')} IS NULL)
), merged AS (
  SELECT {_HIST_COLS}, NULL::BOOLEAN AS flag_inconsistencia, NULL::TIMESTAMP AS modified_at,
    NULL::VARCHAR AS source_file, NULL::BIGINT AS source_row
  FROM inventory_history
  UNION ALL SELECT {_HIST_COLS}, flag_inconsistencia, modified_at, source_file, source_row FROM v1_batch
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dt_inventario, id, loja, item_id
      ORDER BY ingestion_ts IS NULL DESC, ingestion_ts DESC, modified_at DESC NULLS LAST,
        source_file DESC NULLS LAST, source_row DESC NULLS LAST, {_VALUE_ORDER},
        flag_inconsistencia DESC NULLS LAST) AS rn
    FROM merged) WHERE rn = 1
)
SELECT {_HIST_COLS}, flag_inconsistencia, abs(qtd_dif) AS dif_abs,
  CASE WHEN qtd_wms IS NULL OR qtd_wms = 0 THEN NULL ELSE greatest(0.0, least(1.0, 1 - abs(qtd_dif) / qtd_wms)) END AS acuracia
FROM latest WHERE dt_inventario >= {_cutoff(_DAY)}
"""
