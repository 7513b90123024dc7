"""Every job with expected SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from stocktake.plans import counts, erp, files, expected_sql as R, publish, reports
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "drop_blank_rows": (counts.drop_blank_rows, R.DROP_BLANK_ROWS_SQL),
    "coerce_datetime": (counts.coerce_datetime, R.COERCE_DATETIME_SQL),
    "coerce_numeric_columns": (counts.coerce_numeric_columns, R.COERCE_NUMERIC_COLUMNS_SQL),
    "last_months_by_data": (counts.last_months_by_data, R.LAST_MONTHS_BY_DATA_SQL),
    "clean_inventory": (counts.clean_inventory, R.CLEAN_INVENTORY_SQL),
    "audit_funnel": (counts.audit_funnel, R.AUDIT_FUNNEL_SQL),
    "date_coverage": (counts.date_coverage, R.DATE_COVERAGE_SQL),
    "guard_non_empty": (counts.guard_non_empty, R.GUARD_NON_EMPTY_SQL),
    "quarantine_bad_dates": (counts.quarantine_bad_dates, R.QUARANTINE_BAD_DATES_SQL),
    "count_difference_check": (counts.count_difference_check, R.COUNT_DIFFERENCE_CHECK_SQL),
    "unparsed_number_report": (counts.unparsed_number_report, R.UNPARSED_NUMBER_REPORT_SQL),
    "parse_number_ptbr": (counts.parse_number_ptbr, R.PARSE_NUMBER_PTBR_SQL),
    "parse_timestamp_dayfirst": (counts.parse_timestamp_dayfirst, R.PARSE_TIMESTAMP_DAYFIRST_SQL),
    "column_profile": (counts.column_profile, R.COLUMN_PROFILE_SQL),
    "fold_text": (counts.fold_text_job, R.FOLD_TEXT_SQL),
    "month_cutoff": (counts.month_cutoff_job, R.MONTH_CUTOFF_SQL),
    "format_timestamp": (counts.format_timestamp_job, R.FORMAT_TIMESTAMP_SQL),
    "file_manifest": (files.file_manifest, R.FILE_MANIFEST_SQL),
    "classify_files": (files.classify_files, R.CLASSIFY_FILES_SQL),
    "limit_files": (files.limit_files, R.LIMIT_FILES_SQL),
    "filename_date": (files.filename_date, R.FILENAME_DATE_SQL),
    "filename_store": (files.filename_store_job, R.FILENAME_STORE_SQL),
    "add_lineage": (erp.add_lineage, R.ADD_LINEAGE_SQL),
    "last_months_by_clock": (erp.last_months_by_clock, R.LAST_MONTHS_BY_CLOCK_SQL),
    "order_by_ingestion": (reports.order_by_ingestion, R.ORDER_BY_INGESTION_SQL),
    "project_canonical": (erp.project_canonical, R.PROJECT_CANONICAL_SQL),
    "impute_quantities": (erp.impute_quantities, R.IMPUTE_QUANTITIES_SQL),
    "recompute_difference": (erp.recompute_difference, R.RECOMPUTE_DIFFERENCE_SQL),
    "flag_inconsistency": (erp.flag_inconsistency, R.FLAG_INCONSISTENCY_SQL),
    "normalize_erp": (erp.normalize_erp, R.NORMALIZE_ERP_SQL),
    "accuracy_metrics": (erp.accuracy_metrics_job, R.ACCURACY_METRICS_SQL),
    "distinct_dates": (erp.distinct_dates, R.DISTINCT_DATES_SQL),
    "anti_join_dates": (erp.anti_join_dates, R.ANTI_JOIN_DATES_SQL),
    "replace_history_dates": (erp.replace_history_dates, R.REPLACE_HISTORY_DATES_SQL),
    "upsert_history": (erp.upsert_history, R.UPSERT_HISTORY_SQL),
    "dedupe_keep_latest": (erp.dedupe_keep_latest, R.DEDUPE_KEEP_LATEST_SQL),
    "file_row_counts": (erp.file_row_counts, R.FILE_ROW_COUNTS_SQL),
    "run_summary": (erp.run_summary, R.RUN_SUMMARY_SQL),
    "accuracy_by_store_date": (reports.accuracy_by_store_date, R.ACCURACY_BY_STORE_DATE_SQL),
    "top_divergent_items": (reports.top_divergent_items, R.TOP_DIVERGENT_ITEMS_SQL),
    "preview": (reports.preview, R.PREVIEW_SQL),
    "reconcile_upsert": (erp.reconcile_upsert, R.RECONCILE_UPSERT_SQL),
    "reconcile_upsert_written": (publish.reconcile_upsert, R.RECONCILE_UPSERT_SQL),
    "stale_history_metrics": (reports.stale_history_metrics, R.STALE_HISTORY_METRICS_SQL),
}
ORDERED = {"order_by_ingestion"}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, data_dir):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    if name in ORDERED:
        assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert_same_rows(got, want)
