"""stocktake: Spark jobs that turn folders of messy warehouse stock-count and ERP
reconciliation spreadsheets into clean, typed, deduplicated tables for dashboards.

Modules:
  functions  Column -> Column parsers and formatters (Brazilian numbers, day-first dates,
             header slugs, file-name dates and stores).
  sources    Table loading, folder manifests, SpreadsheetML / xlsx / CSV scans, history reads.
  operators  DataFrame -> DataFrame steps: header detection on cell grids, cleaning,
             reconciliation, history merge, reports and sinks.
  plans      End-to-end jobs built from the operators.
  streaming  Structured Streaming versions of the count ingest and the ERP refresh.
"""

__version__ = "0.1.0"
