"""Sources and sinks: the report tables, CSV ingest, typed ingest, views and writes."""

from wardstat.sources.tables import (
    AGE_GROUPS,
    COUNT_COLUMNS,
    DERIVED_MEASURES,
    FLAG_COLUMNS,
    MEASURE_TEXT_COLUMNS,
    RAW_REPORT_SCHEMA,
    TYPED_REPORT_COLUMNS,
    CSV_READ_OPTIONS,
    apply_schema,
    cut_lineage,
    ingest_report_files,
    new_run_id,
    publish_all,
    publish_and_read,
    publish_batch,
    publish_table,
    read_batches,
    read_published,
    read_report_csv,
    read_table,
    shared_dir,
    sql_view,
)

__all__ = [
    "AGE_GROUPS",
    "COUNT_COLUMNS",
    "DERIVED_MEASURES",
    "FLAG_COLUMNS",
    "MEASURE_TEXT_COLUMNS",
    "RAW_REPORT_SCHEMA",
    "TYPED_REPORT_COLUMNS",
    "CSV_READ_OPTIONS",
    "apply_schema",
    "cut_lineage",
    "ingest_report_files",
    "new_run_id",
    "publish_all",
    "publish_and_read",
    "publish_batch",
    "publish_table",
    "read_batches",
    "read_published",
    "read_report_csv",
    "read_table",
    "shared_dir",
    "sql_view",
]
