"""Table sources and sinks: declared schemas, raw reads, new targets, staging, views."""

from trestle.sources.schemas import (
    COVERAGE_STAGING,
    DAILY_DOSES,
    DAILY_OUTCOMES,
    MEMBERSHIPS,
    PRODUCTS,
    PROPERTY_SALES,
    PURCHASES,
    RAW_TABLES,
    schema_of,
)
from trestle.sources.tables import (
    cast_to_schema,
    new_target,
    path_is_missing,
    publish_view,
    read_raw,
    read_table,
    stage_table,
    store_view,
    stream_path,
    table_path,
    table_statement,
    work_dir,
    write_new_table,
)

__all__ = [
    "COVERAGE_STAGING",
    "DAILY_DOSES",
    "DAILY_OUTCOMES",
    "MEMBERSHIPS",
    "PRODUCTS",
    "PROPERTY_SALES",
    "PURCHASES",
    "RAW_TABLES",
    "cast_to_schema",
    "new_target",
    "path_is_missing",
    "publish_view",
    "read_raw",
    "read_table",
    "schema_of",
    "stage_table",
    "store_view",
    "stream_path",
    "table_path",
    "table_statement",
    "work_dir",
    "write_new_table",
]
