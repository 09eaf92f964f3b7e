"""Sources and sinks: extract files, warehouse tables and views."""

from strata.sources.feeds import file_lines, parse_fields, parse_lines, read_feed
from strata.sources.warehouse import (
    ColumnMismatch,
    Warehouse,
    append_rows,
    full_refresh,
    publish_view,
    put_load,
    read_rows,
    read_table,
    table_exists,
)

__all__ = [
    "ColumnMismatch",
    "Warehouse",
    "append_rows",
    "file_lines",
    "full_refresh",
    "parse_fields",
    "parse_lines",
    "publish_view",
    "put_load",
    "read_feed",
    "read_rows",
    "read_table",
    "table_exists",
]
