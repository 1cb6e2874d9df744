"""Sources and sinks: delivered tables, text and CSV files, catalog tables, JDBC."""

from unionframe.sources.files import (
    Field,
    batch_export_name,
    cut_fields,
    parse_fixed_width,
    read_csv,
    scan_text_lines,
    write_csv,
    write_jdbc,
)
from unionframe.sources.tables import (
    all_text_schema,
    create_staging_table,
    create_table_as,
    drop_table,
    read_table,
    replace_table,
    scan_table,
    stage_all_text,
)

__all__ = [
    "Field",
    "all_text_schema",
    "batch_export_name",
    "create_staging_table",
    "create_table_as",
    "cut_fields",
    "drop_table",
    "parse_fixed_width",
    "read_csv",
    "read_table",
    "replace_table",
    "scan_table",
    "scan_text_lines",
    "stage_all_text",
    "write_csv",
    "write_jdbc",
]
