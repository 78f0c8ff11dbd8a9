"""Readers and writers for the file formats the datasets arrive in."""

from cleanlens.sources.files import (
    MISSING_TOKENS,
    MonthlyFiles,
    clean_text_table,
    null_tokens,
    read_csv_multiline,
    read_csv_strings,
    read_delimited,
    read_monthly_files,
    read_parquet,
    read_table,
    read_text_or_parquet,
    read_zones,
    table_path,
    type_text_columns,
    union_by_name,
    write_csv,
    write_parquet,
)

__all__ = [
    "MISSING_TOKENS",
    "MonthlyFiles",
    "clean_text_table",
    "null_tokens",
    "read_csv_multiline",
    "read_csv_strings",
    "read_delimited",
    "read_monthly_files",
    "read_parquet",
    "read_table",
    "read_text_or_parquet",
    "read_zones",
    "table_path",
    "type_text_columns",
    "union_by_name",
    "write_csv",
    "write_parquet",
]
