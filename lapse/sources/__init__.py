"""Readers and writers for the raw subscription tables."""

from lapse.sources.raw import (
    RAW_SCHEMAS,
    RAW_TABLES,
    SchemaMismatch,
    conform,
    convert_raw_tables,
    read_csv,
    read_raw,
    table_path,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatch",
    "conform",
    "convert_raw_tables",
    "read_csv",
    "read_raw",
    "table_path",
]
