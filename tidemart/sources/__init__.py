"""Readers for the input tables, batch and streaming."""

from tidemart.sources.tables import (
    APP_LOGS,
    BASE_PROVINCE,
    CHANGE_LOG,
    SKU_INFO,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "APP_LOGS",
    "BASE_PROVINCE",
    "CHANGE_LOG",
    "SKU_INFO",
    "read_table",
    "stream_table",
    "table_path",
]
