"""Readers and writers for the shop's tables and request logs."""

from pitstop.sources.tables import SCHEMAS, read_table, read_tables, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "read_tables", "stream_table", "table_path"]
