"""Readers of the raw tables and writers of result tables."""

from statframe.sources.tables import SCHEMAS, read_table, table_file
from statframe.sources.sinks import append_by_position, save_table, write_sorted

__all__ = ["SCHEMAS", "read_table", "table_file", "save_table", "append_by_position", "write_sorted"]
