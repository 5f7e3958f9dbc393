"""Reading and writing the account tables."""

from scrubjay.sources.tables import load_tables, read_table, table_path

__all__ = ["load_tables", "read_table", "table_path"]
