"""Typed table sources and snapshot sinks."""

from chatlake.sources.tables import SchemaMismatch, load_table, read_table, read_tables, table_path
from chatlake.sources.sinks import append_rows, read_parquet, store_rows, write_snapshot

__all__ = ["SchemaMismatch", "load_table", "read_table", "read_tables", "table_path", "append_rows", "read_parquet",
           "store_rows", "write_snapshot"]
