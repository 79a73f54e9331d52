"""Readers for Parquet tables, headerless CSV files and JDBC databases; table sinks."""

from dugout.sources.tables import read_table
from dugout.sources.sinks import overwrite_table, write_table_if_absent, table_exists

__all__ = ["read_table", "overwrite_table", "write_table_if_absent", "table_exists"]
