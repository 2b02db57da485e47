"""Readers and writers: Parquet tables, quoted CSV files and run folders."""

from closeflow.sources.tables import TABLES, read_table, read_tables

__all__ = ["TABLES", "read_table", "read_tables"]
