"""Readers and writers for the raw tables: files, managed tables and JDBC."""

from shelflife.sources.tables import TABLE_NAMES, Tables, load_tables, read_table

__all__ = ["TABLE_NAMES", "Tables", "load_tables", "read_table"]
