"""Readers: the raw Parquet source tables and the text formats the mining jobs take."""

from starmine.sources.tables import read_table, read_tables

__all__ = [
    "read_table",
    "read_tables",
]
