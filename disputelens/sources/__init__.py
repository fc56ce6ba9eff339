"""Readers and writers: declared-schema Parquet tables, delimited text and sinks."""

from disputelens.sources.tables import read_table, read_tables
from disputelens.sources.text import csv_scan, csv_scan_delimited, csv_sink
from disputelens.sources.parquet import csv_to_parquet, parquet_scan, parquet_sink

__all__ = [
    "read_table",
    "read_tables",
    "csv_scan",
    "csv_scan_delimited",
    "csv_sink",
    "csv_to_parquet",
    "parquet_scan",
    "parquet_sink",
]
