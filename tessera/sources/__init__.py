"""Readers for the raw tables, CSV exports and frame landing folders."""

from tessera.sources.tables import SCHEMAS, read_table, table_path
from tessera.sources.csv import csv_scan, csv_scan_multiline

__all__ = ["SCHEMAS", "read_table", "table_path", "csv_scan", "csv_scan_multiline"]
