"""Readers and writers for the collector's tables."""

from cairn.sources.tables import read_table, load_requests, scan_events, table_path

__all__ = ["read_table", "load_requests", "scan_events", "table_path"]
