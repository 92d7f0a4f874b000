"""Reading feeds and writing results: Parquet tables, JSON-lines folders, small lookups."""

from reviewlens.sources.json_io import json_roundtrip, json_scan, json_sink, table_from_rows
from reviewlens.sources.tables import read_feed, read_table, table_path

__all__ = [
    "json_roundtrip",
    "json_scan",
    "json_sink",
    "read_feed",
    "read_table",
    "table_from_rows",
    "table_path",
]
