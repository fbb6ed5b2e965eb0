"""Readers and writers: declared-schema scans of the raw tables and table, CSV and NDJSON sinks."""

from quarry.sources.tables import read_source, read_table

__all__ = ["read_source", "read_table"]
