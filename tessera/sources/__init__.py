"""Readers for the raw tables and file formats, and sinks for results."""

from tessera.sources.tables import SCHEMAS, read_table, stream_table

__all__ = ["SCHEMAS", "read_table", "stream_table"]
