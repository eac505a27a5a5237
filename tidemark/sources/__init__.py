"""Readers with declared schemas, and table sinks."""

from tidemark.sources.tables import SCHEMAS, read_table, read_stream, read_csv
from tidemark.sources.sinks import write_table, overwrite_partitions, export_csv

__all__ = ["SCHEMAS", "read_table", "read_stream", "read_csv", "write_table", "overwrite_partitions", "export_csv"]
