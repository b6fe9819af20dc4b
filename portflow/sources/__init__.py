"""Readers and writers: Parquet input tables, headed CSV, and input checks."""

from portflow.sources.checked import MissingInput, SourceCheck, checked_source, source_report
from portflow.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = [
    "SCHEMAS",
    "MissingInput",
    "SourceCheck",
    "Tables",
    "checked_source",
    "read_table",
    "source_report",
    "table_path",
]
