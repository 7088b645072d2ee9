"""Scans and sinks: raw inputs, layer tables, partitioned writes and SQL registration."""

from inspectra.sources.tables import (
    SchemaMismatch,
    conform,
    discover_tables,
    query_gold,
    read_csv,
    read_partitioned,
    read_raw,
    read_raw_tables,
    read_table,
    register_tables,
    table_path,
    write_partitioned,
    write_table,
)

__all__ = [
    "SchemaMismatch",
    "conform",
    "discover_tables",
    "query_gold",
    "read_csv",
    "read_partitioned",
    "read_raw",
    "read_raw_tables",
    "read_table",
    "register_tables",
    "table_path",
    "write_partitioned",
    "write_table",
]
