"""Readers, writers and table maintenance: declared-schema scans, partitioned
Parquet and CSV sinks, atomic rewrites and file compaction."""

from starlathe.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
