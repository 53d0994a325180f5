"""Readers and writers: scans, streams, upserts and partition publishing."""

from eventide.sources.readers import (
    read_event_docs,
    read_table,
    scan_documents,
    scan_table,
    stream_files,
    stream_table,
    table_path,
)
from eventide.sources.tables import (
    enforce_contract,
    ensure_table,
    read_published,
    replace_partitions,
    replace_table,
    upsert_by_key,
    write_partitioned,
    write_sorted,
)

__all__ = [
    "enforce_contract",
    "ensure_table",
    "read_event_docs",
    "read_published",
    "read_table",
    "replace_partitions",
    "replace_table",
    "scan_documents",
    "scan_table",
    "stream_files",
    "stream_table",
    "table_path",
    "upsert_by_key",
    "write_partitioned",
    "write_sorted",
]
