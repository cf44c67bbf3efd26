"""Scans: partitions, snapshots, stored queries, remote databases, dictionaries, versioned cells."""

from sluice.sources.cells import FEED_QUALIFIERS, latest_cells
from sluice.sources.dictionary import scan_dictionary
from sluice.sources.sql import load_query_text, scan_sql
from sluice.sources.tables import normalize_date, read_table, scan_partition, scan_snapshot

__all__ = [
    "FEED_QUALIFIERS",
    "latest_cells",
    "load_query_text",
    "normalize_date",
    "read_table",
    "scan_dictionary",
    "scan_partition",
    "scan_snapshot",
    "scan_sql",
]
