"""Freshness tracking for tables derived from bars and symbols."""

import hashlib

from pyspark.sql import DataFrame

from closebook.schema import BARS, SYMBOLS
from closebook.sources.change import Change
from closebook.sources.versions import Tables


def mark_current(change: Change, table_name: str) -> None:
    """Mark a derived table as up to date with bars and symbols, and enable change logging."""
    change.version.bookmarks[table_name] = _get_change_token(change)
    change.version.records_changes = True


def is_current(tables: Tables, table_name: str) -> bool:
    return table_name in tables.version.bookmarks and tables.version.bookmarks[
        table_name
    ] == _get_change_token(tables)


def read_if_current(tables: Tables, table_name: str) -> DataFrame | None:
    """Return the derived table, or None if it is unpublished or was not refreshed after bars or symbols changed."""
    return tables.read(table_name) if is_current(tables, table_name) else None


def _get_change_token(tables: Tables) -> int:
    """Return a hash of the segment metadata that changes on every write to bars or symbols."""
    segments = [
        (segment.path, segment.runs)
        for table in (BARS, SYMBOLS)
        for segment in tables.segments(table)
    ]
    return int.from_bytes(hashlib.sha256(repr(segments).encode()).digest()[:8])
