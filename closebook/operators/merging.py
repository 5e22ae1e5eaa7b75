"""Shared helpers for upserting into exchanges, symbols and bars."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from closebook.operators.relational import null_safe_join, non_key_struct


class MergeResult(NamedTuple):
    """The rows a merge changes: inserts without ids assigned yet, and updates with their new values."""

    inserts: DataFrame
    updates: DataFrame


def join_incoming(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join existing and incoming rows on a null-safe key, nesting incoming values in the struct ``new``."""
    return null_safe_join(
        existing, incoming.select(*key, non_key_struct(incoming, key).alias("new")), key
    )


def apply_incoming_values(matched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of the matched rows with their incoming values."""
    return matched.selectExpr(
        *[
            f"new.{name}" if name in columns else name
            for name in matched.columns
            if name != "new"
        ]
    )


def find_unmatched_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key does not exist yet. Existing keys are deduplicated first to avoid skew."""
    return null_safe_join(incoming, existing.select(*key).distinct(), key, "left_anti")
