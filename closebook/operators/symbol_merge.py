"""Upsert listings from validated price feed and symbol list rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import normalize_text
from closebook.operators.lineage import with_lock_state
from closebook.operators.merging import (
    MergeResult,
    apply_incoming_values,
    join_incoming,
    find_unmatched_rows,
)
from closebook.operators.relational import last_per_key, prefer_lowest_id
from closebook.schema import LINEAGE_COLUMNS, UNKNOWN_TYPE

# The two keys that feeds use to identify a listing.
LISTING_KEY = ("ticker", "exchange_id")
TICKER_KEY = ("ticker",)


def with_ticker(symbols: DataFrame) -> DataFrame:
    """Add ``ticker``, the normalized form of ``symbol`` used for matching."""
    return symbols.withColumn("ticker", normalize_text("symbol"))


def _to_symbol_records(rows: DataFrame, name: Column) -> DataFrame:
    return rows.select(
        F.col("ticker").alias("symbol"),
        "exchange_id",
        F.lit(UNKNOWN_TYPE).cast("bigint").alias("type_id"),
        *LINEAGE_COLUMNS,
        name.cast("string").alias("name"),
        F.lit(None).cast("string").alias("description"),
    )


def find_new_symbols(
    symbols: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    from_last_row: bool = False,
    name: str | None = None,
) -> DataFrame:
    """Return one new symbol per ``key`` missing from ``symbols``, with lineage from its first or last staged row."""
    order = ["row_id" if from_last_row else prefer_lowest_id("row_id")]
    listings = last_per_key(
        rows.select("row_id", *LISTING_KEY, *LINEAGE_COLUMNS), key, order
    )
    return _to_symbol_records(
        find_unmatched_rows(listings, with_ticker(symbols), key), F.lit(name)
    )


def merge_symbol_lists(symbols: DataFrame, rows: DataFrame, user: str) -> MergeResult:
    """Insert new listings from the symbol lists and update changed names.

    Missing names are filled in, but a name is never set to null. Locks protect prices and descriptions, not names.
    """
    existing = with_ticker(symbols)
    latest = last_per_key(
        rows.select("row_id", *LISTING_KEY, "name", *LINEAGE_COLUMNS),
        LISTING_KEY,
        ["row_id"],
    )
    renamed = join_incoming(
        existing, latest.filter("name IS NOT NULL"), LISTING_KEY
    ).filter("NOT name <=> new.name")
    new_listings = find_unmatched_rows(latest, existing, LISTING_KEY).withColumn(
        "changed_by", F.lit(user)
    )
    return MergeResult(
        inserts=_to_symbol_records(new_listings, F.col("name")),
        updates=apply_incoming_values(
            renamed, ["name", "source_id", "file_id", "changed_at"]
        ),
    )


def merge_manual_lists(
    symbols: DataFrame, rows: DataFrame, files: DataFrame
) -> MergeResult:
    """Merge manually downloaded lists on ticker only. New tickers use their description as their name.

    An update also moves the symbol to the list's exchange, so it applies only to symbols that already
    have a description; otherwise all listings of a ticker would end up on one exchange.
    """
    existing = with_ticker(symbols)
    incoming = rows.select(
        "row_id",
        *LISTING_KEY,
        F.trim("description").alias("description"),
        *LINEAGE_COLUMNS,
    )
    latest = last_per_key(incoming, TICKER_KEY, ["row_id"])
    changed = join_incoming(existing, latest, TICKER_KEY).filter(
        "description != new.description"
    )
    unlocked = with_lock_state(changed, files, "symbol_id", hot_in=symbols).filter(
        "file_locked IS NOT TRUE"
    )
    return MergeResult(
        inserts=_to_symbol_records(
            find_unmatched_rows(latest, existing, TICKER_KEY), F.col("description")
        ),
        updates=apply_incoming_values(
            unlocked, ["description", "exchange_id", *LINEAGE_COLUMNS]
        ),
    )


def backfill_sources(symbols: DataFrame, manual_rows: DataFrame) -> DataFrame:
    """Return symbol updates that fill a null ``source_id`` from the latest matching manual list row that has one."""
    incoming = with_ticker(manual_rows.filter("source_id IS NOT NULL")).select(
        "ticker", "row_id", "source_id"
    )
    latest = last_per_key(incoming, TICKER_KEY, ["row_id"])
    return apply_incoming_values(
        join_incoming(
            with_ticker(symbols.filter("source_id IS NULL")), latest, TICKER_KEY
        ),
        ["source_id"],
    )
