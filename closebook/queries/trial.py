"""Helpers for setting up a sandbox run on a snapshot and inspecting its results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.text import normalize_text
from closebook.operators.skew import lookup_join
from closebook.schema import (
    BARS,
    DATA_FILES,
    DELIVERIES,
    EXCHANGES,
    LANDING_FILES,
    MEASURES,
    SYMBOLS,
    Table,
)
from closebook.scratch import scratch_path
from closebook.sources.feeds import Feed
from closebook.sources.landing import PackedLanding, RestoredFolder
from closebook.sources.snapshot import Snapshot
from closebook.sources.versions import INSERTED, KEPT, UPDATED
from closebook.sources.warehouse import Warehouse

BAR_COLUMNS = (
    "bar_id",
    "old_bar_id",
    "source_id",
    "exchange_id",
    "symbol",
    "trade_date",
    *MEASURES,
)
SYMBOL_COLUMNS = (
    "symbol_id",
    "old_symbol_id",
    "source_id",
    "type_id",
    "exchange_id",
    "symbol",
    "name",
    "description",
)
EXCHANGE_ATTRIBUTES = (
    "code",
    "description",
    "country",
    "currency",
    "suffix",
    "timezone",
    "is_intraday",
    "last_trade",
    "advances",
    "declines",
    "wiki_url",
)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [Snapshot(spark, data_dir).read(table) for table in tables]


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse seeded with the snapshot's ``tables``."""
    return Warehouse.adopt(
        Snapshot(spark, data_dir), scratch_path(spark, "warehouse"), tables
    )


def create_sandbox_landing(
    spark: SparkSession, data_dir: str, *feeds: Feed, delivery: Table = LANDING_FILES
) -> RestoredFolder:
    """Create a landing folder from one of the snapshot's deliveries, optionally limited to the given ``feeds``."""
    landing = RestoredFolder(spark, scratch_path(spark, "landing"))
    land(landing, data_dir, delivery, *feeds)
    return landing


def land(landing: RestoredFolder, data_dir: str, delivery: Table, *feeds: Feed) -> None:
    landing.land(
        PackedLanding(Snapshot(landing.spark, data_dir).read(delivery)),
        [feed.folder for feed in feeds],
    )


def _is_sandbox_id(warehouse: Warehouse, table: Table) -> Column:
    """Return a predicate matching ids assigned by the sandbox run, which are above the snapshot's high-water mark."""
    high_water_marks = warehouse.version.adopted_ids
    return (
        F.col(table.id_column) > high_water_marks[table.id_column]
        if high_water_marks
        else F.lit(False)
    )


def with_original_id(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Add each row's id from before the sandbox run, or null if the run inserted the row."""
    old_id = F.when(~_is_sandbox_id(warehouse, table), F.col(table.id_column))
    return df.withColumn(f"old_{table.id_column}", old_id)


def after_load(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table after a single load, with each row's original id and ``action``."""
    return with_original_id(warehouse, table, warehouse.read_with_actions(table))


def read_table_after_ingest(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the table after any number of ingests, with original ids and ``action``.

    Rows from newly ingested files also get the file's ``path`` and ``modified_at``.
    """
    df = with_original_id(warehouse, table, warehouse.read(table))
    is_from_new_file = _is_sandbox_id(warehouse, DATA_FILES)
    delivered_files = (
        warehouse.read(DELIVERIES)
        .filter("file_id IS NOT NULL")
        .select("file_id", "path", "modified_at")
    )
    changed = lookup_join(
        df.filter(is_from_new_file),
        delivered_files,
        "file_id",
        spread_by=table.id_column,
    )
    unchanged = df.filter(~is_from_new_file | F.isnull("file_id")).withColumn(
        "action", F.lit(KEPT)
    )
    action = F.when(F.isnull(f"old_{table.id_column}"), INSERTED).otherwise(UPDATED)
    return changed.withColumn("action", action).unionByName(
        unchanged, allowMissingColumns=True
    )


def with_listing(warehouse: Warehouse, bars: DataFrame) -> DataFrame:
    """Add each bar's current exchange, ticker and name."""
    listings = warehouse.read(SYMBOLS).select(
        "symbol_id", "exchange_id", "symbol", "name"
    )
    return lookup_join(
        bars, listings, "symbol_id", spread_by="bar_id", how="left", hashed=True
    )


def get_ingested_bars(warehouse: Warehouse) -> DataFrame:
    """Return all bars after the sandbox run's ingests, each with its listing and ``action``."""
    return with_listing(warehouse, read_table_after_ingest(warehouse, BARS)).select(
        *BAR_COLUMNS, "path", "action"
    )


def get_bars_by_natural_key(
    warehouse: Warehouse, bars: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return bars keyed by exchange code and ticker instead of surrogate ids, with their source file's path.

    All ``bars`` must come from landed files.
    """
    stored_bars = warehouse.read(BARS)
    delivered_files = (
        warehouse.read(DELIVERIES)
        .filter("file_id IS NOT NULL")
        .select("file_id", "path", "modified_at")
    )
    exchange_codes = warehouse.read(EXCHANGES).select(
        "exchange_id", normalize_text("code").alias("exchange_code")
    )
    listings = warehouse.read(SYMBOLS).select(
        "symbol_id", "exchange_id", "symbol", "name"
    )
    bars = lookup_join(
        bars, delivered_files, "file_id", "bar_id", hot_in=stored_bars, hashed=True
    )
    listings = listings.join(exchange_codes, "exchange_id", "left")
    bars = lookup_join(
        bars, listings, "symbol_id", "bar_id", "left", stored_bars, hashed=True
    )
    return bars.select(
        "source_id",
        "exchange_code",
        "symbol",
        "trade_date",
        "name",
        *MEASURES,
        "path",
        *extra_columns,
    )
