"""Data quality checks and repairs for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import quality, trading_days
from closebook.operators.relational import union_all
from closebook.operators.sieve import sparse_join
from closebook.operators.skew import lookup_join
from closebook.plans import maintenance
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    MEASURES,
    SOURCES,
    STAGE_MANUAL,
    STAGING_TABLES,
    SYMBOLS,
)
from closebook.scratch import materialize

_CHECKED_TABLES = (SOURCES, DATA_FILES, EXCHANGES, SYMBOLS, BARS, *STAGING_TABLES)


def check_logical_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys."""
    return maintenance.check_keys(
        create_sandbox_warehouse(spark, data_dir, BARS, SYMBOLS, EXCHANGES, DATA_FILES)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in stored and staged rows."""
    return maintenance.check_foreign_keys(
        create_sandbox_warehouse(spark, data_dir, *_CHECKED_TABLES)
    )


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, length violations and malformed paths in each stored and staged column."""
    tables = read_tables(spark, data_dir, *_CHECKED_TABLES)
    return union_all(map(quality.constraint_report, tables, _CHECKED_TABLES))


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid bars by validation rule, with their source files."""
    return maintenance.check_bars(
        create_sandbox_warehouse(spark, data_dir, BARS, DATA_FILES)
    )


def cross_source_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which two sources' closes for a symbol differ by more than 1%."""
    return quality.find_source_discrepancies(*read_tables(spark, data_dir, BARS))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's history, to request again from the vendor."""
    return trading_days.find_trading_gaps(*read_tables(spark, data_dir, BARS, SYMBOLS))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that stopped trading or never had a price."""
    return trading_days.find_stale_symbols(*read_tables(spark, data_dir, BARS, SYMBOLS))


def deduplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bars and return each remaining bar with its original number of copies."""
    warehouse = create_sandbox_warehouse(spark, data_dir, BARS, DATA_FILES)
    copy_counts = maintenance.deduplicate_bars(warehouse).selectExpr(
        "keeper_id AS bar_id", "copies"
    )
    return (
        warehouse.read(BARS)
        .select("bar_id", "source_id", "symbol_id", "file_id", "trade_date", *MEASURES)
        .join(copy_counts, "bar_id", "left")
        .withColumn("copies", F.coalesce("copies", F.lit(1)))
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three repairs and return each remaining bar with its original symbol id and number of copies."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, STAGE_MANUAL, DATA_FILES, SYMBOLS, BARS
    )
    original_ids = warehouse.read(BARS).selectExpr(
        "bar_id", "symbol_id AS old_symbol_id"
    )
    maintenance.repair_warehouse(warehouse)
    copy_counts = warehouse.read(maintenance.REPEATED_BARS).selectExpr(
        "keeper_id AS bar_id", "copies"
    )
    merged = warehouse.read(maintenance.SYMBOL_MERGES).filter("target_id IS NOT NULL")
    reassigned = lookup_join(
        original_ids,
        merged.selectExpr("symbol_id AS old_symbol_id"),
        "old_symbol_id",
        "bar_id",
        "semi",
    )
    stored_bars = warehouse.read(BARS)
    bars = sparse_join(
        stored_bars,
        materialize(reassigned.join(copy_counts, "bar_id", "full")),
        ["bar_id"],
        "left",
    )
    bars = bars.withColumn("old_symbol_id", F.coalesce("old_symbol_id", "symbol_id"))
    listings = warehouse.read(SYMBOLS).selectExpr(
        "symbol_id", "exchange_id", "source_id AS symbol_source_id"
    )
    return lookup_join(
        bars, listings, "symbol_id", spread_by="bar_id", how="left", hot_in=stored_bars
    ).selectExpr(
        *(
            "bar_id",
            "source_id",
            "old_symbol_id",
            "symbol_id",
            "exchange_id",
            "symbol_source_id",
            "file_id",
        ),
        *("trade_date", *MEASURES, "coalesce(copies, 1) AS copies"),
    )
