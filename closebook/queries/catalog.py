"""Queries for the catalog, bar storage and row lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions import paths
from closebook.operators import lineage
from closebook.operators.relational import union_all
from closebook.plans import catalog, maintenance
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    LANDING_FILES,
    SOURCES,
    SYMBOL_TYPES,
    SYMBOLS,
)
from closebook.scratch import scratch_path
from closebook.sources.feeds import source_id_for_path


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse with the snapshot's sources and return its seed rows with their parent ids."""
    [sources] = read_tables(spark, data_dir, SOURCES)
    warehouse = catalog.create_warehouse(
        spark, scratch_path(spark, "warehouse"), sources
    )
    seed_tables = (
        (SOURCES, "name", "parent_id"),
        (SYMBOL_TYPES, "name", "NULL"),
        (DATA_FILES, "file_name", "source_id"),
        (EXCHANGES, "code", "file_id"),
    )
    return union_all(
        warehouse.read(table)
        .selectExpr(
            f"'{table.name}'", table.id_column, name_column, f"bigint({parent_expr})"
        )
        .toDF("table_name", "id", "name", "parent")
        for table, name_column, parent_expr in seed_tables
    )


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each delivered file under its folder's source and return all outcomes, including rejections."""
    [landing_files] = read_tables(spark, data_dir, LANDING_FILES)
    requests = landing_files.select(
        "path", source_id_for_path(F.col("path")).alias("source_id")
    )
    return catalog.register_files(
        create_sandbox_warehouse(spark, data_dir, SOURCES, DATA_FILES), requests
    )


def write_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new copy of the bars and return its control totals per year and source."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    maintenance.store_bars(warehouse, *read_tables(spark, data_dir, BARS))
    return (
        warehouse.read(BARS)
        .groupBy(F.year("trade_date").alias("trade_year"), "source_id")
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("symbol_id").alias("symbol_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("close").alias("close_sum"),
            F.sum("volume").alias("volume_sum"),
        )
    )


def file_path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each registered path into the components that the loads use."""
    return lineage.split_file_paths(*read_tables(spark, data_dir, DATA_FILES))


def file_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registered file's exchange from its path, by each of the three methods that the loads use."""
    files, exchanges = read_tables(spark, data_dir, DATA_FILES, EXCHANGES)
    extractors = {
        "prefix": paths.name_prefix,
        "parent_folder": paths.parent_folder,
        "stem": paths.stem,
    }
    return union_all(
        lineage.resolve_file_exchanges(files, exchanges, extract_code)
        .filter("exchange_id IS NOT NULL")
        .select(
            "file_id", F.lit(method).alias("named_by"), "exchange_code", "exchange_id"
        )
        for method, extract_code in extractors.items()
    )


def lock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows protected by file locks, per table and source."""
    return lineage.lock_coverage(
        *read_tables(spark, data_dir, BARS, SYMBOLS, EXCHANGES, DATA_FILES)
    )


def lock_history_files(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Lock the files whose bars all precede the cutoff and return every file with its lock coverage."""
    return catalog.lock_history(
        create_sandbox_warehouse(spark, data_dir, DATA_FILES, BARS, SYMBOLS, EXCHANGES),
        cutoff,
    )


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered file's remaining rows, arrival lag and load sequence number for its path."""
    return lineage.build_file_audit(
        *read_tables(spark, data_dir, DATA_FILES, SOURCES, BARS, SYMBOLS)
    )


def source_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up files and bars through the hierarchy of vendors and feeds."""
    return lineage.roll_up_sources(
        *read_tables(spark, data_dir, SOURCES, DATA_FILES, BARS)
    )
