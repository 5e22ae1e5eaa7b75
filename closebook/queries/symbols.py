"""Symbol reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import near_names, price_matches, reconcile
from closebook.plans import maintenance, reports
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    SOURCES,
    STAGE_MANUAL,
    STAGE_SYMBOLS,
    STAGE_TICKER,
    SYMBOLS,
)


def file_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listings that each staged per-ticker file would load into."""
    return reconcile.match_files_to_symbols(
        *read_tables(spark, data_dir, STAGE_TICKER, DATA_FILES, SYMBOLS, EXCHANGES)
    )


def duplicate_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing whose ticker occurs more than once."""
    return reconcile.find_duplicate_tickers(
        *read_tables(spark, data_dir, SYMBOLS, EXCHANGES)
    )


def unknown_exchange_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown-exchange symbol to known listings by ticker."""
    return reconcile.match_unknown_exchange_symbols(
        *read_tables(spark, data_dir, SYMBOLS, EXCHANGES, SOURCES, DATA_FILES)
    )


def match_symbols_by_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unknown-exchange symbol to known listings by closing prices, regardless of ticker."""
    return price_matches.find_matching_histories(
        *read_tables(spark, data_dir, SYMBOLS, BARS)
    )


def symbols_without_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols whose lineage lacks a source."""
    return reconcile.find_symbols_without_source(*read_tables(spark, data_dir, SYMBOLS))


def staged_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored symbols to staged manual-list rows by ticker."""
    return reconcile.match_staged_symbols(
        *read_tables(spark, data_dir, SYMBOLS, STAGE_MANUAL)
    )


def merge_unknown_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unknown-exchange symbols into known listings and return each symbol's target, if any."""
    return maintenance.merge_unknown_symbols(
        create_sandbox_warehouse(spark, data_dir, SYMBOLS, BARS)
    )


def merge_symbols_by_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unknown-exchange symbols into known listings by closing prices and return each symbol's target, if any."""
    return maintenance.merge_symbols_by_prices(
        create_sandbox_warehouse(spark, data_dir, SYMBOLS, BARS)
    )


def symbol_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's name history."""
    return reports.publish_name_history(
        create_sandbox_warehouse(spark, data_dir, STAGE_SYMBOLS, DATA_FILES)
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of company names with an edit distance of one or two."""
    return near_names.find_similar_names(*read_tables(spark, data_dir, SYMBOLS))


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are connected by shared tickers and names."""
    return reconcile.company_groups(*read_tables(spark, data_dir, SYMBOLS))
