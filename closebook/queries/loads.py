"""Queries that merge the staged batches or preview a merge as a dry run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import bar_merge, screening
from closebook.operators.numbering import number_rows
from closebook.operators.relational import union_all
from closebook.plans import admission, loads, maintenance, routines
from closebook.plans.loads import Load
from closebook.queries import trial
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import (
    AUDIT_COLUMNS,
    BARS,
    DATA_FILES,
    EXCHANGES,
    LINEAGE_COLUMNS,
    MEASURES,
    SOURCES,
    STAGE_EOD,
    STAGE_MANUAL,
    STAGE_TICKER,
    STAGING_TABLES,
    SYMBOLS,
    Table,
)
from closebook.sources.warehouse import Warehouse


def _run_load(
    spark: SparkSession, data_dir: str, load: Load, *tables: Table
) -> Warehouse:
    warehouse = create_sandbox_warehouse(
        spark, data_dir, load.stage, DATA_FILES, *tables
    )
    loads.run_load(warehouse, load)
    return warehouse


def _bars(warehouse: Warehouse) -> DataFrame:
    bars = trial.with_listing(warehouse, trial.after_load(warehouse, BARS))
    return bars.select(*trial.BAR_COLUMNS, "file_id", *AUDIT_COLUMNS, "action")


def load_eod_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged exchange bars by ticker and exchange, and return all bars."""
    return _bars(
        _run_load(spark, data_dir, loads.LOAD_EOD_DAILY, EXCHANGES, SYMBOLS, BARS)
    )


def load_eod_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged exchange bars by ticker only and return all bars."""
    return _bars(_run_load(spark, data_dir, loads.LOAD_EOD_BY_TICKER, SYMBOLS, BARS))


def load_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged per-ticker histories and return all bars."""
    return _bars(_run_load(spark, data_dir, loads.LOAD_TICKER_FILES, SYMBOLS, BARS))


def refresh_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing bars from the staged per-ticker histories and return all bars. No bars are inserted."""
    bars = _run_load(
        spark, data_dir, loads.REFRESH_TICKER_FILES, SYMBOLS, BARS
    ).read_with_actions(BARS)
    return bars.select(
        "bar_id",
        "source_id",
        "symbol_id",
        "trade_date",
        *MEASURES,
        "file_id",
        *AUDIT_COLUMNS,
        "action",
    )


def load_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged crypto periods and return all bars."""
    return _bars(_run_load(spark, data_dir, loads.LOAD_CRYPTO, SYMBOLS, BARS))


def load_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged exchange list and return all exchanges."""
    exchanges = trial.after_load(
        _run_load(spark, data_dir, loads.LOAD_EXCHANGES, EXCHANGES), EXCHANGES
    )
    id_columns = ("exchange_id", "old_exchange_id", "source_id", "file_id")
    return exchanges.select(
        *id_columns, *trial.EXCHANGE_ATTRIBUTES, *AUDIT_COLUMNS, "action"
    )


def load_daily_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged symbol lists and return all symbols."""
    warehouse = _run_load(spark, data_dir, loads.LOAD_DAILY_SYMBOLS, EXCHANGES, SYMBOLS)
    return trial.after_load(warehouse, SYMBOLS).select(
        *trial.SYMBOL_COLUMNS, "file_id", "changed_at", "action"
    )


def load_manual_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged manual lists and return all symbols."""
    warehouse = _run_load(
        spark, data_dir, loads.LOAD_MANUAL_SYMBOLS, EXCHANGES, SYMBOLS
    )
    return trial.after_load(warehouse, SYMBOLS).select(
        *trial.SYMBOL_COLUMNS, "file_id", *AUDIT_COLUMNS, "action"
    )


def backfill_symbol_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sources from the staged manual lists and return all symbols."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SYMBOLS, STAGE_MANUAL)
    maintenance.backfill_symbol_source(warehouse)
    return warehouse.read_with_actions(SYMBOLS).selectExpr(
        "symbol_id",
        "symbol",
        "exchange_id",
        "source_id",
        "action = 'updated' AS was_filled",
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six staged feeds in dependency order and return all bars."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *STAGING_TABLES, DATA_FILES, EXCHANGES, SYMBOLS, BARS
    )
    routines.nightly_refresh(warehouse)
    exchange_codes = warehouse.read(EXCHANGES).selectExpr(
        "exchange_id", "code AS exchange_code"
    )
    bars = trial.with_listing(
        warehouse, trial.with_original_id(warehouse, BARS, warehouse.read(BARS))
    )
    return bars.join(exchange_codes, "exchange_id", "left").select(
        "bar_id",
        "old_bar_id",
        "source_id",
        "exchange_code",
        "symbol",
        "name",
        "trade_date",
        *MEASURES,
        "file_id",
    )


def preview_eod_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action that the daily load would take for each staged row."""
    staged, files, exchanges = read_tables(
        spark, data_dir, STAGE_EOD, DATA_FILES, EXCHANGES
    )
    symbols, bars = read_tables(spark, data_dir, SYMBOLS, BARS)
    screened = screening.screen_eod(staged, files, exchanges)
    return bar_merge.preview_actions(
        screened, symbols, bars, files, bar_merge.EOD_RULES
    )


def unloadable_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all six staging tables that a nightly run would not load, with the reason."""
    return loads.find_unloadable_rows(
        create_sandbox_warehouse(
            spark, data_dir, *STAGING_TABLES, DATA_FILES, EXCHANGES
        )
    )


def admit_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the six staging tables as external batches and return each row's admission status or rejection reason."""
    warehouse = create_sandbox_warehouse(spark, data_dir, SOURCES, DATA_FILES)
    outcomes = []
    for stage, batch in zip(
        STAGING_TABLES, read_tables(spark, data_dir, *STAGING_TABLES)
    ):
        admission.admit_batch(warehouse, stage, batch)
        for table, status in ((stage, "'admitted'"), (stage.refused, "reason")):
            columns = (
                f"'{stage.name}' AS table_name",
                "row_id",
                "source_id",
                "file_id",
                f"{status} AS status",
            )
            outcomes.append(warehouse.read(table).selectExpr(*columns))
    return union_all(outcomes)


def compact_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three price loads, compact their files into clustered yearly partitions and return all bars."""
    staging_tables = [load.stage for load in loads.PRICE_LOADS]
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *staging_tables, DATA_FILES, EXCHANGES, SYMBOLS, BARS
    )
    for load in loads.PRICE_LOADS:
        loads.run_load(warehouse, load)
    maintenance.compact(warehouse, BARS)
    bars = trial.with_listing(
        warehouse, trial.with_original_id(warehouse, BARS, warehouse.read(BARS))
    )
    return bars.select(
        *trial.BAR_COLUMNS, "file_id", "is_altered", "is_locked", *AUDIT_COLUMNS
    )


def discover_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that each staged price feed would insert if loaded on its own."""
    eod, histories, files, exchanges, symbols = read_tables(
        spark, data_dir, STAGE_EOD, STAGE_TICKER, DATA_FILES, EXCHANGES, SYMBOLS
    )
    price_feeds = {
        "eod": (screening.screen_eod(eod, files, exchanges), bar_merge.EOD_RULES),
        "ticker": (
            screening.screen_ticker_histories(histories, files),
            bar_merge.HISTORY_RULES,
        ),
    }
    return union_all(
        bar_merge.find_symbols_to_insert(symbols, screened, rules).select(
            F.lit(feed).alias("feed"),
            "symbol",
            "exchange_id",
            "type_id",
            *LINEAGE_COLUMNS,
        )
        for feed, (screened, rules) in price_feeds.items()
    )


def assign_bar_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the staged exchange bars in date order, starting after the highest stored id."""
    staged, bars = read_tables(spark, data_dir, STAGE_EOD, BARS)
    max_bar_id = bars.agg(F.max("bar_id")).first()[0] or 0
    return number_rows(
        staged.select("row_id", "trade_date"),
        "bar_id",
        ["trade_date", "row_id"],
        after=max_bar_id,
    ).rows
