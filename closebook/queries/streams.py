"""The streaming jobs, run over a snapshot until they have caught up."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.skew import lookup_join
from closebook.queries import trial
from closebook.queries.trial import create_sandbox_landing, create_sandbox_warehouse
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    LATER_FILES,
    PERIOD_ENDS,
    SYMBOLS,
    Table,
)
from closebook.sources.feeds import CRYPTO_FILES, DAILY_FILES
from closebook.sources.snapshot import Snapshot
from closebook.streaming import boards
from closebook.streaming.ingest import ingest_backlog


def _run_stream_and_read(
    spark: SparkSession, data_dir: str, board: str, *fixed: Table
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, *fixed)
    boards.LIVE_TABLES[board].follow(warehouse, Snapshot(spark, data_dir))
    return warehouse.read(board)


def stream_ingest_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily exchange files as a stream and return all bars."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, DATA_FILES, EXCHANGES, SYMBOLS, BARS
    )
    ingest_backlog(
        warehouse, create_sandbox_landing(spark, data_dir, DAILY_FILES), DAILY_FILES
    )
    return trial.get_ingested_bars(warehouse)


def stream_ingest_crypto_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both crypto deliveries as a stream and return all bars with the end times of the selected periods."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DATA_FILES, SYMBOLS, BARS)
    feed = replace(CRYPTO_FILES, refuses_long_paths=True)
    landing = create_sandbox_landing(spark, data_dir, feed)
    ingest_backlog(warehouse, landing, feed)
    trial.land(landing, data_dir, LATER_FILES, feed)
    ingest_backlog(warehouse, landing, feed)
    period_ends = warehouse.read(PERIOD_ENDS).withColumnRenamed("end_ts", "period_end")
    bars = trial.with_listing(warehouse, trial.read_table_after_ingest(warehouse, BARS))
    joined = lookup_join(
        bars,
        period_ends,
        ["file_id", "trade_date"],
        "bar_id",
        "left",
        hot_in=warehouse.read(BARS),
    )
    return joined.select(*trial.BAR_COLUMNS, "period_end", "path", "action")


def stream_eod_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every staged bar with its version count."""
    return _run_stream_and_read(
        spark, data_dir, boards.CURRENT_BARS, DATA_FILES, EXCHANGES
    ).drop("first_row_id")


def stream_crypto_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily crypto candles per period length."""
    return _run_stream_and_read(spark, data_dir, boards.COIN_CANDLES)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and its change from the previous close."""
    quotes = _run_stream_and_read(spark, data_dir, boards.LATEST_QUOTES)
    previous_columns = (
        "previous.trade_date AS previous_date",
        "previous.close AS previous_close",
    )
    return quotes.selectExpr(
        "symbol_id",
        "trade_date",
        "bar_id",
        "close",
        "volume",
        *previous_columns,
        "close_change"
    )


def stream_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company summary, updated incrementally as bars arrive."""
    return _run_stream_and_read(spark, data_dir, boards.COMPANY_SUMMARY, SYMBOLS)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's load runs with their counts of late-arriving bars."""
    return _run_stream_and_read(spark, data_dir, boards.LOAD_RUNS)
