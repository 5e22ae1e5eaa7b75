"""Validate staged rows as the first step of every load: resolve each row's listing or assign a rejection reason.

Each screening function keeps all staged rows and adds ``reason``, which is null for valid rows. Paths are
parsed once per file rather than once per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import paths
from closebook.functions.text import is_blank, normalize_text
from closebook.operators.lineage import resolve_file_exchanges
from closebook.operators.skew import lookup_join
from closebook.schema import FUND_SOURCE, SHARE_SOURCE, UNKNOWN_EXCHANGE

# The crypto feed contains only this coin.
COIN_TICKER = "BTC"
COIN_NAME = "BitCoin"


def filter_loadable(screened: DataFrame) -> DataFrame:
    """Return the screened rows that have no rejection reason."""
    return screened.filter("reason IS NULL").drop("reason")


def _assign_rejection_reason(rows: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Set ``reason`` to the name of the first matching rule in ``rejection_rules``."""
    return rows.withColumn(
        "reason",
        F.coalesce(
            *[
                F.when(condition, reason)
                for reason, condition in rejection_rules.items()
            ]
        ),
    )


def _with_file_metadata(
    stage: DataFrame, file_metadata: DataFrame, **rejection_rules: Column
) -> DataFrame:
    rows = lookup_join(
        stage,
        file_metadata.withColumn("_registered", F.lit(True)),
        "file_id",
        spread_by="row_id",
        how="left",
    )
    return _assign_rejection_reason(
        rows, unregistered_file=F.isnull("_registered"), **rejection_rules
    ).drop("_registered")


def _assign_unknown_exchange(rows: DataFrame, ticker: Column) -> DataFrame:
    return rows.withColumns(
        {"ticker": ticker, "exchange_id": F.lit(UNKNOWN_EXCHANGE).cast("bigint")}
    )


def screen_eod(stage: DataFrame, files: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Validate end-of-day bars, resolving the exchange from file names like ``NYSE_20240702.csv``."""
    return _with_file_metadata(
        stage.withColumn("ticker", normalize_text("symbol")),
        resolve_file_exchanges(files, exchanges, paths.name_prefix),
        blank_ticker=is_blank("symbol"),
        unknown_exchange=F.isnull("exchange_id"),
    )


def screen_eod_by_ticker(stage: DataFrame) -> DataFrame:
    """Validate end-of-day bars from files whose names do not identify an exchange."""
    return _assign_rejection_reason(
        _assign_unknown_exchange(stage, normalize_text("symbol")),
        blank_ticker=is_blank("symbol"),
    )


def screen_ticker_histories(stage: DataFrame, files: DataFrame) -> DataFrame:
    """Validate price histories from files named like ``bcd.us.txt``.

    Valid rows from fund folders are reassigned to the fund source.
    """
    file_metadata = _assign_unknown_exchange(
        files, normalize_text(paths.first_token("file_name"))
    ).select(
        "file_id",
        "ticker",
        "exchange_id",
        paths.in_fund_folder("file_name").alias("is_fund"),
    )
    rows = _with_file_metadata(stage, file_metadata, blank_ticker=is_blank("ticker"))
    source_id = F.expr(f"if(is_fund AND reason IS NULL, {FUND_SOURCE}, source_id)")
    return rows.withColumn("source_id", source_id).drop("is_fund")


def retag_fund_files(files: DataFrame) -> DataFrame:
    """Return the files in fund folders that are registered as share histories, reassigned to the fund source."""
    misclassified = files.filter(
        (F.col("source_id") == SHARE_SOURCE) & paths.in_fund_folder("file_name")
    )
    return misclassified.withColumn("source_id", F.lit(FUND_SOURCE))


def screen_crypto(stage: DataFrame) -> DataFrame:
    """Validate crypto bars, deriving ``trade_date`` from each period's end timestamp."""
    # Spark would constant-fold a plain literal into the joins on ticker, turning them into nested loop joins.
    ticker = F.when(F.isnotnull("row_id"), COIN_TICKER)
    rows = _assign_unknown_exchange(stage, ticker).withColumn(
        "trade_date", F.col("end_ts").cast("date")
    )
    return _assign_rejection_reason(rows, no_end_time=F.isnull("end_ts"))


def screen_symbol_lists(
    stage: DataFrame, files: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Validate symbol lists, resolving the exchange from a parent folder like ``NYSE``.

    Listings from an unrecognized folder are loaded without an exchange.
    """
    return _with_file_metadata(
        stage.withColumn("ticker", normalize_text("code")),
        resolve_file_exchanges(files, exchanges, paths.parent_folder),
        blank_ticker=is_blank("code"),
        no_exchange_folder=F.isnull("exchange_code"),
    )


def screen_manual_lists(
    stage: DataFrame, files: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Validate manually downloaded lists, resolving the exchange from file names like ``NYSE.txt``."""
    return _with_file_metadata(
        stage.withColumn("ticker", normalize_text("symbol")),
        resolve_file_exchanges(files, exchanges, paths.stem),
        blank_ticker=is_blank("symbol"),
        unknown_exchange=F.isnull("exchange_id"),
    )


def screen_exchange_lists(stage: DataFrame, files: DataFrame) -> DataFrame:
    """Validate exchange list entries."""
    return _with_file_metadata(
        stage, files.select("file_id"), blank_code=is_blank("code")
    )
