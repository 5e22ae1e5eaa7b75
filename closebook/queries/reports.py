"""Top movers, company reports and trading calendars. Keyword arguments override the default report parameters."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.backtest import backtest_lists
from closebook.functions.dates import Lookback
from closebook.operators import as_of, companies, movers, trading_days
from closebook.plans import calendar, history, loads, routines
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    SOURCES,
    STAGE_CRYPTO,
    STAGE_EOD,
    SYMBOLS,
)

# Default report: the top 37 NASDAQ tickers by six-month growth, excluding those priced below 2.
EXCHANGE = "NASDAQ"
COUNT = 37
UNIT = "M"
INTERVAL = 6
MIN_PRICE = 2

INTRADAY_LOOKBACKS = {"hour": "1 hour", "day": "24 hours", "six_months": "6 months"}
BOARD_LOOKBACKS = {
    "1 day": Lookback("day", 1),
    "1 week": Lookback("week", 1),
    "1 month": Lookback("month", 1),
    "6 months": Lookback("month", 6),
    "1 year": Lookback("year", 1),
}
CALENDAR_LOOKBACKS = (
    ("yy", 1),
    ("yy", 5),
    ("q", 1),
    ("M", 6),
    ("wk", 2),
    ("d", -10),
    ("d", 0),
    ("y", 3),
    ("w", 4),
    ("hh", 36),
)
_BRIEF_COLUMNS = (
    "place",
    "symbol",
    "historic_date",
    "most_recent_date",
    "historic_close",
    "current_close",
    "percent_growth",
)


def top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    exchange: str | int = EXCHANGE,
    count: int = COUNT,
    unit: str = UNIT,
    interval: int = INTERVAL,
    min_price: Decimal | int = MIN_PRICE,
) -> DataFrame:
    """Return one exchange's top tickers by price growth, with their start and end bars."""
    tables = read_tables(spark, data_dir, BARS, SYMBOLS, EXCHANGES)
    return movers.rank_top_movers(*tables, exchange, count, unit, interval, min_price)


def top_movers_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged daily bars and return the default report."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, STAGE_EOD, DATA_FILES, EXCHANGES, SYMBOLS, BARS
    )
    return routines.evening_report(
        warehouse, EXCHANGE, COUNT, UNIT, INTERVAL, MIN_PRICE
    ).select(*_BRIEF_COLUMNS)


def top_movers_all_exchanges(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Mapping[str, Lookback] = BOARD_LOOKBACKS,
) -> DataFrame:
    """Return every exchange's top movers over several lookback periods."""
    leaderboard = movers.build_movers_board(
        *read_tables(spark, data_dir, BARS, SYMBOLS), lookbacks, COUNT
    )
    return leaderboard.select("exchange_id", "lookback", *_BRIEF_COLUMNS)


def top_movers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default report for every exchange at every past month end."""
    tables = read_tables(spark, data_dir, BARS, SYMBOLS)
    return movers.build_movers_history(
        *tables, Lookback(UNIT, INTERVAL), COUNT, MIN_PRICE
    ).select("exchange_id", *_BRIEF_COLUMNS)


def restated_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how corrections in the staged daily bars change the default report at each past month end."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, STAGE_EOD, DATA_FILES, EXCHANGES, SYMBOLS, BARS
    )
    warehouse.record_changes()
    reported_version = warehouse.version.number
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    return history.get_restated_movers(
        warehouse, reported_version, Lookback(UNIT, INTERVAL), COUNT, MIN_PRICE
    )


def backtest_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's default report over the next month, benchmarked against its whole exchange."""
    return backtest_lists(
        *read_tables(spark, data_dir, BARS, SYMBOLS),
        top_movers_history(spark, data_dir),
    )


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's date range, minimum and maximum prices, and total volume."""
    return companies.company_summary(*read_tables(spark, data_dir, BARS, SYMBOLS)).drop(
        "bar_count"
    )


def price_history(
    spark: SparkSession, data_dir: str, *, company: str = "Velmorix Motors Inc"
) -> DataFrame:
    """Return one company's bars across its listings and sources."""
    return companies.get_price_history(
        *read_tables(spark, data_dir, BARS, SYMBOLS, SOURCES, EXCHANGES), company
    )


def bar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars."""
    return companies.bar_count(*read_tables(spark, data_dir, BARS))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's trading days."""
    return calendar.publish_calendar(
        create_sandbox_warehouse(spark, data_dir, BARS, SYMBOLS)
    )


def lookback_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[tuple[str, int]] = CALENDAR_LOOKBACKS,
) -> DataFrame:
    """Resolve each lookback's starting trading day, counting back from each exchange's latest trading day."""
    bars, symbols, exchanges = read_tables(spark, data_dir, BARS, SYMBOLS, EXCHANGES)
    lookbacks_by_name = {
        f"{amount} {unit}": Lookback(unit, amount) for unit, amount in lookbacks
    }
    days = trading_days.trading_days(bars, symbols)
    windows = trading_days.build_lookback_windows(
        days, trading_days.get_latest_trading_days(days), lookbacks_by_name
    )
    return windows.join(exchanges, "exchange_id").select(
        "exchange_id", "unit", "amount", "code", "end_date", "target_date", "start_date"
    )


def coin_intraday_growth(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Mapping[str, str] = INTRADAY_LOOKBACKS,
) -> DataFrame:
    """Compute crypto price growth at the end of each staged period, against the as-of price for each lookback."""
    return as_of.compute_intraday_growth(
        *read_tables(spark, data_dir, STAGE_CRYPTO), lookbacks
    )
