"""Analytics and model queries over the price series."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import indicators, market, peers, periods, sketches
from closebook.models import anomalies, segments
from closebook.plans import prices, reports
from closebook.queries.trial import read_tables, create_sandbox_warehouse
from closebook.schema import BARS, SYMBOLS


def consolidated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one bar per symbol and day from the overlapping sources."""
    return prices.publish_series(create_sandbox_warehouse(spark, data_dir, BARS))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return periods.resample(*read_tables(spark, data_dir, BARS))


def month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price as of every calendar month end."""
    return periods.month_end_closes(*read_tables(spark, data_dir, BARS))


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their annualized 20-day volatility."""
    return indicators.returns_and_volatility(*read_tables(spark, data_dir, BARS))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the 20-day and 50-day moving averages cross."""
    return indicators.average_crossovers(*read_tables(spark, data_dir, BARS))


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close with its 52-week range."""
    return indicators.rolling_range(*read_tables(spark, data_dir, BARS))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery."""
    return indicators.max_drawdown(*read_tables(spark, data_dir, BARS))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high trading volume."""
    return indicators.volume_spikes(*read_tables(spark, data_dir, BARS))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for stock splits inferred from the prices."""
    return indicators.split_adjusted_closes(*read_tables(spark, data_dir, BARS))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages, with their trend and signal."""
    return indicators.exponential_moving_averages(*read_tables(spark, data_dir, BARS))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances and declines per exchange and day."""
    return market.market_breadth(*read_tables(spark, data_dir, BARS, SYMBOLS))


def exchange_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight price index per exchange."""
    return market.exchange_index(*read_tables(spark, data_dir, BARS, SYMBOLS))


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to its exchange."""
    return market.symbol_beta(*read_tables(spark, data_dir, BARS, SYMBOLS))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded symbols per exchange and month, with totals."""
    return sketches.active_symbols(*read_tables(spark, data_dir, BARS, SYMBOLS))


def approx_price_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of closes and volumes per exchange and year."""
    return sketches.price_volume_quantiles(*read_tables(spark, data_dir, BARS, SYMBOLS))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's five most correlated peers on its exchange over the last quarter."""
    return peers.correlated_peers(*read_tables(spark, data_dir, BARS, SYMBOLS))


def classify_symbol_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's type with a model trained on manually labeled symbols."""
    return reports.publish_proposed_types(
        create_sandbox_warehouse(spark, data_dir, BARS, SYMBOLS)
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by risk, price level and liquidity."""
    return segments.segment_symbols(*read_tables(spark, data_dir, BARS))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day volume for the latest 60 days."""
    return reports.publish_volume_forecasts(
        create_sandbox_warehouse(spark, data_dir, BARS)
    )


def score_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most likely vendor errors among the bars that pass rule-based validation."""
    return anomalies.rank_anomalies(*read_tables(spark, data_dir, BARS, SYMBOLS))
