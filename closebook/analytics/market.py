"""Exchange-level metrics, and per-symbol metrics relative to the exchange.

Data is aggregated to one row per exchange and day before any per-exchange window, to avoid skew from large exchanges.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.operators.series import (
    symbol_date_window,
    build_daily_series,
    with_returns,
)
from closebook.operators.trading_days import (
    symbols_with_exchange,
    symbols_with_known_exchange,
)

_EXCHANGE_DAY_KEYS = ["exchange_id", "trade_date"]
# Means of equal returns can differ by floating-point error. A range within this tolerance is treated as zero.
_DISPERSION_EPSILON = 1e-15


def _cumulative_exchange_window() -> WindowSpec:
    return (
        Window.partitionBy("exchange_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _listed_returns(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    return (
        with_returns(build_daily_series(bars))
        .filter("move IS NOT NULL")
        .join(symbols_with_known_exchange(symbols), "symbol_id")
    )


def market_breadth(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute advance, decline and unchanged counts, volume, and the advance-decline line per exchange and day."""
    return (
        build_daily_series(bars, "volume")
        .withColumn("previous_close", F.lag("close").over(symbol_date_window()))
        .join(symbols_with_exchange(symbols), "symbol_id")
        .groupBy(*_EXCHANGE_DAY_KEYS)
        .agg(
            F.expr("count_if(close > previous_close) AS advances"),
            F.expr("count_if(close < previous_close) AS declines"),
            F.expr("count_if(close = previous_close) AS unchanged"),
            F.sum("volume").alias("volume"),
        )
        .withColumn(
            "ad_line",
            F.sum(F.expr("advances - declines")).over(_cumulative_exchange_window()),
        )
    )


def exchange_index(
    bars: DataFrame, symbols: DataFrame, base_level: int = 100
) -> DataFrame:
    """Build an equal-weight index per exchange by compounding daily mean returns from ``base_level``."""
    return (
        _listed_returns(bars, symbols)
        .groupBy(*_EXCHANGE_DAY_KEYS)
        .agg(F.count("*").alias("members"), F.expr("1 + avg(move) AS day_factor"))
        .withColumn(
            "index_level",
            F.product("day_factor").over(_cumulative_exchange_window()) * base_level,
        )
    )


def symbol_beta(
    bars: DataFrame, symbols: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Compute the beta and correlation of each symbol's returns against its exchange's mean return."""
    returns = _listed_returns(bars, symbols)
    market_returns = returns.groupBy(*_EXCHANGE_DAY_KEYS).agg(
        F.avg("move").alias("market")
    )
    return (
        returns.join(market_returns, _EXCHANGE_DAY_KEYS)
        .groupBy("symbol_id", "exchange_id")
        .agg(
            F.count("*").alias("return_count"),
            F.covar_pop("move", "market").alias("covariance"),
            *[
                F.expr(
                    f"if(max({name}) - min({name}) > {_DISPERSION_EPSILON}, var_pop({name}), NULL) AS {name}_variance"
                )
                for name in ("move", "market")
            ],
        )
        .filter(F.col("return_count") >= min_returns)
        .selectExpr(
            "symbol_id",
            "exchange_id",
            "return_count",
            "covariance / market_variance AS beta",
            "covariance / sqrt(move_variance * market_variance) AS correlation",
        )
    )
