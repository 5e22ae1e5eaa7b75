"""Approximate distinct counts and quantiles for dashboards, using mergeable sketches to avoid shuffling bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import lookup_join
from closebook.operators.trading_days import symbols_with_exchange

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# With eight decimal places, values below this have at most 15 digits and round-trip through a double without loss.
_MAX_EXACT_DOUBLE = 10**7


def active_symbols(
    bars: DataFrame, symbols: DataFrame, lg_config_k: int = 15
) -> DataFrame:
    """Count bars and estimate distinct symbols per exchange and month, per exchange, and overall.

    The default HyperLogLog sketch has a standard error of 0.6%. Totals are computed by merging the monthly sketches.
    """
    monthly_counts = bars.groupBy(
        "symbol_id", F.trunc("trade_date", "month").alias("month_start")
    ).count()
    sketches = (
        monthly_counts.join(symbols_with_exchange(symbols), "symbol_id")
        .groupBy("exchange_id", "month_start")
        .agg(
            F.sum("count").alias("bars"),
            F.hll_sketch_agg("symbol_id", lg_config_k).alias("sketch"),
        )
    )
    return (
        sketches.rollup("exchange_id", "month_start")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'exchange' ELSE 'all' END AS level"
            ),
            F.sum("bars").alias("bar_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_symbols"),
        )
        .select("level", "exchange_id", "month_start", "bar_count", "active_symbols")
    )


def price_volume_quantiles(
    bars: DataFrame, symbols: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate close and volume quantiles per exchange and year.

    Each quantile is a value from the input, with a relative rank error of at most ``1 / accuracy``.
    """
    group_keys = ["exchange_id", "trade_year", "measure"]

    def unpivot_measures(df: DataFrame) -> DataFrame:
        stack_sql = "stack(2, 'close', close, 'volume', volume) AS (measure, value)"
        joined = lookup_join(
            df, symbols_with_exchange(symbols), "symbol_id", spread_by="bar_id"
        )
        return joined.selectExpr(
            "exchange_id", "year(trade_date) AS trade_year", stack_sql
        ).filter("value IS NOT NULL")

    approx_quantiles = F.percentile_approx(
        F.expr("double(value)"), list(_QUANTILES.values()), accuracy
    )
    estimates = (
        unpivot_measures(bars)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("value_count"), approx_quantiles.alias("estimates"))
        .selectExpr(
            *group_keys, "value_count", "posexplode(estimates) AS (position, estimate)"
        )
    )
    # The sketch stores doubles, so look up the original decimals for the rare values that lose precision in the cast.
    decimal_lookup = (
        unpivot_measures(
            bars.filter(
                f"abs(close) >= {_MAX_EXACT_DOUBLE} OR abs(volume) >= {_MAX_EXACT_DOUBLE}"
            )
        )
        .filter("NOT value <=> try_cast(double(value) AS decimal(38,8))")
        .groupBy(*group_keys, F.expr("double(value) AS estimate"))
        .agg(F.min("value").alias("value"))
    )
    exact_value_sql = "max(coalesce(value, try_cast(estimate AS decimal(38,8))))"
    return (
        estimates.join(decimal_lookup, [*group_keys, "estimate"], "left")
        .groupBy(*group_keys, "value_count")
        .agg(
            *[
                F.expr(f"{exact_value_sql} FILTER (WHERE position = {i}) AS {name}")
                for i, name in enumerate(_QUANTILES)
            ]
        )
    )
