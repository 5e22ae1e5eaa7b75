"""Technical indicators computed per symbol."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.analytics import kernels
from closebook.functions.decimals import difference, fraction_digits, ratio, sign_of_sum
from closebook.operators.series import (
    SERIES_KEY,
    symbol_date_window,
    build_daily_series,
)

TRADING_DAYS_PER_YEAR = 252
# Split ratios to detect, as new shares per old share. Reverse splits use the reciprocals.
SPLIT_FACTORS = (2, 3, 4, 5, 10)


def returns_and_volatility(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily returns and the annualized standard deviation of the last ``window_size`` log returns."""
    rolling_window = symbol_date_window().rowsBetween(1 - window_size, 0)
    volatility = F.stddev_samp("log_ratio").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return (
        build_daily_series(bars)
        .withColumns(
            {
                "previous_date": F.lag("trade_date").over(symbol_date_window()),
                "ratio": ratio("close", F.lag("close").over(symbol_date_window())),
            }
        )
        .withColumn("log_ratio", F.log("ratio"))
        .select(
            *SERIES_KEY,
            "close",
            "previous_date",
            F.expr("ratio - 1 AS daily_return"),
            F.when(
                F.row_number().over(symbol_date_window()) > window_size, volatility
            ).alias("volatility"),
        )
    )


def average_crossovers(
    bars: DataFrame, short_span: int = 20, long_span: int = 50
) -> DataFrame:
    """Find the days on which the short simple moving average of the close crosses the long one."""
    running_totals = build_daily_series(bars).withColumns(
        {
            "row_no": F.row_number().over(symbol_date_window()),
            "total": F.try_sum("close").over(
                symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    # Differencing a running total costs two subtractions per row, whereas sliding windows would re-sum every frame.
    spans = {"short_sum": short_span, "long_sum": long_span}
    lagged = running_totals.withColumns(
        {
            name: F.lag("total", span, 0).over(symbol_date_window())
            for name, span in spans.items()
        }
    )
    rolling_sums = lagged.withColumns(
        {name: difference("total", name) for name in spans}
    )
    spread_sign = sign_of_sum((long_span, "short_sum"), (-short_span, "long_sum"))
    return (
        rolling_sums.withColumn("side", spread_sign)
        .withColumn("side_before", F.lag("side").over(symbol_date_window()))
        .where(f"row_no > {long_span} AND side != 0 AND side != side_before")
        .selectExpr(
            *SERIES_KEY,
            "if(side > 0, 'up', 'down') AS signal",
            "close",
            f"double(short_sum) / {short_span} AS short_average",
            f"double(long_sum) / {long_span} AS long_average",
        )
    )


def rolling_range(bars: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compare each close with the highest and lowest close of the previous ``lookback_days`` calendar days.

    A sliding window would scan a full year of rows for every row. Instead, dates are bucketed into blocks of
    ``lookback_days``, so a lookback is a suffix of the previous block plus a prefix of the current one, and both are
    running aggregates. To compute the suffix, each row is copied into the next block at the same offset.
    """
    bucketed = (
        build_daily_series(bars)
        .selectExpr("*", "explode(array(false, true)) AS is_copy")
        .selectExpr(
            *SERIES_KEY,
            "if(is_copy, NULL, close) AS close",
            "if(is_copy, close, NULL) AS copied",
            f"floor(unix_date(trade_date) / {lookback_days}) + int(is_copy) AS block",
            f"pmod(unix_date(trade_date), {lookback_days}) AS offset",
        )
    )
    block_window = Window.partitionBy("symbol_id", "block")
    prefix_window = block_window.orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    return (
        bucketed.select(
            *SERIES_KEY,
            "close",
            (
                F.count("close").over(prefix_window)
                + F.count("copied").over(suffix_window)
            ).alias("lookback_rows"),
            F.greatest(
                F.max("close").over(prefix_window), F.max("copied").over(suffix_window)
            ).alias("prior_high"),
            F.least(
                F.min("close").over(prefix_window), F.min("copied").over(suffix_window)
            ).alias("prior_low"),
        )
        .where("close IS NOT NULL")
        .selectExpr(
            "*",
            "(close > prior_high) IS TRUE AS is_new_high",
            "(close < prior_low) IS TRUE AS is_new_low",
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    cumulative_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    # Each close that reaches the running maximum ends one drawdown episode and starts the next.
    episodes = (
        build_daily_series(bars)
        .withColumn("peak", F.max("close").over(cumulative_window))
        .withColumn(
            "peak_date",
            F.max(F.expr("if(close = peak, trade_date, NULL)")).over(cumulative_window),
        )
        .groupBy("symbol_id", "peak_date", "peak")
        .agg(F.min(F.struct("close", "trade_date")).alias("trough"))
        .withColumn("kept", ratio("trough.close", "peak"))
    )
    episode_window = Window.partitionBy("symbol_id").orderBy("peak_date")
    unbounded_window = episode_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prefilter to near ties in double precision, then compare those exactly using long division.
    candidates = episodes.withColumns(
        {
            "recovery_date": F.lead("peak_date").over(episode_window),
            "least_kept": F.min("kept").over(unbounded_window),
        }
    ).where("kept <= least_kept * (1 + 1e-9)")
    drawdown_sql = "struct(1 - kept AS max_drawdown, peak_date, trough.trade_date AS trough_date, recovery_date)"
    sort_key = F.struct(fraction_digits("trough.close", "peak"), "trough.trade_date")
    return (
        candidates.groupBy("symbol_id")
        .agg(
            F.min_by(
                F.expr(f"if(trough.close < peak, {drawdown_sql}, NULL)"), sort_key
            ).alias("worst")
        )
        .select("symbol_id", "worst.*")
        .fillna({"max_drawdown": 0.0})
    )


def volume_spikes(bars: DataFrame, window_size: int = 20, factor: int = 5) -> DataFrame:
    """Find days with over ``factor`` times the median volume of the symbol's previous ``window_size`` traded days."""
    prior_volumes = F.collect_list("volume").over(
        symbol_date_window().rowsBetween(-window_size, -1)
    )
    # Extract the middle values with a generator so Spark doesn't re-sort the array for each reference in the filter.
    middle_values_sql = f"struct(before[{(window_size - 1) // 2}] AS low_middle, before[{window_size // 2}] AS high_middle)"
    is_spike = (
        sign_of_sum((2, "volume"), (-factor, "low_middle"), (-factor, "high_middle"))
        > 0
    )
    return (
        build_daily_series(bars, "volume")
        .where("volume > 0")
        .select(*SERIES_KEY, "volume", prior_volumes.alias("before"))
        .where(F.size("before") == window_size)
        .withColumn("before", F.sort_array("before"))
        .selectExpr("*", f"inline(array({middle_values_sql}))")
        .where(is_spike)
        .selectExpr(
            *SERIES_KEY,
            "volume",
            "(double(low_middle) + double(high_middle)) / 2 AS usual_volume",
        )
        .selectExpr("*", "double(volume) / usual_volume AS ratio")
    )


def split_adjusted_closes(bars: DataFrame, tolerance_percent: int = 5) -> DataFrame:
    """Adjust closes for splits, inferred where the ratio of previous close to open is near a known split ratio."""
    split_ratios = [
        Fraction(factor) ** power for power in (1, -1) for factor in SPLIT_FACTORS
    ]

    def matches_split(split: Fraction) -> Column:
        close_term = (split.denominator * 100, "previous_close")
        lower_term, upper_term = (
            (-split.numerator * (100 + sign * tolerance_percent), "open")
            for sign in (-1, 1)
        )
        return (sign_of_sum(close_term, lower_term) >= 0) & (
            sign_of_sum(close_term, upper_term) <= 0
        )

    # Almost every day opens near the previous close, so a cheap threshold skips the exact comparisons for most rows.
    min_gap_ratio = min(SPLIT_FACTORS) * (99 - tolerance_percent) / 100
    has_price_gap = F.abs(F.log(ratio("previous_close", "open"))) >= math.log(
        min_gap_ratio
    )
    matched_ratio = F.coalesce(
        *(F.when(matches_split(split), float(split)) for split in split_ratios),
        F.lit(1.0),
    )
    detected_ratio = F.when(has_price_gap, matched_ratio).otherwise(1.0)
    future_window = (
        Window.partitionBy("symbol_id")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        build_daily_series(bars, "open")
        .withColumn("previous_close", F.lag("close").over(symbol_date_window()))
        .select(*SERIES_KEY, "close", detected_ratio.alias("split_ratio"))
        .withColumn("later_splits", F.product("split_ratio").over(future_window))
        .selectExpr(
            *SERIES_KEY,
            "close",
            "split_ratio",
            "double(close) / coalesce(later_splits, 1) AS adjusted_close",
        )
    )


def exponential_moving_averages(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their ratio (trend), and the EMA of that ratio (signal).

    An EMA is recursive, so a window function can't express it. Spark sorts the series, and pandas
    computes the EMAs for many symbols per batch.
    """
    ema_kernel = partial(
        kernels.exponential_averages, fast=fast, slow=slow, signal=signal
    )
    return (
        build_daily_series(bars)
        .selectExpr(
            "symbol_id", "unix_date(trade_date) AS day", "double(close) AS close"
        )
        .repartition("symbol_id")
        .sortWithinPartitions("symbol_id", "day")
        .mapInPandas(
            ema_kernel,
            "symbol_id bigint, day int, fast double, slow double, trend double, signal double",
        )
        .selectExpr(
            "symbol_id",
            "date_from_unix_date(day) AS trade_date",
            "fast",
            "slow",
            "trend",
            "signal",
        )
    )
