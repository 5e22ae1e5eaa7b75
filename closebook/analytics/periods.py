"""Resampling of daily series to coarser time grains."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.series import (
    bar_priority_order,
    build_daily_series,
    filter_usable_bars,
)


def resample(bars: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Aggregate each symbol's bars by week (starting Monday), month, quarter or year."""
    if unknown_grains := set(grains) - {"week", "month", "quarter", "year"}:
        raise ValueError(f"Unknown grains: {sorted(unknown_grains)}.")
    period_starts = {grain: F.trunc("trade_date", grain) for grain in grains}
    daily_bars = build_daily_series(bars, "open", "high", "low", "volume").withColumns(
        {**period_starts, "trading_days": F.lit(1)}
    )
    # Pre-aggregate days that share a period in every grain, then roll those partial aggregates up to each grain.
    partial_aggs = _aggregate_bars(daily_bars.repartition("symbol_id"), *grains)
    by_grain = partial_aggs.unpivot(
        partial_aggs.drop(*grains).columns, list(grains), "grain", "period_start"
    )
    return _aggregate_bars(by_grain, "grain", "period_start").drop("trade_date")


def _aggregate_bars(bars: DataFrame, *period_cols: str) -> DataFrame:
    return bars.groupBy("symbol_id", *period_cols).agg(
        F.min("trade_date").alias("trade_date"),
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trading_days").alias("trading_days"),
    )


def get_affected_periods(symbol_dates: DataFrame) -> DataFrame:
    """Return the distinct weeks and months that contain each symbol's trade dates."""
    period_starts_sql = "stack(2, 'week', trunc(trade_date, 'week'), 'month', trunc(trade_date, 'month'))"
    return symbol_dates.selectExpr(
        "symbol_id", f"{period_starts_sql} AS (grain, period_start)"
    ).distinct()


def get_overlapping_months(symbol_dates: DataFrame) -> DataFrame:
    """Return the months that overlap each symbol's periods from ``get_affected_periods``."""
    week_start = F.trunc("trade_date", "week")
    months = F.array(
        F.trunc(week_start, "month"), F.trunc(F.date_add(week_start, 6), "month")
    )
    return symbol_dates.select("symbol_id", F.explode(months).alias("month")).distinct()


def expand_to_period_dates(days: Iterable[date]) -> set[date]:
    """Return all dates in the same week or month as any of ``days``."""
    ordinals = set()
    for day in days:
        week_start = day.toordinal() - day.weekday()
        month_start = day.replace(day=1).toordinal()
        ordinals.update(
            range(week_start, week_start + 7),
            range(month_start, month_start + monthrange(day.year, day.month)[1]),
        )
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if ordinal <= date.max.toordinal()
    }


def month_end_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close as of every month end, through the latest month in ``bars``.

    Bars are aggregated directly to one row per symbol and month, then forward-filled over months with no trades.
    """
    latest_bar = F.max_by(
        F.struct("trade_date", "close"), F.struct("trade_date", *bar_priority_order())
    )
    month = F.trunc("trade_date", "month").alias("month")
    monthly_closes = (
        filter_usable_bars(bars)
        .groupBy("symbol_id", month)
        .agg(latest_bar.alias("bar"))
    )
    end_month_exclusive = bars.agg(
        F.add_months(F.trunc(F.max("trade_date"), "month"), 1)
    ).scalar()
    return (
        monthly_closes.withColumn(
            "until",
            F.lead("month").over(Window.partitionBy("symbol_id").orderBy("month")),
        )
        .withColumn(
            "months",
            F.months_between(F.coalesce("until", end_month_exclusive), "month").cast(
                "int"
            ),
        )
        .selectExpr("*", "explode(sequence(0, months - 1)) AS step")
        .withColumn("month_end", F.expr("last_day(add_months(month, step))"))
        .selectExpr(
            "symbol_id",
            "month_end",
            "bar.trade_date AS price_date",
            "bar.close",
            "datediff(month_end, bar.trade_date) AS age_days",
        )
    )
