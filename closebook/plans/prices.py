"""Materialized price series: daily, weekly and monthly bars per symbol.

Once published, they are updated incrementally in the same commit as each load or repair. A day's preferred bar and a
period's high and low cannot be retracted, so the change log is used only to identify the dates to recompute. Only
partitions for the affected years and id ranges are read and rewritten.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.analytics import periods
from closebook.operators import series
from closebook.operators.series import SERIES_KEY
from closebook.operators.sieve import prefilter_by_keys
from closebook.operators.skew import aggregate_by_key_range
from closebook.plans.editions import read_if_current, mark_current
from closebook.schema import BARS, CONSOLIDATED_BARS, PERIOD_BARS
from closebook.scratch import materialize, materialize_with_metrics
from closebook.sources.change import Change
from closebook.sources.versions import Tables
from closebook.sources.warehouse import Warehouse

SERIES = CONSOLIDATED_BARS.name
PERIODS = PERIOD_BARS.name


class _AffectedKeys(NamedTuple):
    """Affected (symbol, date) keys, with their distinct dates and id ranges."""

    keys: DataFrame
    days: list[date]
    ranges: list[int]


def publish_series(warehouse: Warehouse) -> DataFrame:
    """Write one bar per symbol and day to ``consolidated_bars``, sorted by date for ``read_between``."""
    with warehouse.change("publish_series") as change:
        consolidated = aggregate_by_key_range(
            change.read(BARS), SERIES_KEY, series.consolidated_bars
        )
        change.replace(CONSOLIDATED_BARS, consolidated, arranged=True)
        mark_current(change, SERIES)
    return warehouse.read(CONSOLIDATED_BARS)


def publish_periods(warehouse: Warehouse) -> DataFrame:
    """Write weekly and monthly bars to ``period_bars``. A period's ``trade_date`` is its first calendar day."""
    with warehouse.change("publish_periods") as change:
        change.replace(
            PERIOD_BARS, _with_trade_date(periods.resample(change.read(BARS)))
        )
        mark_current(change, PERIODS)
    return warehouse.read(PERIOD_BARS)


def read_current_series(tables: Tables) -> DataFrame | None:
    """Return the published daily series, or None if it is missing or stale."""
    return read_if_current(tables, SERIES)


def read_current_periods(tables: Tables) -> DataFrame | None:
    """Return the published weekly and monthly bars, or None if they are missing or stale."""
    return read_if_current(tables, PERIODS)


def adjust_series(
    change: Change, bar_changes: DataFrame, symbol_changes: DataFrame
) -> None:
    """Recompute the consolidated bar for each affected symbol and day, deleting it if no usable bar remains."""
    keys, days, ranges = _collect_affected_keys(bar_changes)
    if days:
        consolidated = series.consolidated_bars(
            prefilter_by_keys(change.read_days(BARS, days, ranges=ranges), keys)
        )
        change.supersede(
            CONSOLIDATED_BARS, keys, _filter_to_keys(consolidated, keys), days, ranges
        )


def adjust_periods(
    change: Change, bar_changes: DataFrame, symbol_changes: DataFrame
) -> None:
    """Recompute the weekly and monthly bars for each affected day. A week may span a month or year boundary."""
    affected = _collect_affected_keys(bar_changes)
    if not affected.days:
        return
    keys = materialize(_with_trade_date(periods.get_affected_periods(affected.keys)))
    days = periods.expand_to_period_dates(affected.days)
    months = materialize(periods.get_overlapping_months(affected.keys))
    daily_bars = change.read_days(BARS, days, ranges=affected.ranges).withColumn(
        "month", F.trunc("trade_date", "month")
    )
    resampled = _with_trade_date(
        periods.resample(prefilter_by_keys(daily_bars, months))
    )
    # Adjacent periods were only partially read, so leave their stored bars unchanged.
    change.supersede(
        PERIOD_BARS, keys, _filter_to_keys(resampled, keys), days, affected.ranges
    )


def _collect_affected_keys(bar_changes: DataFrame) -> _AffectedKeys:
    keys, metrics = materialize_with_metrics(
        series.find_affected_days(bar_changes),
        days="collect_set(trade_date)",
        ranges=f"collect_set({BARS.ranges.number})",
    )
    return _AffectedKeys(
        keys, list(map(date.fromisoformat, metrics["days"])), metrics["ranges"]
    )


def _filter_to_keys(aggregated: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter aggregated rows to ``keys``, which must be distinct.

    Uses an inner join because Spark would push a semi-join below the aggregate and shuffle every bar.
    """
    return aggregated.join(keys.hint("merge"), keys.columns)


def _with_trade_date(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period_start", "trade_date")
