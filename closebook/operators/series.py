"""Build one price series per symbol by deduplicating bars within and across sources.

A series has at most one row per day, so a window over it is bounded by the number of days, regardless of how many
bars the symbol has. Bars are deduplicated with an aggregate, which allows partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebook.functions.decimals import ratio
from closebook.operators.relational import last_per_key, prefer_lowest_id
from closebook.schema import MEASURES

SERIES_KEY = ("symbol_id", "trade_date")
# Returns are clipped to this magnitude so that a stock split or a bad price doesn't dominate a statistic.
RETURN_LIMIT = 0.25


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Return the bars eligible for a series: those with a symbol and a positive close."""
    return bars.filter("symbol_id IS NOT NULL AND close > 0")


def bar_priority_order() -> list[Column]:
    """Return sort keys that put a day's preferred bar last: lowest ``source_id``, then highest ``bar_id``."""
    return [prefer_lowest_id("source_id"), F.col("bar_id")]


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Do not use on raw bars, whose count per symbol is unbounded."""
    return Window.partitionBy("symbol_id").orderBy("trade_date")


def build_daily_series(bars: DataFrame, *columns: str) -> DataFrame:
    """Return ``close`` and ``columns`` from the preferred bar with a positive close for each symbol and day."""
    preferred_bar = F.max_by(
        F.struct("close", *columns), F.struct(*bar_priority_order())
    )
    return (
        filter_usable_bars(bars)
        .groupBy(*SERIES_KEY)
        .agg(preferred_bar.alias("best"))
        .select(*SERIES_KEY, "best.*")
    )


def consolidated_bars(bars: DataFrame) -> DataFrame:
    """Return the full preferred bar per symbol and day, with the number of candidate bars and sources."""
    return last_per_key(
        filter_usable_bars(bars).select(
            *SERIES_KEY, "bar_id", "source_id", "file_id", *MEASURES
        ),
        SERIES_KEY,
        bar_priority_order(),
        F.count("*").alias("bar_count"),
        F.count_distinct("source_id").alias("source_count"),
    )


def find_affected_days(bar_changes: DataFrame) -> DataFrame:
    """Return the symbol and date pairs whose series rows may be affected by the signed changes.

    Changes to flags and audit columns cannot affect a series and are ignored.
    """
    row_images = filter_usable_bars(bar_changes).groupBy(
        *SERIES_KEY, "bar_id", "source_id", "file_id", *MEASURES
    )
    return (
        row_images.agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .select(*SERIES_KEY)
        .distinct()
    )


def limited_return(close: Column | str, previous: Column) -> Column:
    """Return ``close / previous - 1`` clipped to +/- ``RETURN_LIMIT``, or null if there is no previous close."""
    clipped = F.greatest(
        F.least(ratio(close, previous) - 1, F.lit(RETURN_LIMIT)), F.lit(-RETURN_LIMIT)
    )
    return F.when(previous.isNotNull(), clipped)


def with_returns(series: DataFrame) -> DataFrame:
    """Add ``move``, the clipped return since the symbol's previous row."""
    lagged = series.withColumn(
        "previous_close", F.lag("close").over(symbol_date_window())
    )
    return lagged.withColumn(
        "move", limited_return("close", F.col("previous_close"))
    ).drop("previous_close")
