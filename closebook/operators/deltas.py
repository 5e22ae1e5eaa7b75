"""Incrementally update aggregates over bars and symbols from change data.

Changes are signed rows: a pre-image has ``sign`` -1 and a post-image has ``sign`` 1. An update has both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.decimals import difference
from closebook.operators.companies import pool_summaries, to_single_bar_summaries
from closebook.operators.trading_days import with_neighbouring_days

SYMBOL_YEAR_KEY = ["symbol_id", "year"]

# Summary column -> (aggregate function, bar column, operator that tests whether a value is at least as extreme).
_MIN_MAX_AGGREGATES = {
    "first_date": ("min", "trade_date", "<="),
    "last_date": ("max", "trade_date", ">="),
    "low": ("min", "low", "<="),
    "high": ("max", "high", ">="),
}


def find_symbol_reassignments(
    symbol_changes: DataFrame, attribute: Column
) -> DataFrame:
    """Find symbols whose ``attribute``, such as the exchange, changed, with its old (``was``) and new (``now``) value.

    ``now`` is null for a deleted symbol. Inserted symbols are excluded: their ids are new, so all their bars already
    appear as changes.
    """
    image = F.struct("version", "step", "sign", attribute.alias("place"))
    boundary_images = symbol_changes.groupBy("symbol_id").agg(
        F.min(image).alias("first"), F.max(image).alias("last")
    )
    transitions = boundary_images.filter("first.sign < 0").selectExpr(
        "symbol_id", "first.place AS was", "if(last.sign > 0, last.place, NULL) AS now"
    )
    return transitions.filter("NOT was <=> now")


def count_net_bars_per_day(bar_changes: DataFrame) -> DataFrame:
    """Return the non-zero ``net`` change in bar count per symbol and day. Updates to measures cancel out."""
    by_symbol_day = bar_changes.filter("symbol_id IS NOT NULL").groupBy(
        "symbol_id", "trade_date"
    )
    return by_symbol_day.agg(F.sum("sign").alias("net")).filter("net != 0")


def apply_calendar_deltas(
    calendar: DataFrame, bars: DataFrame, net_bars: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the updated trading calendar, given the count deltas in ``net_bars`` and the post-change ``bars``.

    ``listings`` has each affected symbol's old (``was``) and new (``now``) exchange. ``bars`` need only cover the
    days in ``net_bars`` and the history of symbols that moved. A symbol counts once a day however many bars it has,
    so it decrements its old exchange's count if it had a bar before, and increments the new one's if it has one now.
    """
    rows = bars.selectExpr("symbol_id", "trade_date", "1L AS bars").unionByName(
        net_bars, allowMissingColumns=True
    )
    daily_counts = (
        rows.fillna(0)
        .groupBy("symbol_id", "trade_date")
        .agg(F.sum("bars").alias("bars"), F.sum("net").alias("net"))
    )
    deltas = daily_counts.join(listings, "symbol_id").selectExpr(
        "trade_date",
        "stack(2, was, -bigint(bars > net), now, bigint(bars > 0)) AS (exchange_id, symbol_count)",
    )
    combined = calendar.select(*deltas.columns).union(
        deltas.filter("exchange_id IS NOT NULL")
    )
    symbol_counts = combined.groupBy("exchange_id", "trade_date").agg(
        F.sum("symbol_count").alias("symbol_count")
    )
    return with_neighbouring_days(symbol_counts.filter("symbol_count > 0"))


def compute_yearly_totals(bars: DataFrame) -> DataFrame:
    """Summarize bars by symbol and ``year``, with the count of non-null volumes in ``volumes``."""
    bar_summaries = to_single_bar_summaries(
        bars.filter("symbol_id IS NOT NULL")
    ).withColumn("year", F.year("trade_date"))
    return pool_summaries(
        bar_summaries, SYMBOL_YEAR_KEY, F.count("volume").alias("volumes")
    )


def compute_yearly_deltas(bar_changes: DataFrame) -> DataFrame:
    """Aggregate added values like ``compute_yearly_totals``, with net counts and the retracted values in ``lost_*``.

    Changes with the same day and prices are netted first, so a bar that was inserted and then deleted cancels out.
    """
    net_changes = (
        bar_changes.filter("symbol_id IS NOT NULL")
        .groupBy("symbol_id", "trade_date", "low", "high")
        .agg(
            F.expr("sum(sign) AS net"),
            F.expr("sum(if(volume IS NULL, 0, sign)) AS volumes"),
            F.expr("sum(volume) FILTER (WHERE sign > 0) AS volume"),
            F.expr("sum(volume) FILTER (WHERE sign < 0) AS lost_volume"),
        )
    )
    min_max_aggs = [
        F.expr(f"{aggregate}({column}) FILTER (WHERE {condition}) AS {prefix}{name}")
        for name, (aggregate, column, _) in _MIN_MAX_AGGREGATES.items()
        for prefix, condition in (("", "net > 0"), ("lost_", "net < 0"))
    ]
    sum_aggs = [
        F.sum(name).alias(name) for name in ("volumes", "volume", "lost_volume")
    ]
    by_symbol_year = net_changes.groupBy(
        "symbol_id", F.year("trade_date").alias("year")
    )
    return by_symbol_year.agg(F.sum("net").alias("bar_count"), *min_max_aggs, *sum_aggs)


def apply_yearly_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``compute_yearly_deltas`` output to ``totals`` and return the affected rows, dropping years without bars.

    Counts and sums are retracted exactly, but a min or max can't be. If it was retracted and no added value is at
    least as extreme, the row is flagged ``is_stale`` and must be recomputed from that year's bars.
    """
    affected = totals.join(deltas, SYMBOL_YEAR_KEY, "semi")
    combined = affected.unionByName(
        deltas.withColumn("is_delta", F.lit(True)), allowMissingColumns=True
    )
    added_aggs = [
        F.expr(f"max({name}) FILTER (WHERE is_delta) AS gained_{name}")
        for name in _MIN_MAX_AGGREGATES
    ]
    retracted_aggs = [
        F.max(name).alias(name) for name in deltas.columns if name.startswith("lost_")
    ]
    aggregated = pool_summaries(
        combined,
        SYMBOL_YEAR_KEY,
        F.sum("volumes").alias("volumes"),
        *added_aggs,
        *retracted_aggs,
    )
    is_stale = " OR ".join(
        f"(lost_{name} {op} {name}) IS TRUE AND (gained_{name} {op} {name}) IS NOT TRUE"
        for name, (_, _, op) in _MIN_MAX_AGGREGATES.items()
    )
    volume = F.when(
        F.col("volumes") > 0, difference("volume", "coalesce(lost_volume, 0)")
    )
    remaining = aggregated.filter("bar_count > 0").withColumn("volume", volume)
    return remaining.selectExpr(*totals.columns, f"{is_stale} AS is_stale")
