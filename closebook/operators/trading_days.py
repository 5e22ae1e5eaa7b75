"""Trading calendars. An exchange's trading days are the dates on which any of its symbols has a bar."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import Lookback
from closebook.operators.relational import as_of_join
from closebook.schema import UNKNOWN_EXCHANGE
from closebook.scratch import materialize


def symbols_with_exchange(symbols: DataFrame) -> DataFrame:
    """Return ``symbol_id`` and ``exchange_id`` for symbols with an exchange, including ``UNKNOWN_EXCHANGE``."""
    return symbols.filter("exchange_id IS NOT NULL").select("symbol_id", "exchange_id")


def symbols_with_known_exchange(symbols: DataFrame, *columns: str) -> DataFrame:
    """Return ``symbol_id``, ``exchange_id`` and ``columns`` for symbols with a known exchange."""
    return symbols.filter(f"exchange_id > {UNKNOWN_EXCHANGE}").select(
        "symbol_id", "exchange_id", *columns
    )


def build_day_masks(bars: DataFrame) -> DataFrame:
    """Encode each symbol's bar dates as one bitmask (``mask``) per 64-day ``span``.

    Aggregating dates into bitmasks before a join removes duplicates, eliminates skew from hot symbols and leaves
    about 40 times fewer rows to shuffle.
    """
    return bars.groupBy(
        "symbol_id", F.expr("shiftright(unix_date(trade_date), 6) AS span")
    ).agg(F.expr("bit_or(shiftleft(1L, unix_date(trade_date) & 63)) AS mask"))


def _build_listing_masks(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    return build_day_masks(bars).join(symbols_with_exchange(symbols), "symbol_id")


def _aggregate_exchange_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy("exchange_id", "span").agg(F.bit_or("mask").alias("mask"))


def _explode_masks(masks: DataFrame) -> DataFrame:
    """Explode each mask into one row per set ``bit``, with its ``trade_date``."""
    set_bits = masks.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "bit_get(mask, bit) = 1"
    )
    return set_bits.selectExpr(
        "*", "date_from_unix_date(span * 64 + bit) AS trade_date"
    )


def trading_days(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per ``exchange_id`` and ``trade_date``."""
    return _explode_masks(
        _aggregate_exchange_masks(_build_listing_masks(bars, symbols))
    ).select("exchange_id", "trade_date")


def count_symbols_per_day(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the ``symbol_count`` for each exchange and trading day."""
    grouped = _explode_masks(_build_listing_masks(bars, symbols)).groupBy(
        "exchange_id", "trade_date"
    )
    return grouped.agg(F.count("*").alias("symbol_count"))


def with_neighbouring_days(days: DataFrame) -> DataFrame:
    """Add each trading day's ``previous_date`` and an ``is_latest`` flag."""
    date_window = Window.partitionBy("exchange_id").orderBy("trade_date")
    previous_date = F.lag("trade_date").over(date_window)
    next_date = F.lead("trade_date").over(date_window)
    return days.withColumns(
        {"previous_date": previous_date, "is_latest": next_date.isNull()}
    )


def build_trading_calendar(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each exchange's trading days with ``symbol_count``, ``previous_date`` and ``is_latest``."""
    return with_neighbouring_days(count_symbols_per_day(bars, symbols))


def get_latest_trading_days(days: DataFrame) -> DataFrame:
    """Return each exchange's latest trading day as ``end_date``."""
    return days.groupBy("exchange_id").agg(F.max("trade_date").alias("end_date"))


def get_month_end_days(days: DataFrame) -> DataFrame:
    """Return each exchange's last trading day of every month as ``end_date``."""
    months = days.groupBy("exchange_id", F.trunc("trade_date", "month").alias("month"))
    return months.agg(F.max("trade_date").alias("end_date")).drop("month")


def build_lookback_windows(
    days: DataFrame, end_dates: DataFrame, lookbacks: Mapping[str, Lookback]
) -> DataFrame:
    """Build a date range for each ``end_date`` and named lookback.

    ``target_date`` is ``end_date`` minus the lookback. ``start_date`` is the last trading day on or before it, or
    null if the exchange's history is too short.
    """
    lookback_structs = [
        F.struct(
            F.lit(name).alias("lookback"),
            F.lit(lookback.unit).alias("unit"),
            F.lit(lookback.amount).alias("amount"),
            lookback.before("end_date").alias("target_date"),
        )
        for name, lookback in lookbacks.items()
    ]
    start_dates = days.selectExpr("exchange_id", "trade_date AS start_date")
    target_dates = end_dates.select("*", F.inline(F.array(*lookback_structs)))
    return as_of_join(
        target_dates, start_dates, ["exchange_id"], "target_date", "start_date"
    )


def find_trading_gaps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find each run of consecutive exchange trading days that a symbol is missing between two of its bars.

    The symbol's days are subtracted from the exchange's as bitmasks, so only missing days are expanded into rows.
    """
    listing_masks = materialize(
        _build_listing_masks(bars, symbols_with_known_exchange(symbols))
    )
    exchange_masks = materialize(_aggregate_exchange_masks(listing_masks))
    span_window = Window.partitionBy("symbol_id").orderBy("span")
    spans = (
        listing_masks.withColumns(
            {
                "first": F.first("span").over(span_window),
                "next": F.lead("span").over(span_window),
            }
        )
        .selectExpr("*", "explode(sequence(span, coalesce(next - 1, span))) AS each")
        .selectExpr(
            "symbol_id",
            "exchange_id",
            "each AS span",
            "if(each = span, mask, 0) AS own",
            "first",
            "next",
        )
    )
    gap_masks = (
        spans.join(exchange_masks, ["exchange_id", "span"])
        .withColumn("mask", F.expr("mask & ~own"))
        .filter("mask != 0")
    )
    has_earlier_bar = "span > first OR shiftleft(own, 63 - bit) != 0"
    has_later_bar = "next IS NOT NULL OR shiftrightunsigned(own, bit) != 0"
    day_number = F.row_number().over(
        Window.partitionBy("exchange_id").orderBy("trade_date")
    )
    calendar = _explode_masks(exchange_masks).select(
        "exchange_id", "trade_date", day_number.alias("day_no")
    )
    return (
        _explode_masks(gap_masks)
        .filter(f"({has_earlier_bar}) AND ({has_later_bar})")
        .join(calendar, ["exchange_id", "trade_date"])
        .withColumn(
            "run",
            F.col("day_no")
            - F.row_number().over(Window.partitionBy("symbol_id").orderBy("day_no")),
        )
        .groupBy("symbol_id", "exchange_id", "run")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .select("symbol_id", "gap_start", "exchange_id", "gap_end", "missing_days")
    )


def find_stale_symbols(
    bars: DataFrame, symbols: DataFrame, allowed_days: int = 5
) -> DataFrame:
    """Find listings that have no bars, or whose latest bar is more than ``allowed_days`` trading days old."""
    recency_window = Window.partitionBy("exchange_id").orderBy(F.desc("trade_date"))
    trading_day_ages = trading_days(bars, symbols).select(
        "exchange_id",
        F.col("trade_date").alias("last_date"),
        (F.row_number().over(recency_window) - 1).cast("bigint").alias("days_behind"),
    )
    return (
        symbols_with_known_exchange(symbols, "symbol")
        .join(
            bars.groupBy("symbol_id").agg(F.max("trade_date").alias("last_date")),
            "symbol_id",
            "left",
        )
        .join(trading_day_ages, ["exchange_id", "last_date"], "left")
        .filter(F.isnull("last_date") | (F.col("days_behind") > allowed_days))
        .selectExpr(
            "symbol_id",
            "exchange_id",
            "symbol",
            "if(last_date IS NULL, 'never_traded', 'stale') AS status",
            "last_date",
            "days_behind",
        )
    )
