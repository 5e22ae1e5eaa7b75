"""Top movers: the tickers whose close grew most between two of their exchange's trading days.

The two dates are resolved first, using only symbol ids and dates. Prices are then read for just those days.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.dates import Lookback
from closebook.functions.decimals import difference, growth
from closebook.functions.text import normalize_text
from closebook.operators.relational import (
    prefer_lowest_id,
    filter_by_days,
    count_rows_per_day,
)
from closebook.operators.skew import lookup_join
from closebook.operators.trading_days import (
    get_latest_trading_days,
    build_lookback_windows,
    get_month_end_days,
    trading_days,
)
from closebook.schema import PRICES
from closebook.scratch import materialize

_QUOTE_COLUMNS = (*PRICES, "volume")
_ENDPOINT_DATE_COLUMNS = {"historic": "historic_date", "current": "most_recent_date"}
_INITIAL_MARGIN_DAYS = 14


def resolve_exchange(exchanges: DataFrame, code_or_id: str | int) -> int:
    """Return the lowest exchange id with a matching code, falling back to a match on id."""
    lookup_value = normalize_text(F.lit(str(code_or_id)))
    by_code = F.min(
        F.when(normalize_text("code") == lookup_value, F.col("exchange_id"))
    )
    by_id = F.min(
        F.when(
            F.col("exchange_id").cast("string") == lookup_value, F.col("exchange_id")
        )
    )
    exchange_id = exchanges.agg(F.coalesce(by_code, by_id)).first()[0]
    if exchange_id is None:
        raise ValueError(f"No exchange has the code or id {code_or_id!r}.")
    return exchange_id


def rank_top_movers(
    bars: DataFrame,
    symbols: DataFrame,
    exchanges: DataFrame,
    exchange: str | int,
    count: int,
    unit: str,
    interval: int,
    min_price: Decimal | int = 0,
    calendar: DataFrame | None = None,
    span: tuple[date, date] | None = None,
) -> DataFrame:
    """Return an exchange's top ``count`` tickers, in rank order, for the lookback ending on its last trading day.

    A ticker needs a bar on both days, and one of its eight prices must reach ``min_price``. ``percent_growth``
    is a fraction: 0.5 means +50%. Pass an up-to-date trading ``calendar`` to skip searching the bars for the two
    days. Otherwise, a ``span`` of dates covering all bars gives the search its starting point.
    """
    _check_count(count)
    lookback = Lookback(unit, interval)
    on_exchange = F.col("exchange_id") == resolve_exchange(exchanges, exchange)
    listings = symbols.filter(on_exchange)
    if calendar is None:
        span = span or bars.agg(F.min("trade_date"), F.max("trade_date")).first()
        window = _search_window(bars, listings, lookback, span)
    else:
        window = _get_latest_window(calendar.filter(on_exchange), lookback)
    date_cols = {
        name: F.lit(day).cast("date")
        for name, day in zip(_ENDPOINT_DATE_COLUMNS.values(), window)
    }
    is_valid_window = window[0] is not None and window[0] < window[1]
    quotes = get_endpoint_quotes(
        filter_by_days(bars, window if is_valid_window else ()), listings
    ).withColumns(date_cols)
    top_moves = (
        _compute_price_moves(quotes, ["exchange_id"], min_price)
        .orderBy(*_ranking_order())
        .limit(count)
    )
    return _with_rank(top_moves, ["exchange_id"]).drop("exchange_id").orderBy("place")


def build_movers_board(
    bars: DataFrame,
    symbols: DataFrame,
    lookbacks: Mapping[str, Lookback],
    count: int,
    min_price: Decimal | int = 0,
) -> DataFrame:
    """Return every exchange's top movers for each named lookback ending on its last trading day."""
    _check_count(count)
    days = trading_days(bars, symbols)
    return _rank_windows(
        bars,
        symbols,
        _build_windows(days, get_latest_trading_days(days), lookbacks),
        count,
        min_price,
    )


def build_movers_history(
    bars: DataFrame,
    symbols: DataFrame,
    lookback: Lookback,
    count: int,
    min_price: Decimal | int = 0,
) -> DataFrame:
    """Return every exchange's top movers as of its last trading day of each month."""
    _check_count(count)
    days = trading_days(bars, symbols)
    windows = _build_windows(days, get_month_end_days(days), {"": lookback})
    return _rank_windows(bars, symbols, windows, count, min_price).drop("lookback")


def build_restated_history(
    old_snapshot: Sequence[DataFrame],
    new_snapshot: Sequence[DataFrame],
    lookback: Lookback,
    count: int,
    min_price: Decimal | int = 0,
) -> DataFrame:
    """Compare the ``build_movers_history`` rankings of two (bars, symbols) snapshots over the same windows.

    A ticker's ``outcome`` is ``entered``, ``dropped``, ``repriced`` (growth changed), ``displaced`` (only rank changed)
    or ``confirmed``. Windows come from the old snapshot, so days loaded since then add no new windows.
    """
    _check_count(count)
    days = trading_days(*old_snapshot)
    windows = materialize(
        _build_windows(days, get_month_end_days(days), {"": lookback})
    )
    join_keys = ["exchange_id", *_ENDPOINT_DATE_COLUMNS.values(), "symbol"]

    def rank_snapshot(prefix: str, bars: DataFrame, symbols: DataFrame) -> DataFrame:
        ranked = _rank_windows(bars, symbols, windows, count, min_price)
        return materialize(
            ranked.selectExpr(
                *join_keys,
                f"place AS {prefix}_place",
                f"percent_growth AS {prefix}_growth",
            )
        )

    outcome = (
        F.when(F.isnull("reported_place"), "entered")
        .when(F.isnull("restated_place"), "dropped")
        .when(F.expr("NOT reported_growth <=> restated_growth"), "repriced")
        .when(F.expr("reported_place != restated_place"), "displaced")
        .otherwise("confirmed")
    )
    return (
        rank_snapshot("reported", *old_snapshot)
        .join(rank_snapshot("restated", *new_snapshot), join_keys, "full")
        .withColumn("outcome", outcome)
    )


def get_endpoint_quotes(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Enrich bars with their listing's exchange, normalized ticker and name. A null name falls back to the ticker."""
    ticker = normalize_text("symbol")
    listings = symbols.select(
        "symbol_id",
        "exchange_id",
        ticker.alias("symbol"),
        F.coalesce("name", ticker).alias("name"),
    )
    return lookup_join(
        bars.select("bar_id", "source_id", "symbol_id", "trade_date", *_QUOTE_COLUMNS),
        listings,
        "symbol_id",
        "bar_id",
    )


def bar_priority() -> Column:
    """Return the sort key for deduplicating bars per ticker and day. The bar with the highest value is kept."""
    return F.struct(
        prefer_lowest_id("source_id"), prefer_lowest_id("symbol_id"), "bar_id"
    )


def _get_latest_window(
    df: DataFrame, lookback: Lookback
) -> tuple[date | None, date | None]:
    """Return the latest ``trade_date`` on or before the lookback cutoff, and the latest overall.

    Using ``collect_set`` is safe because the number of distinct dates is bounded.
    """
    days = df.agg(
        F.collect_set("trade_date").alias("days"), F.max("trade_date").alias("end")
    )
    return tuple(
        days.select(
            F.array_max(F.filter("days", lambda day: day <= lookback.before("end"))),
            "end",
        ).first()
    )


def _search_window(
    bars: DataFrame,
    listings: DataFrame,
    lookback: Lookback,
    span: Sequence[date | None],
) -> tuple:
    """Run ``_get_latest_window`` on bars near the expected endpoints, widening both ranges until the result is exact."""
    (min_date, max_date), margin_days = span, _INITIAL_MARGIN_DAYS
    while max_date:
        margin_days = min(margin_days, (max_date - min_date).days)
        recent_start = max_date - timedelta(margin_days)
        trade_date = F.col("trade_date")
        in_historic_range = trade_date.between(
            F.date_sub(lookback.before(F.lit(recent_start)), margin_days),
            lookback.before(F.lit(max_date)),
        )
        candidates = bars.filter((trade_date >= recent_start) | in_historic_range)
        start, end = _get_latest_window(
            lookup_join(
                candidates, listings.select("symbol_id"), "symbol_id", "bar_id", "semi"
            ),
            lookback,
        )
        if recent_start == min_date or start and end >= recent_start:
            return start, end
        margin_days *= 8
    return None, None


def _check_count(count: int) -> None:
    if count < 0:
        raise ValueError(f"The number of movers can't be negative, but is {count}.")


def _build_windows(
    days: DataFrame, end_dates: DataFrame, lookbacks: Mapping[str, Lookback]
) -> DataFrame:
    return (
        build_lookback_windows(days, end_dates, lookbacks)
        .filter("start_date < end_date")
        .selectExpr(
            "exchange_id",
            "lookback",
            "start_date AS historic_date",
            "end_date AS most_recent_date",
        )
    )


def _rank_windows(
    bars: DataFrame,
    symbols: DataFrame,
    windows: DataFrame,
    count: int,
    min_price: Decimal | int,
) -> DataFrame:
    """Return the top ``count`` movers for each window.

    Spark also applies the limit on ``place`` within each task, before a large exchange is shuffled.
    """
    endpoints = materialize(
        windows.withColumn(
            "trade_date", F.explode(F.array(*_ENDPOINT_DATE_COLUMNS.values()))
        )
    )
    quotes = get_endpoint_quotes(
        filter_by_days(bars, count_rows_per_day(endpoints)), symbols
    )
    window_quotes = lookup_join(
        quotes, endpoints, ["exchange_id", "trade_date"], spread_by="bar_id"
    )
    moves = _compute_price_moves(window_quotes, ["exchange_id", "lookback"], min_price)
    return _with_rank(moves, ["exchange_id", "lookback", "most_recent_date"]).filter(
        F.col("place") <= count
    )


def _compute_price_moves(
    quotes: DataFrame, group_cols: Sequence[str], min_price: Decimal | int
) -> DataFrame:
    """Compute each ticker's growth, selecting and pairing its start and end bars in a single aggregation."""
    priority = bar_priority()
    endpoint_aggs = [
        F.max_by(
            F.struct("name", *_QUOTE_COLUMNS),
            F.when(F.col("trade_date") == F.col(date_col), priority),
        ).alias(side)
        for side, date_col in _ENDPOINT_DATE_COLUMNS.items()
    ]
    highest_price = F.greatest(
        *[f"{side}.{price}" for side in _ENDPOINT_DATE_COLUMNS for price in PRICES]
    )
    return (
        quotes.groupBy(*group_cols, *_ENDPOINT_DATE_COLUMNS.values(), "symbol")
        .agg(*endpoint_aggs)
        .filter("historic IS NOT NULL AND current IS NOT NULL")
        .filter(highest_price >= F.lit(Decimal(str(min_price))))
        .select(
            *group_cols,
            "symbol",
            "current.name",
            *_ENDPOINT_DATE_COLUMNS.values(),
            *[
                F.expr(f"{side}.{name} AS {side}_{name}")
                for name in _QUOTE_COLUMNS
                for side in _ENDPOINT_DATE_COLUMNS
            ],
            growth("historic.close", "current.close").alias("percent_growth"),
            difference("current.close", "historic.close").alias("absolute_growth"),
        )
    )


def _ranking_order() -> list[Column]:
    return [F.desc_nulls_last("percent_growth"), F.asc("symbol")]


def _with_rank(moves: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*_ranking_order())
    )
    return moves.select(rank.alias("place"), "*")
