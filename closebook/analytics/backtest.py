"""Backtest of a monthly rebalanced top-movers portfolio against an exchange-wide benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.decimals import ratio
from closebook.operators.movers import bar_priority, get_endpoint_quotes
from closebook.operators.trading_days import get_month_end_days, trading_days


def backtest_lists(
    bars: DataFrame, symbols: DataFrame, movers_lists: DataFrame
) -> DataFrame:
    """Backtest buying each ``build_movers_history`` list on its date and selling at the next month end.

    A ticker is tradable if it has a positive close on the buy date. It is sold at its latest positive close, so one
    that stops trading keeps its last price. Per exchange and buy date, ``movers_factor`` is the mean sell-to-buy
    price ratio of the list's tradable tickers, and ``market_factor`` is the same for the whole exchange. The
    ``*_value`` columns are their cumulative products. Closes are unadjusted and transaction costs are ignored.
    """
    ticker_keys = ["exchange_id", "symbol"]
    closes = get_endpoint_quotes(bars, symbols).groupBy(*ticker_keys, "trade_date")
    closes = closes.agg(F.max_by("close", bar_priority()).alias("close")).filter(
        "close > 0"
    )
    monthly_closes = closes.groupBy(*ticker_keys, F.last_day("trade_date")).agg(
        F.max("trade_date").alias("buy_date"),
        F.max_by("close", "trade_date").alias("close"),
    )
    next_quote = F.lead(F.struct("buy_date", "close")).over(
        Window.partitionBy(*ticker_keys).orderBy("buy_date")
    )
    holding_periods = get_month_end_days(trading_days(bars, symbols)).select(
        "exchange_id",
        F.col("end_date").alias("buy_date"),
        F.lead("end_date")
        .over(Window.partitionBy("exchange_id").orderBy("end_date"))
        .alias("sell_date"),
    )
    holdings = movers_lists.selectExpr(
        *ticker_keys, "most_recent_date AS buy_date", "true AS is_held"
    )

    # Pre-aggregate by next close date, so even a large exchange has only a few rows to join to its holding periods.
    aggregated_factors = (
        monthly_closes.withColumn("next", next_quote)
        .join(holdings, [*ticker_keys, "buy_date"], "left")
        .groupBy(
            "exchange_id",
            "buy_date",
            "is_held",
            F.col("next.buy_date").alias("next_date"),
        )
        .agg(
            F.count("*").alias("tickers"),
            F.sum(ratio("next.close", "close")).alias("factors"),
        )
        .join(
            holding_periods.filter("sell_date IS NOT NULL"), ["exchange_id", "buy_date"]
        )
        .withColumn("factors", F.expr("if(next_date <= sell_date, factors, tickers)"))
    )
    cumulative_window = Window.partitionBy("exchange_id").orderBy("buy_date")
    return (
        aggregated_factors.groupBy("exchange_id", "buy_date", "sell_date")
        .agg(
            F.expr("sum(tickers) FILTER (WHERE is_held) AS holdings"),
            F.expr(
                "sum(factors) FILTER (WHERE is_held) / sum(tickers) FILTER (WHERE is_held) AS movers_factor"
            ),
            F.expr("sum(tickers) AS market_size"),
            F.expr("sum(factors) / sum(tickers) AS market_factor"),
        )
        .filter("holdings > 0")
        .select(
            *("exchange_id", "buy_date", "sell_date", "holdings", "movers_factor"),
            F.product("movers_factor").over(cumulative_window).alias("movers_value"),
            *("market_size", "market_factor"),
            F.product("market_factor").over(cumulative_window).alias("market_value"),
        )
    )
