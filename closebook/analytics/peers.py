"""Approximate nearest-neighbor search for each symbol's most correlated peers on its exchange.

To avoid comparing all pairs, an exchange's symbols are sorted by a locality-sensitive hash (random hyperplanes;
Charikar, 2002), and each ordering is split into blocks of bounded size. Symbols are compared within blocks, and each
block emits only the top peers per symbol. Exchanges with more blocks get more orderings, to maintain recall at scale.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.analytics import kernels
from closebook.operators.numbering import number_in_groups
from closebook.operators.relational import filter_by_days, count_rows_per_day
from closebook.operators.series import (
    build_daily_series,
    limited_return,
    filter_usable_bars,
)
from closebook.operators.skew import lookup_join
from closebook.operators.trading_days import symbols_with_known_exchange, trading_days
from closebook.scratch import materialize


def correlated_peers(
    bars: DataFrame,
    symbols: DataFrame,
    num_peers: int = 5,
    num_returns: int = 60,
    block_size: int = 1024,
) -> DataFrame:
    """Find each symbol's top ``num_peers`` peers by correlation of the last ``num_returns`` daily returns.

    Symbols are excluded if their returns are constant or they missed any of the exchange's trading days in that period.
    """
    if block_size < 2 * (num_peers + 1):
        raise ValueError("A block must have room for twice a symbol and its peers.")
    vectors = materialize(recent_returns(bars, symbols, num_returns))
    rank_window = Window.partitionBy("symbol_id").orderBy(
        F.desc("correlation"), "peer_id"
    )
    return (
        _blocks(vectors, block_size)
        .groupBy("exchange_id", "ordering", "block")
        .applyInPandas(
            lambda block: kernels.top_correlations(block, num_peers),
            "symbol_id bigint, exchange_id bigint, peer_id bigint, correlation double",
        )
        .repartition("symbol_id")
        .groupBy("symbol_id", "exchange_id", "peer_id")
        .agg(F.max("correlation").alias("correlation"))
        .select(
            "symbol_id",
            F.row_number().over(rank_window).alias("place"),
            "exchange_id",
            "peer_id",
            "correlation",
        )
        .where(F.col("place") <= num_peers)
    )


def recent_returns(bars: DataFrame, symbols: DataFrame, num_returns: int) -> DataFrame:
    """Build a return vector for each symbol with a close on all of its exchange's last ``num_returns + 1`` days."""
    listed_symbols = symbols_with_known_exchange(symbols)
    recency_rank = F.row_number().over(
        Window.partitionBy("exchange_id").orderBy(F.desc("trade_date"))
    )
    recent_days = materialize(
        trading_days(filter_usable_bars(bars), listed_symbols)
        .withColumn("age", recency_rank)
        .where(F.col("age") <= num_returns + 1)
    )
    daily_returns = F.zip_with(
        F.slice("closes", 2, num_returns),
        F.slice("closes", 1, num_returns),
        limited_return,
    )
    return (
        build_daily_series(filter_by_days(bars, count_rows_per_day(recent_days)))
        .join(listed_symbols, "symbol_id")
        .join(recent_days, ["exchange_id", "trade_date"], "left_semi")
        .groupBy("exchange_id", "symbol_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, close))).close AS closes"
            )
        )
        .where(F.size("closes") == num_returns + 1)
        .select("exchange_id", "symbol_id", daily_returns.alias("returns"))
        .where("array_min(returns) < array_max(returns)")
    )


def _blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    block_counts = materialize(
        vectors.groupBy("exchange_id").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    with_counts = lookup_join(
        vectors, block_counts, "exchange_id", spread_by="symbol_id"
    )
    hash_codes = with_counts.mapInPandas(
        kernels.direction_codes,
        "exchange_id long, symbol_id long, ordering int, code long",
    )
    # Assign blocks by rank to keep them balanced, even when thousands of series are identical.
    assignments = number_in_groups(
        hash_codes, "rank", ["exchange_id", "ordering"], ["code", "symbol_id"]
    ).selectExpr(
        "symbol_id",
        "ordering",
        f"(rank - 1) * ceil(group_size / {block_size}) DIV group_size AS block",
    )
    return vectors.join(assignments, "symbol_id")
