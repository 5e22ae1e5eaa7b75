"""Rank bars that pass the validation rules but are outliers for their symbol.

Three signals indicate a vendor error:

* ``price_spike``: a price jump, net of the exchange's return that day, which the next bar reverses. A split or
  real news does not reverse, so it is not flagged.
* ``wide_range``: an unusually wide high-low range.
* ``odd_volume``: a volume far from that of the previous and next bars.

Baselines are computed per source and symbol, since some sources adjust their prices. They use quantiles so that
the outliers themselves don't inflate them. Baselines of short histories are shrunk toward the exchange's.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.numbering import number_rows
from closebook.operators.quality import filter_valid_bars
from closebook.operators.relational import null_safe_join, last_per_key
from closebook.schema import BAR_KEY, PRICES, UNKNOWN_EXCHANGE
from closebook.scratch import materialize

_SERIES_KEY = ("source_id", "symbol_id")
_BASELINE_QUANTILE = 0.75
_SKETCH_ACCURACY = 100
# Weight of the exchange-level prior, as an equivalent number of the symbol's own bars.
_EXCHANGE_WEIGHT = 10
# With fewer returns in a day, the median depends too much on the symbol itself to represent the market.
_MIN_MARKET_SIZE = 5
# At very low prices, a single tick (a change in the last digit) is a large relative move.
_MIN_PRICE_MOVE = "greatest(tick, 0.005)"


class _AnomalySignal(NamedTuple):
    """An anomaly signal, with SQL expressions for its magnitude, its baseline metric and its minimum baseline."""

    name: str
    size: str
    yardstick: str
    least_usual: str


def _reversal_expr(change: str, next_change: str) -> str:
    """Build SQL for how much of a change the next one reverses. A change with no next bar yet counts half."""
    reversal = f"least(abs({change}), abs({next_change}))"
    return f"CASE WHEN next_date IS NULL THEN abs({change}) / 2 WHEN {change} * {next_change} < 0 THEN {reversal} ELSE 0 END"


_ANOMALY_SIGNALS = (
    _AnomalySignal(
        "price_spike",
        _reversal_expr("(move - market)", "(next_move - next_market)"),
        "abs(move)",
        _MIN_PRICE_MOVE,
    ),
    _AnomalySignal("wide_range", "log_range", "log_range", _MIN_PRICE_MOVE),
    _AnomalySignal(
        "odd_volume", _reversal_expr("surge", "next_surge"), "abs(surge)", "0.1"
    ),
)


def rank_anomalies(
    bars: DataFrame, symbols: DataFrame, min_score: float = 4.0
) -> DataFrame:
    """Return the bars that score at least ``min_score``, with their rank by descending score in ``place``."""
    anomalies = materialize(
        score_bars(bars, symbols).filter(F.col("score") >= min_score)
    )
    ranked = number_rows(anomalies, "place", [F.desc("score"), "bar_id"]).rows
    bar_columns = ("bar_id", *BAR_KEY, "file_id", *PRICES, "volume")
    return ranked.join(bars, "bar_id").select("place", "score", "reason", *bar_columns)


def score_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Score the latest valid bar per source, symbol and day by its strongest signal, as a multiple of the baseline."""
    changes = materialize(_steps(bars, symbols))
    median_expr = f"if(count(move) >= {_MIN_MARKET_SIZE}, percentile_approx(move, 0.5, {_SKETCH_ACCURACY}), 0) AS market"
    market_returns = materialize(
        changes.groupBy("exchange_id", "trade_date").agg(F.expr(median_expr))
    )
    signal_exprs = ", ".join(
        f"struct({signal.size} / greatest({signal.name}, {signal.least_usual}) AS score, '{signal.name}' AS reason)"
        for signal in _ANOMALY_SIGNALS
    )
    return (
        null_safe_join(changes, materialize(_compute_baselines(changes)), _SERIES_KEY)
        .join(market_returns, ["exchange_id", "trade_date"])
        .join(
            market_returns.toDF("exchange_id", "next_date", "next_market"),
            ["exchange_id", "next_date"],
            "left",
        )
        .selectExpr("bar_id", f"inline(array(greatest({signal_exprs})))")
    )


def _steps(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each bar's log range and its log price and volume changes from the previous bar and to the next."""
    log_bars = filter_valid_bars(bars.filter("symbol_id IS NOT NULL")).selectExpr(
        *BAR_KEY,
        "bar_id",
        "ln(close) AS log_close",
        "ln(volume) AS log_volume",
        "ln(high) - ln(low) AS log_range",
    )
    over_clause = f"OVER (PARTITION BY {', '.join(_SERIES_KEY)} ORDER BY trade_date)"
    changes = last_per_key(log_bars, BAR_KEY, ["bar_id"]).selectExpr(
        *BAR_KEY,
        "bar_id",
        "log_range",
        "1e-8 / exp(log_close) AS tick",
        f"lead(trade_date) {over_clause} AS next_date",
        f"log_close - lag(log_close) {over_clause} AS move",
        f"lead(log_close) {over_clause} - log_close AS next_move",
        f"log_volume - lag(log_volume) {over_clause} AS surge",
        f"lead(log_volume) {over_clause} - log_volume AS next_surge",
    )
    with_exchange = changes.join(
        symbols.select("symbol_id", "exchange_id"), "symbol_id", "left"
    )
    return with_exchange.fillna({"exchange_id": UNKNOWN_EXCHANGE})


def _compute_baselines(changes: DataFrame) -> DataFrame:
    """Compute the baselines of each series, with one column per signal."""
    quantiles = [
        F.expr(
            f"percentile_approx({signal.yardstick}, {_BASELINE_QUANTILE}, {_SKETCH_ACCURACY}) AS own_{signal.name}"
        )
        for signal in _ANOMALY_SIGNALS
    ]
    series_stats = materialize(
        changes.groupBy(*_SERIES_KEY, "exchange_id").agg(
            F.count("*").alias("bars"), *quantiles
        )
    )
    medians = [
        F.percentile_approx(f"own_{signal.name}", 0.5).alias(f"shared_{signal.name}")
        for signal in _ANOMALY_SIGNALS
    ]
    weight = f"bars / (bars + {_EXCHANGE_WEIGHT})"
    baseline_exprs = [
        f"{weight} * own_{signal.name} + (1 - {weight}) * shared_{signal.name} AS {signal.name}"
        for signal in _ANOMALY_SIGNALS
    ]
    return series_stats.join(
        series_stats.groupBy("exchange_id").agg(*medians), "exchange_id"
    ).selectExpr(*_SERIES_KEY, *baseline_exprs)
