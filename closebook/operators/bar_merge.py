"""Upsert screened price rows into bars. All price feeds share these steps and differ only in their rules."""

from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.lineage import with_lock_state
from closebook.operators.merging import (
    apply_incoming_values,
    join_incoming,
    find_unmatched_rows,
)
from closebook.operators.relational import (
    SourceDays,
    last_per_key,
    filter_by_source_days,
)
from closebook.operators.screening import COIN_NAME, filter_loadable
from closebook.operators.sieve import sift, sift_out
from closebook.operators.skew import lookup_join
from closebook.operators.symbol_merge import (
    LISTING_KEY,
    TICKER_KEY,
    find_new_symbols,
    with_ticker,
)
from closebook.schema import AUDIT_COLUMNS, BAR_KEY, BARS, MEASURES, PRICES
from closebook.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class PriceRules:
    """Rules for merging one feed's rows into bars.

    listing_key: the join key from rows to symbols. Joining on ticker alone matches every listing of the ticker.
    by_period_end: when deduplicating by source, listing and day, the latest ``end_ts`` takes top priority.
    measures: the measures that the feed supplies; a stored bar's other measures are preserved.
    skip_unchanged: skip the update if neither a measure nor the bar's file would change.
    add_bars: whether to insert bars for days that are not stored yet.
    symbol_from_last_row: take a new symbol's lineage from its last row instead of its first.
    symbol_from_any_row: also create symbols from rows that produce no bar.
    symbol_name: the name assigned to new symbols.
    """

    listing_key: tuple[str, ...] = TICKER_KEY
    by_period_end: bool = False
    measures: tuple[str, ...] = MEASURES
    skip_unchanged: bool = False
    add_bars: bool = True
    symbol_from_last_row: bool = False
    symbol_from_any_row: bool = False
    symbol_name: str | None = None

    @property
    def precedence(self) -> list[str]:
        """The sort columns for deduplication, which keeps the last row. See ``with_delivery_metadata`` for ``sent``."""
        return ["end_ts"] * self.by_period_end + ["sent", "row_id"]

    @property
    def written(self) -> list[str]:
        """The columns written to a bar from its deduplicated incoming row."""
        return [*self.measures, "file_id", *AUDIT_COLUMNS]


EOD_RULES = PriceRules(listing_key=LISTING_KEY, skip_unchanged=True)
EOD_BY_TICKER_RULES = PriceRules()
HISTORY_RULES = PriceRules(symbol_from_last_row=True)
HISTORY_REFRESH_RULES = PriceRules(symbol_from_last_row=True, add_bars=False)
COIN_RULES = PriceRules(
    by_period_end=True, measures=(*PRICES, "volume"), symbol_name=COIN_NAME
)
STAGED_COIN_RULES = replace(COIN_RULES, symbol_from_any_row=True)

# A staged row may match several bars. It is reported with the first of these actions that applies to any of them.
_ACTIONS = ("inserted", "updated", "locked", "unchanged")


class IncomingBars(NamedTuple):
    """A batch's bars, with the sources, days and symbol ranges used to prune the scan of stored bars."""

    bars: DataFrame
    days: SourceDays
    ranges: list[int]


def find_symbols_to_insert(
    symbols: DataFrame, screened: DataFrame, rules: PriceRules
) -> DataFrame:
    """Return the symbols that must be inserted so that every row has a listing."""
    rows = screened if rules.symbol_from_any_row else filter_loadable(screened)
    return find_new_symbols(
        symbols, rows, rules.listing_key, rules.symbol_from_last_row, rules.symbol_name
    )


def with_delivery_metadata(
    df: DataFrame, deliveries: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``sent``, the modification time and path of the row's vendor file; null if no feed delivered it."""
    delivery_metadata = deliveries.filter("file_id IS NOT NULL").selectExpr(
        "file_id", "struct(modified_at, path) AS sent"
    )
    return lookup_join(df, delivery_metadata, "file_id", spread_by, "left")


def prepare_incoming_bars(
    symbols: DataFrame, screened: DataFrame, rules: PriceRules
) -> IncomingBars:
    """Deduplicate by source, listing and day, then emit one bar per matching symbol (null ``symbol_id`` if none)."""
    key = ["source_id", *rules.listing_key, "trade_date"]
    order = [name for name in rules.precedence if name in screened.columns]
    deduplicated = last_per_key(
        filter_loadable(screened).selectExpr(*key, *order, *rules.written), key, order
    )
    incoming, metrics = materialize_with_metrics(
        _with_symbol_id(deduplicated, symbols, rules),
        pairs="collect_set(struct(source_id, trade_date))",
        ranges=f"collect_set({BARS.ranges.number})",
    )
    days_by_source = defaultdict(set)
    for pair in metrics["pairs"]:
        days_by_source[pair["source_id"]].add(date.fromisoformat(pair["trade_date"]))
    return IncomingBars(incoming, days_by_source, metrics["ranges"])


def _with_symbol_id(df: DataFrame, symbols: DataFrame, rules: PriceRules) -> DataFrame:
    return df.join(
        with_ticker(symbols).select("symbol_id", *rules.listing_key),
        list(rules.listing_key),
        "left",
    )


def match_bars(
    bars: DataFrame, incoming: DataFrame, files: DataFrame, rules: PriceRules
) -> DataFrame:
    """Return the stored bars that match an incoming bar, with the incoming values and ``row_id`` applied.

    ``action`` says whether the bar is actually ``updated``, or is ``locked`` or ``unchanged``. If both sides have
    ``sent``, a stored bar that is newer than the incoming one is unchanged, regardless of arrival order.
    A small batch is broadcast. For a large one, each side is prefiltered by the other's keys before the shuffle.
    """
    resolved = incoming.filter("symbol_id IS NOT NULL")
    batch_size = resolved.count()
    candidates, _, incoming_candidates = sift(bars, resolved, BAR_KEY, batch_size)
    if candidates is not bars:
        incoming_candidates = sift(
            resolved, candidates, BAR_KEY, batch_size
        ).candidates.hint("merge")
    matched = with_lock_state(
        join_incoming(candidates, incoming_candidates, BAR_KEY),
        files,
        "bar_id",
        hot_in=candidates,
    )
    is_unchanged = " AND ".join(
        f"{name} <=> new.{name}" for name in ("file_id", *rules.measures)
    )
    stored_order, incoming_order = (
        "struct(" + ", ".join(prefix + name for name in rules.precedence[:-1]) + ")"
        for prefix in ("", "new.")
    )
    is_stored_newer = (
        f"sent IS NOT NULL AND new.sent IS NOT NULL AND {stored_order} > {incoming_order}"
        if "sent" in bars.columns
        else "false"
    )
    action = f"""CASE WHEN file_locked IS NOT FALSE THEN 'locked'
                      WHEN {is_unchanged if rules.skip_unchanged else "false"} THEN 'unchanged'
                      WHEN {is_stored_newer} THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    with_action = matched.selectExpr(*bars.columns, "new", "new.row_id", action)
    return apply_incoming_values(with_action, rules.written)


def find_bars_to_insert(
    incoming: DataFrame, matched: DataFrame, added_symbols: DataFrame, rules: PriceRules
) -> DataFrame:
    """Return the incoming bars that match no stored bar, including those of newly added symbols."""
    candidates, non_candidates, stored = sift_out(
        incoming.filter("symbol_id IS NOT NULL"), matched, BAR_KEY
    )
    existing_symbol_bars = non_candidates.unionByName(
        find_unmatched_rows(candidates, stored, BAR_KEY)
    )
    new_symbol_bars = _with_symbol_id(
        incoming.filter("symbol_id IS NULL").drop("symbol_id"), added_symbols, rules
    )
    null_measures = [
        f"CAST(NULL AS decimal) AS {name}"
        for name in MEASURES
        if name not in rules.measures
    ]
    flags = ["false AS is_altered", "false AS is_locked"]
    return existing_symbol_bars.unionByName(new_symbol_bars).selectExpr(
        *BAR_KEY, *rules.written, *null_measures, *flags
    )


def preview_actions(
    screened: DataFrame,
    symbols: DataFrame,
    bars: DataFrame,
    files: DataFrame,
    rules: PriceRules,
) -> DataFrame:
    """Return the action a load would take for each staged row, using a dry run of the same merge steps."""
    incoming, days_by_source, _ = prepare_incoming_bars(symbols, screened, rules)
    stored = filter_by_source_days(bars, days_by_source)
    matched = materialize(
        match_bars(stored, incoming, files, rules).select(*BAR_KEY, "row_id", "action")
    )
    inserts = find_unmatched_rows(incoming, matched, BAR_KEY).selectExpr(
        "row_id", "'inserted' AS action"
    )
    row_actions = (
        inserts.union(matched.select("row_id", "action"))
        .groupBy("row_id")
        .agg(
            F.expr(
                f"element_at(array{_ACTIONS}, int(min(array_position(array{_ACTIONS}, action)))) AS action"
            )
        )
    )
    return screened.join(row_actions, "row_id", "left").selectExpr(
        "row_id",
        "ticker AS symbol",
        "exchange_id",
        "if(reason IS NULL, coalesce(action, 'superseded'), 'unmapped') AS action",
    )
