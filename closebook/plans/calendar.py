"""The materialized trading calendar. Once it is published, loads and repairs update it in their own commits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators import deltas, trading_days
from closebook.operators.skew import lookup_join
from closebook.plans.editions import read_if_current, mark_current
from closebook.schema import BARS, SYMBOLS
from closebook.scratch import materialize, materialize_with_metrics
from closebook.sources.change import Change
from closebook.sources.versions import Tables
from closebook.sources.warehouse import Warehouse

CALENDAR = "trading_calendar"


def publish_calendar(warehouse: Warehouse) -> DataFrame:
    """Compute each exchange's trading days from all bars and store them as ``trading_calendar``."""
    with warehouse.change("publish_calendar") as change:
        mark_current(change, CALENDAR)
        return change.publish(
            CALENDAR,
            trading_days.build_trading_calendar(
                change.read(BARS), change.read(SYMBOLS)
            ),
        )


def read_current_calendar(tables: Tables) -> DataFrame | None:
    """Return the published calendar, or None if it is missing or stale."""
    return read_if_current(tables, CALENDAR)


def adjust_calendar(
    change: Change, bar_changes: DataFrame, symbol_changes: DataFrame
) -> None:
    """Incrementally update the calendar from signed changes.

    Bars are read only for symbols that changed exchange, and for days on which a symbol gained or lost a bar. Price
    corrections and changes to names or descriptions require no bar reads.
    """
    ranges_sql = f"collect_set({BARS.ranges.number})"
    reassigned, reassigned_metrics = materialize_with_metrics(
        deltas.find_symbol_reassignments(symbol_changes, F.col("exchange_id")),
        ranges=ranges_sql,
    )
    net_counts = deltas.count_net_bars_per_day(bar_changes)
    net_counts, net_metrics = materialize_with_metrics(
        net_counts, ranges=ranges_sql, days="collect_set(trade_date)"
    )
    if not reassigned_metrics["ranges"] and not net_metrics["ranges"]:
        return
    listings = change.read(SYMBOLS).selectExpr(
        "symbol_id", "exchange_id AS was", "exchange_id AS now"
    )
    not_reassigned = materialize(
        listings.join(
            net_counts.select("symbol_id").subtract(reassigned.select("symbol_id")),
            "symbol_id",
        )
    )
    affected_day_bars = change.read_days(
        BARS,
        list(map(date.fromisoformat, net_metrics["days"])),
        ranges=net_metrics["ranges"],
    )
    history_bars = change.read(BARS, ranges=reassigned_metrics["ranges"])
    bars = lookup_join(
        affected_day_bars, not_reassigned, "symbol_id", "bar_id", "semi"
    ).union(lookup_join(history_bars, reassigned, "symbol_id", "bar_id", "semi"))
    change.publish(
        CALENDAR,
        deltas.apply_calendar_deltas(
            change.read(CALENDAR), bars, net_counts, not_reassigned.union(reassigned)
        ),
    )
