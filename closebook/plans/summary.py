"""The stored company summary. Once published, loads and repairs update it incrementally in their own commits.

It is built on totals per symbol and year. A rename only re-aggregates those totals, and removing a bar that held a
minimum or maximum only recomputes one year of one symbol.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import company_key
from closebook.operators import deltas
from closebook.operators.companies import aggregate_by_company
from closebook.operators.deltas import SYMBOL_YEAR_KEY
from closebook.operators.sieve import prefilter_by_keys
from closebook.operators.skew import lookup_join
from closebook.plans.editions import read_if_current, mark_current
from closebook.schema import BARS, COMPANY_TOTALS, SYMBOLS, YEARLY_TOTALS
from closebook.scratch import materialize, materialize_with_metrics
from closebook.sources.change import Change
from closebook.sources.versions import Tables
from closebook.sources.warehouse import Warehouse

SUMMARY = COMPANY_TOTALS.name


def publish_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate all bars by company and store the result as ``company_totals``."""
    with warehouse.change("publish_summary") as change:
        change.replace(YEARLY_TOTALS, deltas.compute_yearly_totals(change.read(BARS)))
        change.replace(
            COMPANY_TOTALS,
            aggregate_by_company(change.read(YEARLY_TOTALS), change.read(SYMBOLS)),
        )
        mark_current(change, SUMMARY)
    return warehouse.read(COMPANY_TOTALS)


def read_current_summary(tables: Tables) -> DataFrame | None:
    """Return the published summary, or None if it is missing or stale."""
    return read_if_current(tables, SUMMARY)


def adjust_summary(
    change: Change, bar_changes: DataFrame, symbol_changes: DataFrame
) -> None:
    """Apply signed changes to the summary. Rows of unaffected companies are left unchanged."""
    symbols = change.read(SYMBOLS).withColumn("company", company_key())
    repriced = symbols.join(
        _adjust_totals(change, bar_changes), "symbol_id", "semi"
    ).select("company")
    renamed = deltas.find_symbol_reassignments(symbol_changes, company_key()).select(
        F.explode(F.array_compact(F.array("was", "now")))
    )
    affected, metrics = materialize_with_metrics(
        repriced.union(renamed).distinct(), companies="count(*)"
    )
    if metrics["companies"]:
        listings = materialize(
            lookup_join(
                symbols.drop("description"), affected, "company", "symbol_id", "semi"
            )
        )
        totals = change.read(YEARLY_TOTALS, ranges=YEARLY_TOTALS.ranges.of(listings))
        change.supersede(
            COMPANY_TOTALS,
            affected,
            aggregate_by_company(totals.join(listings, "symbol_id", "semi"), listings),
        )


def _adjust_totals(change: Change, bar_changes: DataFrame) -> DataFrame:
    """Update the yearly totals incrementally and return the affected (symbol, year) keys."""
    yearly_deltas = deltas.compute_yearly_deltas(bar_changes)
    yearly_deltas, metrics = materialize_with_metrics(
        yearly_deltas, ranges=f"collect_set({YEARLY_TOTALS.ranges.number})"
    )
    if metrics["ranges"]:
        adjusted, stale = materialize_with_metrics(
            deltas.apply_yearly_deltas(
                change.read(YEARLY_TOTALS, ranges=metrics["ranges"]), yearly_deltas
            ),
            years="collect_set(if(is_stale, year, NULL))",
            ranges=f"collect_set(if(is_stale, {BARS.ranges.number}, NULL))",
        )
        bars = change.read(BARS, stale["years"], ranges=stale["ranges"]).withColumn(
            "year", F.year("trade_date")
        )
        stale_keys = adjusted.filter("is_stale").select(*SYMBOL_YEAR_KEY)
        recomputed = deltas.compute_yearly_totals(
            prefilter_by_keys(bars, stale_keys)
        ).join(stale_keys, SYMBOL_YEAR_KEY)
        totals = (
            adjusted.filter("NOT is_stale").drop("is_stale").unionByName(recomputed)
        )
        change.supersede(YEARLY_TOTALS, yearly_deltas.select(*SYMBOL_YEAR_KEY), totals)
    return yearly_deltas.select(*SYMBOL_YEAR_KEY)
