"""Load jobs that merge staged batches into the warehouse.

A load reads only the stored bars for its batch's sources, dates and symbol ranges, and rewrites only the partitions
that contain updated bars. Loads are idempotent: reloading a batch leaves every table unchanged.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.operators import bar_merge, exchange_merge, screening, symbol_merge
from closebook.operators.bar_merge import PriceRules
from closebook.operators.merging import MergeResult, find_unmatched_rows
from closebook.operators.relational import SourceDays, union_all
from closebook.operators.screening import filter_loadable
from closebook.operators.skew import lookup_join
from closebook.plans.admission import quarantine_invalid_rows
from closebook.plans.upkeep import keeping_current
from closebook.schema import (
    BARS,
    DATA_FILES,
    DELIVERIES,
    EXCHANGES,
    PERIOD_ENDS,
    STAGE_CRYPTO,
    STAGE_EOD,
    STAGE_EXCHANGES,
    STAGE_MANUAL,
    STAGE_SYMBOLS,
    STAGE_TICKER,
    SYMBOLS,
    UNLOADED_ROWS,
    Table,
)
from closebook.scratch import materialize, materialize_with_metrics
from closebook.session import tuned_for_bars
from closebook.sources.change import Change
from closebook.sources.versions import Tables, Version
from closebook.sources.warehouse import Warehouse

_SYMBOL_ID_ORDER = ("symbol", "exchange_id")
_BAR_ID_ORDER = ("trade_date", "symbol_id", "source_id")


@dataclass(frozen=True)
class Batch:
    """Staged rows and the registered files they may reference.

    If this is the warehouse's ``first_delivery``, row ids follow the vendor's write order and no stored bar
    can be newer. Otherwise, the order is looked up in ``deliveries``.
    """

    rows: DataFrame
    files: DataFrame
    first_delivery: bool = False


# Takes a batch and the exchanges DataFrame, and returns the screened rows.
Screen = Callable[[Batch, DataFrame], DataFrame]


@dataclass(frozen=True)
class Load:
    """The screening and merge steps for loading batches that have the ``stage`` schema."""

    name: str
    stage: Table
    screen: Screen
    merge: Callable[[Change, Batch, DataFrame], None]

    def apply(self, change: Change, batch: Batch) -> None:
        """Merge the batch and log each rejected row once in ``unloaded_rows``."""
        # Adopted tables need a one-time scan for their maximum ids, which can run concurrently with screening.
        change.background.start(change.last_id, "row_id")
        screened = self.screen(batch, change.read(EXCHANGES))
        screened, metrics = materialize_with_metrics(
            screened, size="count(*)", refused="count(reason)"
        )
        if metrics["refused"]:
            new_rejects = find_unmatched_rows(
                self.refused(screened),
                change.read(UNLOADED_ROWS),
                UNLOADED_ROWS.columns,
            )
            change.log(UNLOADED_ROWS, new_rejects)
        # Tune both sessions, because a streaming micro-batch has its own SparkSession.
        with (
            tuned_for_bars(change.spark, metrics["size"]),
            tuned_for_bars(screened.sparkSession, metrics["size"]),
            keeping_current(change),
        ):
            self.merge(change, batch, screened)

    def refused(self, screened: DataFrame) -> DataFrame:
        """Return the rows rejected by screening, in the ``unloaded_rows`` schema."""
        return (
            screened.filter("reason IS NOT NULL")
            .withColumn("load", F.lit(self.name))
            .select(*UNLOADED_ROWS.columns)
        )


def run_load(
    warehouse: Warehouse,
    load: Load,
    rows: DataFrame | None = None,
    audit: Audit | None = None,
) -> Version:
    """Merge staged ``rows`` in a single transaction. Defaults to the load's entire staging table.

    Caller-supplied rows are validated by ``quarantine_invalid_rows``, as they would be during staging.
    """
    with warehouse.change(load.name, audit) as change:
        staged = (
            change.read(load.stage)
            if rows is None
            else quarantine_invalid_rows(change, load.stage, rows)
        )
        load.apply(change, Batch(staged, change.read(DATA_FILES)))
    return warehouse.version


def find_unloadable_rows(tables: Tables) -> DataFrame:
    """Return the staged rows a nightly run would reject. Staged exchanges count as known, since they load first."""
    files, exchanges = tables.read(DATA_FILES), tables.read(EXCHANGES).select(
        "exchange_id", "code"
    )
    staged_exchanges = filter_loadable(
        screening.screen_exchange_lists(tables.read(STAGE_EXCHANGES), files)
    )
    exchanges = exchanges.union(staged_exchanges.select("row_id", "code"))
    screened = (
        (load, load.screen(Batch(tables.read(load.stage), files), exchanges))
        for load in NIGHTLY_LOADS
    )
    return union_all(load.refused(rows) for load, rows in screened)


def read_stored_bars(
    tables: Tables,
    days: SourceDays,
    rules: PriceRules,
    with_records: bool,
    ranges: Collection[int] | None = None,
) -> DataFrame:
    """Read the bars a batch may affect. If ``with_records`` is set, add the delivery metadata used to order them."""
    bars = tables.read_source_days(BARS, days, ranges)
    if with_records and rules.by_period_end:
        period_ends = tables.read_days(PERIOD_ENDS, set().union(*days.values()))
        period_ends = period_ends.groupBy("file_id", "trade_date").agg(
            F.max("end_ts").alias("end_ts")
        )
        bars = lookup_join(
            bars, period_ends, ["file_id", "trade_date"], "bar_id", "left"
        )
    return (
        bar_merge.with_delivery_metadata(bars, tables.read(DELIVERIES), "bar_id")
        if with_records
        else bars
    )


def _screen_with_rows(screen: Callable[[DataFrame], DataFrame]) -> Screen:
    return lambda batch, exchanges: screen(batch.rows)


def _screen_with_files(screen: Callable[[DataFrame, DataFrame], DataFrame]) -> Screen:
    return lambda batch, exchanges: screen(batch.rows, batch.files)


def _screen_with_exchanges(screen: Callable[..., DataFrame]) -> Screen:
    return lambda batch, exchanges: screen(batch.rows, batch.files, exchanges)


def _merge_prices(
    change: Change, batch: Batch, screened: DataFrame, rules: PriceRules
) -> None:
    use_delivery_order = not batch.first_delivery and bool(change.segments(DELIVERIES))
    rows = (
        bar_merge.with_delivery_metadata(screened, change.read(DELIVERIES), "row_id")
        if use_delivery_order
        else screened
    )
    symbols = change.read(SYMBOLS)
    new_symbols = bar_merge.find_symbols_to_insert(symbols, screened, rules)
    new_symbols_future = change.background.start(
        change.insert, SYMBOLS, new_symbols, _SYMBOL_ID_ORDER
    )
    incoming, days, ranges = bar_merge.prepare_incoming_bars(symbols, rows, rules)

    stored = read_stored_bars(change, days, rules, use_delivery_order, ranges)
    matched = materialize(
        bar_merge.match_bars(stored, incoming, change.read(DATA_FILES), rules)
    )
    change.update(BARS, matched.filter("action = 'updated'"))
    inserts = bar_merge.find_bars_to_insert(
        incoming, matched, new_symbols_future.result(), rules
    )
    if rules.by_period_end:
        log_period_ends(change, incoming, days)
    if rules.add_bars:
        change.insert(BARS, inserts, _BAR_ID_ORDER)


def log_period_ends(change: Change, incoming: DataFrame, days: SourceDays) -> None:
    """Log period end times, which bars don't store, so later deliveries can't overwrite a bar with an older period."""
    if change.segments(DELIVERIES):
        period_ends = incoming.select(*PERIOD_ENDS.columns).filter(
            "file_id IS NOT NULL"
        )
        change.append(
            PERIOD_ENDS,
            period_ends.subtract(
                change.read_days(PERIOD_ENDS, set().union(*days.values()))
            ),
        )


def _merge_histories(
    change: Change, batch: Batch, screened: DataFrame, rules: PriceRules
) -> None:
    change.update(
        DATA_FILES, screening.retag_fund_files(change.read(DATA_FILES, located=True))
    )
    _merge_prices(change, batch, screened, rules)


def _write_merge(
    change: Change, table: Table, merge: MergeResult, id_order: tuple[str, ...]
) -> None:
    updates_future = change.background.start(
        materialize, merge.updates.selectExpr(*table.columns)
    )
    change.insert(table, merge.inserts, id_order)
    change.update(table, updates_future.result())


def _merge_exchanges(change: Change, batch: Batch, screened: DataFrame) -> None:
    merge = exchange_merge.merge_exchanges(
        change.read(EXCHANGES), filter_loadable(screened), change.read(DATA_FILES)
    )
    _write_merge(change, EXCHANGES, merge, ("code",))


def _merge_symbol_lists(change: Change, batch: Batch, screened: DataFrame) -> None:
    merge = symbol_merge.merge_symbol_lists(
        change.read(SYMBOLS), filter_loadable(screened), change.audit.user
    )
    _write_merge(change, SYMBOLS, merge, _SYMBOL_ID_ORDER)


def _merge_manual_lists(change: Change, batch: Batch, screened: DataFrame) -> None:
    merge = symbol_merge.merge_manual_lists(
        change.read(SYMBOLS), filter_loadable(screened), change.read(DATA_FILES)
    )
    _write_merge(change, SYMBOLS, merge, _SYMBOL_ID_ORDER)


LOAD_EXCHANGES = Load(
    "load_exchanges",
    STAGE_EXCHANGES,
    _screen_with_files(screening.screen_exchange_lists),
    _merge_exchanges,
)
LOAD_DAILY_SYMBOLS = Load(
    "load_daily_symbols",
    STAGE_SYMBOLS,
    _screen_with_exchanges(screening.screen_symbol_lists),
    _merge_symbol_lists,
)
LOAD_MANUAL_SYMBOLS = Load(
    "load_manual_symbols",
    STAGE_MANUAL,
    _screen_with_exchanges(screening.screen_manual_lists),
    _merge_manual_lists,
)
LOAD_EOD_DAILY = Load(
    "load_eod_daily",
    STAGE_EOD,
    _screen_with_exchanges(screening.screen_eod),
    partial(_merge_prices, rules=bar_merge.EOD_RULES),
)
LOAD_EOD_BY_TICKER = Load(
    "load_eod_by_ticker",
    STAGE_EOD,
    _screen_with_rows(screening.screen_eod_by_ticker),
    partial(_merge_prices, rules=bar_merge.EOD_BY_TICKER_RULES),
)
LOAD_TICKER_FILES = Load(
    "load_ticker_files",
    STAGE_TICKER,
    _screen_with_files(screening.screen_ticker_histories),
    partial(_merge_histories, rules=bar_merge.HISTORY_RULES),
)
REFRESH_TICKER_FILES = Load(
    "refresh_ticker_files",
    STAGE_TICKER,
    _screen_with_files(screening.screen_ticker_histories),
    partial(_merge_histories, rules=bar_merge.HISTORY_REFRESH_RULES),
)
LOAD_CRYPTO = Load(
    "load_crypto",
    STAGE_CRYPTO,
    _screen_with_rows(screening.screen_crypto),
    partial(_merge_prices, rules=bar_merge.STAGED_COIN_RULES),
)
LOAD_CRYPTO_FILES = Load(
    "load_crypto_files",
    STAGE_CRYPTO,
    _screen_with_rows(screening.screen_crypto),
    partial(_merge_prices, rules=bar_merge.COIN_RULES),
)

PRICE_LOADS = (LOAD_EOD_DAILY, LOAD_TICKER_FILES, LOAD_CRYPTO)
# One load per staging table, in dependency order.
NIGHTLY_LOADS = (LOAD_EXCHANGES, LOAD_DAILY_SYMBOLS, LOAD_MANUAL_SYMBOLS, *PRICE_LOADS)
LOADS = (*NIGHTLY_LOADS, LOAD_EOD_BY_TICKER, REFRESH_TICKER_FILES)
