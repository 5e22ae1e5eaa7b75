"""Tests that published tables are updated incrementally from each commit's deltas, scanning only the required bars."""

import re
from datetime import date
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from closebook.analytics.periods import expand_to_period_dates
from closebook.operators import companies, trading_days
from closebook.plans import calendar, loads, maintenance, prices, summary
from closebook.plans.upkeep import keeping_current
from closebook.queries import sql
from closebook.schema import (
    BAR_CHANGES,
    BARS,
    CONSOLIDATED_BARS,
    PERIOD_BARS,
    SYMBOL_CHANGES,
    SYMBOLS,
)
from closebook.scratch import materialize
from tests.support.compare import assert_same_rows, values
from tests.support.rows import bar, data_file, day, exchange, staged, symbol

NEAR, FAR = 1, 1 << 20
LARGE_DECIMAL = Decimal("123456789012345678901234567890.12345678")


@pytest.fixture
def warehouse(warehouse_of, scalable_plans):
    """Two symbols in different id ranges, with bars in two years."""
    warehouse = warehouse_of(
        exchanges=[exchange(1, "NYSE"), exchange(2, "LSE")],
        data_files=[data_file(1, "/in/NYSE_1.csv"), data_file(2, "/in/LSE.txt")],
        symbols=[
            symbol(NEAR, "AAA", name="Alpha", description="Old"),
            symbol(FAR, "BBB", name="Beta"),
        ],
        bars=[
            *(
                bar(1, NEAR, day(-9), 3),
                bar(2, NEAR, day(1), 50, volume=LARGE_DECIMAL),
                bar(3, NEAR, day(2), 8),
            ),
            *(
                bar(4, NEAR, day(2), 9),
                bar(5, FAR, day(1), 7, volume=None),
                bar(6, FAR, day(3), 6),
            ),
        ],
        stage_eod=[staged(1, "AAA", day(1), 5, volume="0.00000001")],
        stage_manual=[
            {"row_id": 2, "file_id": 2, "symbol": "AAA", "description": "New"}
        ],
    )
    maintenance.store_bars(warehouse, warehouse.read(BARS))
    return warehouse


@pytest.fixture
def opened(spark, monkeypatch):
    """Track the (year, id range) of each bars partition used as input to a DataFrame write."""
    dataframe_cls = type(spark.range(0))
    scanned_partitions = set()
    original_write = dataframe_cls.write.fget

    def record_input_partitions(df):
        partitions = re.findall(
            r"/data/bars/\S*trade_year=(\d+)/id_range=(\d+)", " ".join(df.inputFiles())
        )
        scanned_partitions.update(
            (int(year), int(id_range)) for year, id_range in partitions
        )
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_input_partitions))
    return scanned_partitions


def update_rows(txn, table, condition, **columns):
    updates_df = (
        txn.read(table)
        .filter(condition)
        .withColumns({name: F.lit(value) for name, value in columns.items()})
    )
    txn.update(table, materialize(updates_df))


def assert_calendar_consistent(warehouse):
    expected_df = trading_days.build_trading_calendar(
        warehouse.read(BARS), warehouse.read(SYMBOLS)
    )
    assert values(calendar.read_current_calendar(warehouse)) == values(expected_df)


def assert_summary_consistent(warehouse):
    expected_df = companies.company_summary(
        warehouse.read(BARS), warehouse.read(SYMBOLS)
    )
    assert values(summary.read_current_summary(warehouse)) == values(expected_df)


def assert_derived_from_bars(published_df, query_name, warehouse):
    connection = duckdb.connect()
    connection.from_arrow(warehouse.read(BARS).toArrow()).create("bars")
    assert_same_rows(
        published_df.collect(),
        connection.execute(sql.render_sql(query_name)).fetchall(),
    )


def assert_prices_consistent(warehouse):
    assert_derived_from_bars(
        prices.read_current_series(warehouse), "consolidated_bars", warehouse
    )
    assert_derived_from_bars(
        prices.read_current_periods(warehouse), "resample_bars", warehouse
    )


def published_files(warehouse):
    return {*warehouse.files(CONSOLIDATED_BARS), *warehouse.files(PERIOD_BARS)}


def test_description_update_scans_no_bars_and_exchange_update_prunes_by_symbol(
    warehouse, opened, stopped_at_commit
):
    calendar.publish_calendar(warehouse)
    opened.clear()
    with warehouse.change("describe") as txn, keeping_current(txn):
        update_rows(txn, SYMBOLS, "symbol = 'AAA'", description="Older")
    assert not opened

    with stopped_at_commit():
        loads.run_load(warehouse, loads.LOAD_MANUAL_SYMBOLS)
    version = loads.run_load(warehouse, loads.LOAD_MANUAL_SYMBOLS)
    assert opened == {(2023, 0), (2024, 0)}
    assert_calendar_consistent(warehouse)
    symbol_changes_df = warehouse.read(SYMBOL_CHANGES).filter(
        F.col("version") == version.number
    )
    assert values(symbol_changes_df, "sign", "action", "exchange_id") == [
        (-1, "updated", 1),
        (1, "updated", 2),
    ]


def test_lowering_high_rescans_one_partition_for_summary(warehouse, opened):
    summary.publish_summary(warehouse)
    opened.clear()
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    assert opened == {(2024, 0)}
    totals = values(
        summary.read_current_summary(warehouse), "company", "high", "volume"
    )
    assert totals == [("ALPHA", 9, Decimal("300.00000001")), ("BETA", 7, 100)]
    changes = values(warehouse.read(BAR_CHANGES), "job", "sign", "bar_id", "high")
    assert changes == [("load_eod_daily", -1, 2, 50), ("load_eod_daily", 1, 2, 5)]


def test_published_tables_stay_consistent_after_mixed_changes_in_one_commit(
    warehouse, many_partitions
):
    calendar.publish_calendar(warehouse)
    summary.publish_summary(warehouse)
    prices.publish_series(warehouse)
    prices.publish_periods(warehouse)
    with warehouse.change("busy") as txn, keeping_current(txn):
        update_rows(txn, BARS, "bar_id = 3", high=999, trade_date=day(40))
        txn.delete(BARS, txn.read(BARS).filter("bar_id IN (1, 3, 6)"))
        update_rows(txn, SYMBOLS, "symbol = 'AAA'", name="Beta", exchange_id=None)
        update_rows(txn, SYMBOLS, "symbol = 'AAA'", name=None, exchange_id=2)
    assert_calendar_consistent(warehouse)
    assert_summary_consistent(warehouse)
    assert_prices_consistent(warehouse)
    assert values(
        summary.read_current_summary(warehouse), "company", "volume IS NULL"
    ) == [("AAA", False), ("BETA", True)]

    maintenance.store_bars(warehouse, warehouse.read(BARS))
    assert (
        calendar.read_current_calendar(warehouse) is None
        and summary.read_current_summary(warehouse) is None
    )
    assert (
        prices.read_current_series(warehouse) is None
        and prices.read_current_periods(warehouse) is None
    )


def test_price_update_rewrites_one_series_partition_and_flag_update_rewrites_none(
    warehouse, opened, stopped_at_commit
):
    prices.publish_series(warehouse)
    prices.publish_periods(warehouse)
    files_before = published_files(warehouse)
    with warehouse.change("flag") as txn, keeping_current(txn):
        update_rows(txn, BARS, "bar_id = 2", is_altered=True)
    with stopped_at_commit():
        loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    assert published_files(warehouse) == files_before

    opened.clear()
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    assert opened == {(2024, 0)}
    rewritten_files = published_files(warehouse) ^ files_before
    assert rewritten_files and all(
        "trade_year=2024/id_range=0/" in file for file in rewritten_files
    )
    assert_prices_consistent(warehouse)


def test_price_refresh_handles_cross_year_week_and_source_fallback(
    warehouse_of, many_partitions
):
    days = [
        date(2024, 12, 27),
        date(2024, 12, 30),
        date(2025, 1, 2),
        date(2025, 1, 31),
        date(2025, 2, 1),
    ]
    bars = [
        bar(bar_id, NEAR, trade_date, 10 + bar_id)
        for bar_id, trade_date in enumerate(days)
    ]
    warehouse = warehouse_of(
        bars=[*bars, bar(5, NEAR, days[2], 3, source_id=10), bar(6, None, days[2], 1)]
    )
    prices.publish_series(warehouse)
    prices.publish_periods(warehouse)
    with warehouse.change("void") as txn, keeping_current(txn):
        update_rows(txn, BARS, "bar_id IN (2, 6)", close=0)
    assert_prices_consistent(warehouse)
    week_df = warehouse.read_days(PERIOD_BARS, [days[1]])
    assert values(week_df, "open", "close", "trading_days") == [(11, 3, 2)]

    maintenance.compact(warehouse, PERIOD_BARS)
    with warehouse.change("move") as txn, keeping_current(txn):
        update_rows(txn, BARS, "bar_id IN (1, 6)", symbol_id=FAR, close=4)
    assert_prices_consistent(warehouse)


def test_expand_to_period_dates_handles_date_limits_and_leap_day():
    assert len(expand_to_period_dates([date.min, date.max])) == 62
    assert expand_to_period_dates([date(2024, 2, 29)]) == {
        day(offset) for offset in range(31, 63)
    }
