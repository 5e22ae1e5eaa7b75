"""Test what loads and reports read, write and commit under cluster-scale query plans, with broadcasts disabled."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebook.operators import bar_merge, lineage, movers
from closebook.plans import loads, maintenance
from closebook.queries import sql
from closebook.schema import BARS, DATA_FILES, STAGE_EOD, SYMBOLS
from tests.support.compare import get_query_plan, values
from tests.support.rows import NOON, bar, data_file, day, exchange, staged, symbol

CATALOG = {
    "sources": [{"source_id": 3, "name": "Daily Files"}],
    "exchanges": [exchange(1, "NASDAQ")],
    "symbols": [symbol(i, f"T{i}" if i else "BTC") for i in range(60)],
    "data_files": [
        data_file(i, f"/in/NASDAQ_{i}.csv" if i < 50 else f"/in/t{i}.txt")
        for i in range(60)
    ],
}
# Skew the data: every other bar belongs to symbol 0 and file 0, and every other staged row to a single file.
SKEWED_TABLES = CATALOG | {
    "bars": [
        bar(
            i,
            i % 2 * (i % 59),
            day(i % 7 * 60 - 200),
            1 + i % 17,
            file_id=i % 2 * (i % 53),
        )
        for i in range(4000)
    ],
    "stage_eod": [
        staged(
            i,
            f"T{i % 70}" if i % 3 else "BTC",
            day(i % 9 * 60 - 200),
            i,
            file_id=i % 2 * (i % 47),
        )
        for i in range(900)
    ],
    "stage_ticker": [
        staged(i, None, day(i % 9 * 60 - 200), i, file_id=50 + i % 2 * (i % 7))
        for i in range(300)
    ],
    "stage_crypto": [
        staged(i, None, None, i, end_ts=NOON.replace(month=6, day=1 + i % 20))
        for i in range(300)
    ],
}


@pytest.fixture
def bar_scans(spark, monkeypatch):
    """Capture the pushed filters of each bars scan that reads ``trade_date`` during a write or collect."""
    dataframe_cls = type(spark.range(0))
    pushed_filters = []
    original_write = dataframe_cls.write.fget
    original_collect = dataframe_cls.collect

    def record_pushed_filters(df):
        pushed_filters.extend(
            re.findall(
                r"Location: .*/data/bars/.*\n(?:PushedFilters: (.*)\n)?ReadSchema: .*trade_date",
                get_query_plan(df),
            )
        )
        return df

    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: original_write(record_pushed_filters(df))),
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: original_collect(record_pushed_filters(df))
    )
    return pushed_filters


def test_skewed_symbol_and_file_keys_are_distributed_across_partitions(
    snapshot_of, many_partitions
):
    bars, symbols, files = map(
        snapshot_of(**SKEWED_TABLES).read, (BARS, SYMBOLS, DATA_FILES)
    )
    for joined in (
        movers.get_endpoint_quotes(bars, symbols),
        lineage.with_lock_state(bars, files, "bar_id"),
    ):
        assert (
            max(
                row_count
                for _, row_count in values(
                    joined.groupBy(F.spark_partition_id()).count()
                )
            )
            < 4000 / 3
        )


def test_load_pushes_down_source_and_date_filters_and_prunes_files(warehouse_of):
    warehouse = warehouse_of(
        bars=[
            bar(1, 1, day(-400), 1),
            bar(2, 1, day(-9), 1, source_id=8),
            bar(3, 1, day(5), 1),
        ]
    )
    maintenance.compact(warehouse, BARS)
    stored = loads.read_stored_bars(
        warehouse, {3: [day(-9), day(5)]}, bar_merge.EOD_RULES, with_records=False
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(source_id,3\), In\(trade_date, \[2023-12-23,2024-01-06\]\)",
        get_query_plan(stored),
    )
    assert ["trade_year=2024" in file for file in stored.inputFiles()] == [True]
    assert (
        loads.read_stored_bars(
            warehouse, {3: [day(6)]}, bar_merge.EOD_RULES, with_records=False
        ).inputFiles()
        == []
    )


def test_single_day_load_commit_size_does_not_grow_with_file_count(
    warehouse_of, configure
):
    sizes = []
    for rows_per_file in (50, 2):
        bars = [bar(i, i % 60, day(i // 60), 1) for i in range(200)]
        warehouse = warehouse_of(
            **CATALOG,
            bars=bars,
            stage_eod=[staged(i, f"T{i}", day(3), 2) for i in (1, 59)],
        )
        configure({"spark.sql.files.maxRecordsPerFile": str(rows_per_file)})
        maintenance.compact(warehouse, BARS)
        version = loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
        assert version.counts["bars"] == {"inserted": 1, "updated": 1}
        assert len(warehouse.files(BARS)) > 200 / rows_per_file
        sizes.append(
            Path(
                warehouse.root.removeprefix("file://"),
                f"versions/{version.number:010}.json",
            )
            .stat()
            .st_size
        )
    assert sizes[1] - sizes[0] < 20
