from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from closebook import Snapshot, Warehouse
from closebook.audit import Audit
from closebook.plans import admission, loads
from closebook.queries.loads import preview_eod_actions
from closebook.schema import (
    BARS,
    DATA_FILES,
    STAGE_EOD,
    STAGE_MANUAL,
    SYMBOLS,
    UNLOADED_ROWS,
)
from tests.support.compare import collect_tables, values
from tests.support.rows import NOON, bar, data_file, day, exchange, staged, symbol

CATALOG = {
    "sources": [{"source_id": 3, "name": "Daily Files"}],
    "exchanges": [exchange(0, "Unknown"), exchange(1, "NASDAQ"), exchange(2, "NYSE")],
    "data_files": [
        data_file(1, "/in/NASDAQ_1.csv"),
        data_file(2, "/in/NASDAQ_2.csv", is_locked=True),
        data_file(3, "/in/NYSE_3.csv"),
        data_file(4, "/in/XYZ_4.csv"),
    ],
    "symbols": [symbol(1, "AAA")],
}
DAILY_CASES = {
    **CATALOG,
    "bars": [
        bar(1, 1, day(1), 10),
        bar(2, 1, day(2), 10, file_id=2),
        bar(3, 1, day(3), 10),
        bar(4, 1, day(4), 10, is_locked=True),
        bar(5, 1, day(5), 10),
        bar(6, 1, day(6), 10, source_id=5),
        bar(7, 1, day(7), 10, file_id=None),
    ],
    "stage_eod": [
        staged(1, "AAA", day(1), 11),
        staged(2, "AAA", day(2), 11),
        staged(3, "aaa", day(3), 10),
        staged(4, "AAA", day(4), 10, file_id=2),
        staged(5, "AAA", day(5), 10, open_int=5),
        staged(6, "AAA", day(6), 11),
        staged(7, "AAA", day(7), 11),
        staged(8, " aaa ", day(8), 20, file_id=3, changed_by="first"),
        staged(9, "AAA", day(8), 21, file_id=3),
        staged(10, "AAA", day(9), 1, file_id=4),
        staged(11, " ", day(9), 1),
        staged(12, "AAA", day(9), 1, file_id=77),
    ],
}


def test_daily_load_upserts_bars_and_records_unloaded_rows(warehouse_of):
    warehouse = warehouse_of(**DAILY_CASES)
    version = loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    assert values(
        warehouse.read_with_actions(BARS),
        "bar_id",
        "symbol_id",
        "file_id",
        "close",
        "action",
    ) == [
        (1, 1, 1, 11, "updated"),
        (2, 1, 2, 10, "kept"),
        (3, 1, 1, 10, "kept"),
        (4, 1, 2, 10, "updated"),
        (5, 1, 1, 10, "updated"),
        (6, 1, 1, 10, "kept"),
        (7, 1, None, 10, "kept"),
        (8, 1, 1, 11, "inserted"),
        (9, 2, 3, 21, "inserted"),
    ]
    assert values(warehouse.read(BARS).filter("is_locked OR is_altered"), "bar_id") == [
        (4,)
    ]
    new_symbol_df = warehouse.read(SYMBOLS).filter("symbol_id = 2")
    assert values(
        new_symbol_df, "symbol", "exchange_id", "type_id", "name", "changed_by"
    ) == [("AAA", 2, 4, None, "first")]
    reasons = [
        (10, "unknown_exchange"),
        (11, "blank_ticker"),
        (12, "unregistered_file"),
    ]
    assert values(warehouse.read(UNLOADED_ROWS), "row_id", "reason") == reasons
    assert version.counts == {
        "symbols": {"inserted": 1},
        "bars": {"inserted": 2, "updated": 3},
    }


def test_preview_reports_action_for_each_staged_row(spark, snapshot_of):
    preview_df = preview_eod_actions(spark, snapshot_of(**DAILY_CASES).folder)
    assert dict(
        preview_df.groupBy("action")
        .agg(F.sort_array(F.collect_list("row_id")))
        .collect()
    ) == {
        "updated": [1, 4, 5],
        "locked": [2, 7],
        "unchanged": [3],
        "inserted": [6, 9],
        "superseded": [8],
        "unmapped": [10, 11, 12],
    }


def test_supplied_batch_quarantines_invalid_rows_intact_and_loads_valid_rows(
    warehouse_of, snapshot_of
):
    overrides = [
        {},
        {"source_id": None},
        {"source_id": 33, "file_id": 77},
        {"file_id": 77},
        {"symbol": "A" * 256},
        {},
    ]
    rows = [
        staged(key, "AAA", day(key), 1, **override)
        for key, override in enumerate(overrides)
    ] + [staged(6, "AAA", day(6), 1)] * 2
    batch_df = (
        snapshot_of(stage_eod=rows)
        .read(STAGE_EOD)
        .withColumn("close", F.expr("if(row_id = 5, NULL, close)"))
    )
    warehouse = warehouse_of(**CATALOG)
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY, batch_df)
    assert values(warehouse.read(BARS), "trade_date") == [(day(0),), (day(1),)]
    quarantined_df = warehouse.read(STAGE_EOD.refused)
    reasons = [
        "unknown_source",
        "unknown_file",
        "too_long",
        "missing",
        "repeated_id",
        "repeated_id",
    ]
    assert values(quarantined_df) == [
        (*row, reason) for row, reason in zip(values(batch_df)[2:], reasons)
    ]


def test_admit_batch_rejects_duplicate_ids_and_overlong_descriptions(
    warehouse_of, snapshot_of
):
    rows = [
        {"row_id": length, "symbol": "AAA", "description": "é" * length}
        for length in (255, 256)
    ]
    warehouse = warehouse_of(**CATALOG)
    batch_df = snapshot_of(stage_manual=rows).read(STAGE_MANUAL)
    for _ in range(2):
        admission.admit_batch(warehouse, STAGE_MANUAL, batch_df)
    assert values(warehouse.read(STAGE_MANUAL)) == values(batch_df)[:1]
    quarantined_rows = values(warehouse.read(STAGE_MANUAL.refused), "row_id", "reason")
    assert quarantined_rows == [
        (255, "repeated_id"),
        (256, "too_long"),
        (256, "too_long"),
    ]
    assert warehouse.version.last_ids["row_id"] == 255


def test_unloadable_rows_exclude_bars_of_staged_exchanges(warehouse_of):
    warehouse = warehouse_of(
        **DAILY_CASES, stage_exchanges=[{"row_id": 1, "file_id": 1, "code": " xyz"}]
    )
    assert values(loads.find_unloadable_rows(warehouse), "row_id") == [(11,), (12,)]


@pytest.mark.parametrize(
    ("load", "bars"), [(loads.LOAD_TICKER_FILES, 2), (loads.REFRESH_TICKER_FILES, 0)]
)
def test_ticker_loads_reclassify_fund_files_and_create_symbols_from_last_row(
    warehouse_of, load, bars
):
    files_by_id = {
        1: ("K\\ETFs\\spy.us.txt", 10),
        2: ("/K/etfs 2/unstaged.txt", 10),
        3: ("/ETFs/x.txt", 13),
        4: ("/K/y.txt", 10),
    }
    warehouse = warehouse_of(
        data_files=[
            data_file(key, path, source_id=source_id)
            for key, (path, source_id) in files_by_id.items()
        ],
        stage_ticker=[
            staged(1, None, day(2), 1, source_id=10),
            staged(2, None, day(1), 1, changed_by="last"),
        ],
    )
    loads.run_load(warehouse, load)
    assert values(warehouse.read(DATA_FILES), "file_id", "source_id") == [
        (1, 9),
        (2, 9),
        (3, 13),
        (4, 10),
    ]
    symbol_rows = values(
        warehouse.read(SYMBOLS),
        "symbol",
        "exchange_id",
        "type_id",
        "name",
        "source_id",
        "changed_by",
    )
    assert symbol_rows == [("SPY", 0, 4, None, 9, "last")]
    assert warehouse.read(BARS).count() == bars


def test_crypto_load_creates_one_symbol_and_assigns_bar_ids_in_date_order(warehouse_of):
    end_times = {
        1: None,
        2: NOON + timedelta(2),
        3: NOON,
        4: NOON - timedelta(hours=1),
        5: NOON + timedelta(1),
    }
    warehouse = warehouse_of(
        stage_crypto=[
            staged(key, None, None, key, end_ts=end_ts, file_id=key)
            for key, end_ts in end_times.items()
        ]
    )
    loads.run_load(warehouse, loads.LOAD_CRYPTO)
    symbol_rows = values(
        warehouse.read(SYMBOLS), "symbol", "name", "exchange_id", "type_id", "file_id"
    )
    assert symbol_rows == [("BTC", "BitCoin", 0, 4, 1)]
    assert values(warehouse.read(BARS), "bar_id", "close", "open_int") == [
        (1, 3, None),
        (2, 5, None),
        (3, 2, None),
    ]


def test_renamed_symbols_preserve_changed_by_and_new_symbols_use_audit_user(
    warehouse_of,
):
    warehouse = warehouse_of(
        exchanges=CATALOG["exchanges"],
        data_files=[data_file(1, "/lists/NASDAQ/symbols.xml", is_locked=True)],
        symbols=[symbol(1, "AAA", file_id=1, changed_by="owner")],
        stage_symbols=[
            {"row_id": key, "file_id": 1, "code": code, "name": "Named"}
            for key, code in enumerate(["AAA", "b"])
        ],
    )
    loads.run_load(
        warehouse,
        loads.LOAD_DAILY_SYMBOLS,
        audit=Audit("operator", datetime(2030, 1, 1)),
    )
    expected = [("AAA", "Named", "owner", NOON), ("B", "Named", "operator", NOON)]
    assert (
        values(warehouse.read(SYMBOLS), "symbol", "name", "changed_by", "changed_at")
        == expected
    )


@pytest.mark.parametrize("load", loads.LOADS, ids=lambda load: load.name)
def test_load_is_idempotent(spark, awkward_dir, tmp_path, load):
    warehouse = Warehouse.adopt(Snapshot(spark, awkward_dir), str(tmp_path))
    loads.run_load(warehouse, load)
    tables_after_first_load = collect_tables(warehouse)
    loads.run_load(warehouse, load)
    assert collect_tables(warehouse) == tables_after_first_load


def test_interrupted_load_leaves_tables_unchanged(
    spark, warehouse_of, stopped_at_commit
):
    warehouse = warehouse_of(**DAILY_CASES)
    tables_before = collect_tables(warehouse)
    with stopped_at_commit():
        loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    assert collect_tables(Warehouse.open(spark, warehouse.root)) == tables_before
