import random
import re
import shutil
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from closebook import Warehouse
from closebook.plans import maintenance, reports
from closebook.schema import BARS, SYMBOLS
from closebook.scratch import materialize
from closebook.sources.change import Change
from closebook.sources.warehouse import ConcurrentChangeError
from tests.support.compare import collect_tables, values
from tests.support.rows import bar, exchange, symbol

YEARS = (2021, 2022, 2023)
THREE_YEAR_BARS = [
    bar(index, index % 7, date(YEARS[index % 3], 1 + index % 11, 1), index)
    for index in range(1, 91)
]


@pytest.fixture
def stored(warehouse_of):
    warehouse = warehouse_of(bars=THREE_YEAR_BARS)
    maintenance.compact(warehouse, BARS)
    return warehouse


def with_close(warehouse, condition, close):
    return (
        warehouse.read(BARS)
        .filter(condition)
        .drop("close")
        .selectExpr("*", f"{close} AS close")
    )


def test_failed_write_rolls_back_transaction(spark, warehouse_of):
    warehouse = warehouse_of(bars=THREE_YEAR_BARS, symbols=[symbol(1, "AAA")])
    tables_before = collect_tables(warehouse)
    with pytest.raises(Exception, match="disk full"), warehouse.change("doomed") as txn:
        txn.replace(SYMBOLS, txn.read(SYMBOLS).limit(0))
        txn.append(BARS, with_close(txn, "bar_id = 1", "raise_error('disk full')"))
    assert collect_tables(Warehouse.open(spark, warehouse.root)) == tables_before


def test_second_concurrent_commit_is_rejected(spark, stored):
    with pytest.raises(ConcurrentChangeError), stored.change("slow") as txn:
        txn.replace(BARS, txn.read(BARS).limit(0))
        with Warehouse.open(spark, stored.root).change("quick"):
            pass
    stored.refresh()
    assert (stored.version.job, stored.read(BARS).count()) == ("quick", 90)


def test_open_finds_latest_version(spark, warehouse_of):
    warehouse = warehouse_of()
    for expected_version in range(2, 14):
        with warehouse.change("idle"):
            pass
        assert Warehouse.open(spark, warehouse.root).version.number == expected_version


def test_open_rejects_missing_warehouse_and_start_rejects_existing(
    spark, stored, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Warehouse.start(spark, stored.root)


def test_compaction_preserves_bars_and_clusters_within_years(many_partitions, stored):
    assert values(stored.read(BARS)) == values(stored.as_of(1).read(BARS))
    for year in YEARS:
        key_ranges = []
        for file in stored.files(BARS, [year]):
            rows = pq.ParquetFile(file.removeprefix("file://")).read().to_pylist()
            keys = [tuple(row[name] for name in BARS.order_in_year) for row in rows]
            assert list(rows[0]) == BARS.columns and keys == sorted(keys)
            assert {row["trade_date"].year for row in rows} == {year}
            key_ranges.append((keys[0], keys[-1]))
        assert len(key_ranges) > 1 and all(
            earlier[1] < later[0] for earlier, later in pairwise(sorted(key_ranges))
        )


def test_single_year_read_and_overwrite_skip_other_partitions(stored):
    spring_df = stored.read_between(BARS, date(2022, 3, 1), date(2022, 5, 1))
    assert all("trade_year=2022" in file for file in spring_df.inputFiles())
    assert {row.trade_date.month for row in spring_df.collect()} == {3, 4, 5}

    other_year_files = stored.files(BARS, [2021, 2023])
    maintenance.store_bars(stored, with_close(stored, "bar_id <= 3", -1), year=2022)
    assert stored.files(BARS, [2021, 2023]) == other_year_files
    assert values(stored.read(BARS, [2022]), "bar_id", "close") == [(1, -1)]
    assert stored.read(BARS).count() == 61


def test_year_overwrite_preserves_other_years_in_imported_file(warehouse_of):
    warehouse = warehouse_of(bars=THREE_YEAR_BARS)
    maintenance.store_bars(warehouse, warehouse.read(BARS).limit(0), year=2021)
    assert values(warehouse.read(BARS), "bar_id") == [
        (index,) for index in range(1, 91) if index % 3
    ]


def parse_partitions(files):
    return {
        tuple(map(int, re.search(r"trade_year=(\d+)/id_range=(-?\d+)", file).groups()))
        for file in files
    }


@pytest.fixture
def ranged(warehouse_of):
    """Seven symbols, each in a separate id range partition."""
    symbol_ids = [(index - 1) << BARS.ranges.bits for index in range(7)]
    warehouse = warehouse_of(
        sources=[{"source_id": 3, "name": "Daily Files"}],
        exchanges=[exchange(1, "NYSE")],
        symbols=[
            symbol(symbol_id, "AAA", name=f"Company {index}")
            for index, symbol_id in enumerate(symbol_ids)
        ],
        bars=[
            row | {"symbol_id": symbol_ids[row["symbol_id"]]} for row in THREE_YEAR_BARS
        ],
    )
    maintenance.store_bars(warehouse, warehouse.read(BARS))
    return warehouse


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_update_rewrites_only_affected_partition(
    many_partitions, ranged, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("closebook.sources.change._MAX_BROADCAST_IDS", broadcast_ids)
    files_before = set(ranged.files(BARS))
    stale_df = ranged.read(BARS, located=True).filter("bar_id = 25")
    with ranged.change("correct") as txn:
        txn.update(BARS, with_close(txn, "bar_id = 4", -1))
    assert parse_partitions(files_before ^ set(ranged.files(BARS))) == {(2022, 3)}
    assert values(
        ranged.read_with_actions(BARS).filter("action != 'kept'"), "bar_id", "close"
    ) == [(4, -1)]
    assert values(ranged.read(BARS), "bar_id") == [(index,) for index in range(1, 91)]
    assert sorted(segment.runs for segment in ranged.segments(BARS, [2022])) == [
        [[-1, 2], [4, 5]],
        [[3, 3]],
        [[3, 3]],
    ]

    with pytest.raises(ValueError, match="Read the rows again"), ranged.change(
        "late"
    ) as txn:
        txn.delete(BARS, stale_df)


def test_price_history_prunes_partitions_by_symbol(ranged):
    history_df = reports.read_price_history(ranged, "company 5")
    assert parse_partitions(
        file for file in history_df.inputFiles() if "/bars/" in file
    ) == {(year, 4) for year in YEARS}
    assert values(history_df, "bar_id") == [(index,) for index in range(5, 91, 7)]


def test_tables_are_readable_without_superseded_files(
    spark, many_partitions, stored, tmp_path
):
    partition_files = {
        path.removeprefix("file://") for path in stored.files(BARS, [2022])
    }
    with stored.change("correct") as txn:
        txn.update(BARS, with_close(txn, "bar_id = 4", -1))
    superseded = {
        path.removeprefix("file://")
        for path, _ in values(maintenance.find_superseded_files(stored))
    }

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in superseded]

    copy_root = shutil.copytree(
        stored.root.removeprefix("file://"), tmp_path / "copy", ignore=ignore_superseded
    )
    assert superseded == partition_files and collect_tables(
        Warehouse.open(spark, copy_root)
    ) == collect_tables(stored)


def test_compaction_reports_file_counts_and_aborts_if_data_changes(stored, monkeypatch):
    with stored.change("correct") as txn:
        txn.update(BARS, with_close(txn, "bar_id = 4", -1))
    assert values(maintenance.compact(stored, BARS, [2022])) == [(2022, 30, 2, 30, 1)]

    version_before = stored.version.number
    monkeypatch.setattr(
        Change,
        "compact",
        lambda txn, *_: txn.update(BARS, with_close(txn, "bar_id = 4", "NULL")),
    )
    with pytest.raises(maintenance.IntegrityError):
        maintenance.compact(stored, BARS)
    assert stored.version.number == version_before


def test_write_sequence_matches_dict_reference_model(warehouse_of, many_partitions):
    warehouse = warehouse_of(bars=THREE_YEAR_BARS)
    table = BARS
    expected = {row["bar_id"]: row["close"] for row in THREE_YEAR_BARS}
    rng = random.Random(2)
    operations = "update upsert compact update replace update upsert update update delete update compact update".split()
    for index, operation in enumerate(operations):
        ids, year = tuple(rng.sample(sorted(expected)[:15], 4)), rng.choice(YEARS)
        with warehouse.change(operation) as txn:
            batch_df = materialize(with_close(txn, f"bar_id IN {ids}", -index))
            if operation == "update":
                txn.update(table, batch_df)
                expected |= dict.fromkeys(ids, -index)
            elif operation == "upsert":
                txn.upsert(table, batch_df, ["bar_id"])
                expected |= dict.fromkeys(ids, -index)
            elif operation == "delete":
                txn.delete(table, batch_df)
                expected = {
                    bar_id: close
                    for bar_id, close in expected.items()
                    if bar_id not in ids
                }
            elif operation == "replace":
                txn.replace(table, batch_df, year)
                expected = {
                    bar_id: close
                    for bar_id, close in expected.items()
                    if YEARS[bar_id % 3] != year
                }
                expected |= {
                    bar_id: -index for bar_id in ids if YEARS[bar_id % 3] == year
                }
            else:
                txn.compact(table, [year])
        assert values(warehouse.read(BARS), "bar_id", "close") == sorted(
            expected.items()
        ), operation


def test_ids_are_never_reused(warehouse_of):
    warehouse = warehouse_of(
        symbols=[symbol(5, "AAA")], bars=[bar(1, 8, date(2024, 1, 1), 1)]
    )
    template_df = warehouse.read(SYMBOLS)
    for expected_id in (9, 10):
        with warehouse.change("add") as txn:
            txn.replace(SYMBOLS, template_df.limit(0))
            txn.insert(SYMBOLS, template_df, ["symbol"])
        assert values(warehouse.read(SYMBOLS), "symbol_id") == [(expected_id,)]


def test_warehouse_can_be_copied_to_new_root(spark, stored, tmp_path):
    copy = Warehouse.open(
        spark, shutil.copytree(stored.root.removeprefix("file://"), tmp_path / "copy")
    )
    assert all("/copy/" in file for file in copy.read(BARS).inputFiles())
    assert collect_tables(copy) == collect_tables(stored)


def test_publish_cannot_overwrite_warehouse_table(stored):
    with pytest.raises(ValueError, match="own tables"):
        stored.publish("bars", stored.read(BARS).limit(1))


def test_transaction_cleans_up_only_its_own_scratch_tables(
    stored, monkeypatch, tmp_path
):
    monkeypatch.setattr("closebook.scratch.shared_folder", lambda spark: str(tmp_path))
    preexisting_df = materialize(stored.read(BARS))
    with stored.change("work") as txn:
        materialize(txn.read(BARS))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert preexisting_df.count() == 90
