from datetime import datetime

import pytest

from closebook import Snapshot, Warehouse
from closebook.audit import Audit
from closebook.plans import maintenance
from closebook.queries.catalog import register_files
from closebook.queries.quality import check_row_constraints
from closebook.schema import BARS, SYMBOLS
from tests.support.compare import values
from tests.support.rows import bar, data_file, day, landed, staged, symbol

RUN_AUDIT = Audit("operator", datetime(2030, 1, 2, 3, 4, 5))


@pytest.fixture
def awkward(spark, awkward_dir, tmp_path):
    return Warehouse.adopt(Snapshot(spark, awkward_dir), str(tmp_path))


def test_landing_files_are_registered_by_top_level_folder_in_path_order(
    spark, snapshot_of
):
    expected = {
        "Daily files/a.csv": (None, "unknown_source", None),
        "crypto/a.csv": (8, "unknown_source", None),
        "daily files/B.csv": (3, "registered", 8),
        "daily files/a.d/readme": (3, "registered", 9),
        "daily files/readme": (3, "bad_name", None),
        f"daily files/{'x' * 240}.csv": (3, "bad_name", None),
        "lists/1/Exchanges.XML": (4, "registered", 10),
        "lists/old exchanges.xml": (7, "registered", 11),
    }
    snapshot = snapshot_of(
        sources=[{"source_id": source_id, "name": "Feed"} for source_id in (3, 4, 7)],
        data_files=[data_file(7, "a/b.csv")],
        landing_files=[landed(path, "") for path in expected],
    )
    rows = register_files(spark, snapshot.folder).collect()
    assert {
        row.path: (row.source_id, row.status, row.file_id) for row in rows
    } == expected
    assert all((row.changed_at is None) == (row.file_id is None) for row in rows)


def test_deduplication_archives_removed_bars_and_is_idempotent(awkward):
    original_bars = values(awkward.read(BARS))
    maintenance.deduplicate_bars(awkward)
    retained = values(awkward.read(BARS))
    removed = values(awkward.read(maintenance.REMOVED_BARS), *BARS.columns)
    assert removed and sorted(retained + removed) == original_bars
    assert maintenance.deduplicate_bars(awkward).isEmpty()
    assert (
        values(awkward.read(BARS)),
        awkward.read(maintenance.REMOVED_BARS).count(),
    ) == (retained, len(removed))


def test_symbol_merge_deletes_merged_symbols_and_reassigns_their_bars(awkward):
    bars = values(awkward.read(BARS))
    symbols = values(awkward.read(SYMBOLS))
    decisions = maintenance.merge_unknown_symbols(awkward)
    target_ids = dict(
        values(decisions.filter("target_id IS NOT NULL"), "symbol_id", "target_id")
    )
    assert target_ids and awkward.version.number == 2
    assert values(awkward.read(BARS)) == [
        (*row[:2], target_ids.get(row[2], row[2]), *row[3:]) for row in bars
    ]
    assert values(awkward.read(SYMBOLS)) == [
        row for row in symbols if row[0] not in target_ids
    ]


def test_backfill_updates_only_source_id_and_is_idempotent(awkward):
    rows_without_source = values(awkward.read(SYMBOLS).drop("source_id"))
    assert maintenance.backfill_symbol_source(awkward).counts["symbols"]["updated"] > 0
    assert values(awkward.read(SYMBOLS).drop("source_id")) == rows_without_source
    assert maintenance.backfill_symbol_source(awkward).counts["symbols"]["updated"] == 0


def test_duplicate_ids_and_orphans_are_stored_and_fail_integrity_check(warehouse_of):
    warehouse = warehouse_of(
        symbols=[symbol(1, "A", None), symbol(1, "B", None)],
        bars=[bar(1, 2, day(0), 1, source_id=None, file_id=None)],
    )
    maintenance.check_keys(warehouse)
    assert values(warehouse.read("id_violations")) == [("symbols", 1, 2)]
    with pytest.raises(
        maintenance.IntegrityError,
        match="bars has unknown symbol_id; symbols has null or repeated ids",
    ):
        maintenance.assert_integrity(warehouse)


def test_row_constraints_flag_bad_file_names_and_overlong_values(spark, snapshot_of):
    snapshot = snapshot_of(
        data_files=[data_file(1, "plain.csv"), data_file(2, "in/fine.csv")],
        symbols=[symbol(3, "A" * 256, name="é" * 255, description="d" * 9999)],
        stage_eod=[staged(4, "AAA", day(0), 1)],
        stage_manual=[{"row_id": 5, "symbol": "AAA", "description": "d" * 300}],
    )
    expected_violations = [
        ("data_files", "file_name", "bad_name", 1, 1),
        ("stage_manual", "description", "too_long", 1, 5),
        ("symbols", "symbol", "too_long", 1, 3),
    ]
    assert (
        values(check_row_constraints(spark, snapshot.folder).filter("failing_rows > 0"))
        == expected_violations
    )
