"""Tests for manual corrections, file rollbacks, withdrawals and catalog-driven ingestion. Vendor files are synthetic."""

import pytest
from closebook.plans import amendments, catalog_feeds, ingest, loads
from closebook.schema import (
    BACKED_OUT_BARS,
    BARS,
    DATA_FILES,
    HAND_CORRECTIONS,
    SOURCES,
    STAGE_EOD,
)
from closebook.sources.feeds import DAILY_FILES
from closebook.sources.landing import LandingFolder
from tests.support.compare import values
from tests.support.rows import (
    bar,
    data_file,
    day,
    write_landing_files,
    exchange,
    landed,
    staged,
    symbol,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

CATALOG = {
    "exchanges": [exchange(1, "NYSE")],
    "symbols": [symbol(1, "AAA")],
    "data_files": [
        data_file(file_id, f"/in/NYSE_{file_id}.csv", is_locked=file_id == 9)
        for file_id in range(1, 10)
    ],
}


def daily(**closes):
    return "Header\n" + "".join(
        f"{ticker},15-Jul-2024,1,1,1,{close},100\n" for ticker, close in closes.items()
    )


def test_corrections_are_flagged_logged_and_idempotent(warehouse_of, snapshot_of):
    overrides = {2: {"file_id": 9}, 3: {"is_locked": True}, 5: {"file_id": None}}
    warehouse = warehouse_of(
        **CATALOG,
        bars=[
            bar(bar_id, 1, day(bar_id), 1, **overrides.get(bar_id, {}))
            for bar_id in range(1, 6)
        ],
    )
    requests_df = snapshot_of(
        bars=[bar(bar_id, 1, day(0), 7) for bar_id in (1, 2, 3, 4, 4, 5, 6)]
    ).read(BARS)
    reasons = [None, "locked_file", "locked_bar", "repeated_bar", None, "unknown_bar"]
    assert values(
        amendments.correct_bars(warehouse, requests_df, "desk"), "bar_id", "reason"
    ) == [*enumerate(reasons, 1)]

    corrected_df = warehouse.read(BARS).filter(
        "close = 7 AND is_altered AND is_locked AND changed_by = 'desk'"
    )
    assert values(corrected_df, "bar_id", "source_id", "file_id") == [
        (1, 3, 10),
        (5, 3, 10),
    ]
    flagged_df = warehouse.read(DATA_FILES).filter("is_altered OR file_id = 10")
    assert values(flagged_df, "file_name", "source_id", "is_altered", "is_locked") == [
        ("/in/NYSE_1.csv", None, True, False),
        ("desk/corrections.csv", 2, False, True),
    ]
    bars_after_first_run = values(warehouse.read(BARS))
    assert set(
        values(amendments.correct_bars(warehouse, requests_df, "desk"), "status")
    ) == {("refused",)}
    assert values(warehouse.read(BARS)) == bars_after_first_run
    audit_rows = values(
        warehouse.read(HAND_CORRECTIONS),
        "bar_id",
        "old_file_id",
        "old_close",
        "new_close",
        "changed_by",
    )
    assert audit_rows == [(1, 1, 1, 7, "desk"), (5, None, 1, 7, "desk")]


def test_sequential_back_outs_never_restore_recalled_values(spark, warehouse_of):
    rows = [(2, 0, 20), (2, 1, 21), (3, 0, 30), (3, 1, 31), (3, 2, 32), (4, 2, 42)]
    rows = [
        staged(row_id, "AAA", day(offset), close, file_id=file_id)
        for row_id, (file_id, offset, close) in enumerate(rows)
    ]
    warehouse = warehouse_of(
        **CATALOG, bars=[bar(1, 1, day(0), 10, volume=None)], stage_eod=rows
    )
    original_bars = values(warehouse.read(BARS))

    def back_out(*file_ids):
        files_df = spark.createDataFrame(
            [(file_id,) for file_id in file_ids], "file_id long"
        )
        return values(amendments.back_out_files(warehouse, files_df))

    with pytest.raises(ValueError, match="records none"):
        back_out(2)
    warehouse.record_changes()
    for file_id in (2, 3, 4):
        with warehouse.change("load") as txn:
            batch = loads.Batch(
                txn.read(STAGE_EOD).filter(f"file_id = {file_id}"), txn.read(DATA_FILES)
            )
            loads.LOAD_EOD_DAILY.apply(txn, batch)

    assert back_out(2, 9, 77) == [(2, "recalled"), (9, "locked"), (77, "unregistered")]
    assert values(warehouse.read(BARS), "close") == [(30,), (31,), (42,)]
    for _ in range(2):
        back_out(3)
        assert (
            values(warehouse.read(BARS).filter("close != 42")) == original_bars
            and warehouse.read(BARS).count() == 2
        )
        assert values(warehouse.read(BACKED_OUT_BARS), "close", "outcome") == [
            (30, "restored"),
            (31, "removed"),
        ]


def test_new_feed_requires_only_a_catalog_row(
    spark, warehouse_of, tmp_path, stopped_at_commit
):
    rows = [
        ("stage_eod", "in\\a", "bad"),
        ("stage_eod", "b/", "bad"),
        ("other", "c", None),
        ("stage_eod", "..", None),
    ]
    sources = [dict(zip(("stage_table", "data_dir", "error_dir"), row)) for row in rows]
    sources = [
        source | {"source_id": source_id, "name": "Feed"}
        for source_id, source in enumerate(sources, 20)
    ]
    warehouse = warehouse_of(sources=sources, exchanges=CATALOG["exchanges"])
    landing = LandingFolder(spark, str(tmp_path))
    long_path = f"b/{'deep/' * 50}NYSE_1.csv"
    contents = {"in/a/NYSE_1.csv": daily(AAA=1, BBB="x"), "b/NYSE_1.csv": daily(AAA=2)}
    contents |= {long_path: daily(AAA=3), "c/1": ""}
    write_landing_files(tmp_path, *map(landed, contents, contents.values()))

    with stopped_at_commit(after=2):
        catalog_feeds.ingest_catalog(warehouse, landing)
    for _ in range(2):
        assert values(catalog_feeds.ingest_catalog(warehouse, landing)) == [
            ("bad_data_dir", 23, None),
            ("long_path", 21, long_path),
            ("stray_file", None, "c/1"),
            ("unknown_stage_table", 22, None),
        ]
    assert values(warehouse.read(BARS), "source_id", "close") == [(20, 1), (21, 2)]
    assert values(warehouse.read(DATA_FILES), "source_id") == [(20,), (21,)]
    error_dirs = dict(values(warehouse.read(SOURCES), "source_id", "error_dir"))
    rejects = [
        values(
            spark.read.parquet(str(tmp_path / error_dirs[source_id])), "path", "reason"
        )
        for source_id in (20, 21)
    ]
    assert rejects == [[("in/a/NYSE_1.csv", "bad_number")], [(long_path, "long_path")]]
