"""Tests that streaming results match batch results despite out-of-order rows, restarts and replayed batches."""

import json
import random
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from closebook import Snapshot, Warehouse
from closebook.plans.ingest import ingest_feed
from closebook.queries import sql
from closebook.queries.trial import get_ingested_bars
from closebook.schema import BARS, DATA_FILES, LANDING_FILES
from closebook.session import get_size_setting_bytes
from closebook.sources.arrivals import Arrivals
from closebook.sources.feeds import DAILY_FILES
from closebook.sources.landing import LandingFolder, PackedLanding
from closebook.streaming import boards
from closebook.streaming.ingest import (
    ingest_backlog,
    ingest_file_stream,
    ingest_new_files,
)
from closebook.streaming.runner import commit_batch_once, start_stream
from tests.support.compare import assert_matches_sql, connect, values
from tests.support.rows import write_landing_files, exchange, landed, read_rows, staged

LIVE_TABLE_BY_QUERY = {
    "stream_eod_corrections": boards.CURRENT_BARS,
    "stream_crypto_candles": boards.COIN_CANDLES,
    "stream_latest_quotes": boards.LATEST_QUOTES,
    "stream_company_summary": boards.COMPANY_SUMMARY,
    "stream_load_monitor": boards.LOAD_RUNS,
}
NESTED_COLUMN_PATHS = {
    "previous_date": "previous.trade_date",
    "previous_close": "previous.close",
}


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return Warehouse.adopt(Snapshot(spark, awkward_dir), str(tmp_path / "warehouse"))


def test_period_lengths_ignore_session_time_zone_dst(warehouse_of, snapshot_of):
    dst_gap_ts = datetime(2018, 11, 4, 0, 30)
    period = staged(
        1, None, None, 1, start_ts=dst_gap_ts, end_ts=datetime(2018, 11, 4, 2)
    )
    warehouse = warehouse_of()
    boards.LIVE_TABLES[boards.COIN_CANDLES].follow(
        warehouse, snapshot_of(stage_crypto=[period])
    )
    assert values(warehouse.read(boards.COIN_CANDLES), "period_minutes") == [(90,)]


def test_replayed_batch_is_applied_exactly_once(spark, warehouse):
    applied_counts = []
    for batch_id in (0, 1, 1, 2):
        reopened = Warehouse.open(spark, warehouse.root)
        commit_batch_once(
            reopened,
            "job",
            lambda change, batch_df: applied_counts.append(batch_df.count()),
            spark.range(batch_id),
            batch_id,
        )
    assert applied_counts == [0, 1, 2]


def test_micro_batch_limits_listing_tasks_and_read_split_size(
    spark, warehouse_of, tmp_path
):
    parallelism = spark.sparkContext.defaultParallelism
    captured = {}
    paths = sorted(f"in/{i}/file" for i in range(10 * parallelism))
    write_landing_files(tmp_path, *(landed(path, "x") for path in paths))

    def capture_batch(change, batch_df):
        captured["rows"] = values(batch_df, "path", "spark_partition_id()")
        captured["split"] = get_size_setting_bytes(
            batch_df.sparkSession, "spark.sql.files.maxPartitionBytes"
        )

    start_stream(
        warehouse_of(),
        "job",
        LandingFolder(spark, str(tmp_path)).watch("in"),
        capture_batch,
    ).awaitTermination()
    assert [path for path, _ in captured["rows"]] == paths
    assert len({partition_id for _, partition_id in captured["rows"]}) <= parallelism
    assert captured["split"] == 16 << 20


def test_out_of_order_files_match_batch_result(
    spark, awkward_dir, warehouse, tmp_path, stopped_at_commit
):
    (root := tmp_path / "landing [a] 1%").mkdir()
    landing = LandingFolder(spark, str(root))
    files = [
        file
        for file in read_rows(awkward_dir, "landing_files")
        if file["path"].startswith("daily files/")
    ]
    latest_nasdaq_file = max(
        (file for file in files if "NASDAQ" in file["path"].upper()),
        key=lambda file: (file["modified_at"], file["path"]),
    )

    ingest_new_files(warehouse, landing).awaitTermination()
    write_landing_files(root, latest_nasdaq_file)
    with stopped_at_commit():
        ingest_new_files(warehouse, landing).awaitTermination()
    write_landing_files(
        root, *[file for file in files if file is not latest_nasdaq_file]
    )
    ingest_backlog(warehouse, landing)

    batches = [
        (version.bookmarks["stream_ingest_daily"], bool(version.counts))
        for version in warehouse.history(1)
    ]
    assert batches == [(0, False), (1, True), (2, True)]
    registered_files = values(
        warehouse.read(DATA_FILES).filter("file_name LIKE 'daily files/%'"), "file_name"
    )
    assert len(registered_files) == len(set(registered_files))
    reference_sql = (
        f"SELECT * EXCLUDE (bar_id) FROM ({sql.render_sql('ingest_daily_files')})"
    )
    assert_matches_sql(
        get_ingested_bars(warehouse).drop("bar_id"), reference_sql, awkward_dir
    )


def test_batch_ingest_skips_streamed_file_by_exact_modification_time(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(exchanges=[exchange(1, "NYSE")])
    landing = LandingFolder(spark, str(tmp_path))
    (tmp_path / "daily files").mkdir()
    (tmp_path / "daily files" / "NYSE_1.csv").write_text(
        "Header\nAAA,15-Jul-2024,1,1,1,1,1\n"
    )
    ingest_backlog(warehouse, landing)
    ingest_feed(warehouse, landing, DAILY_FILES)
    assert [bool(version.counts) for version in warehouse.history(after=1)] == [
        True,
        False,
    ]


def test_stream_emits_new_late_rewritten_empty_and_hidden_files_without_storing_paths_in_offsets(
    tmp_path,
):
    source = Arrivals(f"file://{tmp_path}", "in")
    offsets = [source.initialOffset()]

    def write_and_poll(*files):
        write_landing_files(tmp_path, *files)
        offsets.append(json.loads(json.dumps(source.latestOffset())))
        batches = (
            batch
            for partition in source.partitions(*offsets[-2:])
            for batch in source.read(partition)
        )
        return sorted(path for batch in batches for path in batch["path"].to_pylist())

    bulk_paths = [f"in/a/b/c/{i:04}" for i in range(1000)]
    assert write_and_poll() == []
    assert write_and_poll(
        *(landed(path, "x", 5) for path in [*bulk_paths, "in/old", "other/file"])
    ) == [*bulk_paths, "in/old"]
    assert (
        write_and_poll() == []
        and offsets[-1] == offsets[-2]
        and len(json.dumps(offsets[-1])) < 200
    )
    assert write_and_poll(landed("in/a/b/_new", "", 6), landed("in/.x/y", "x")) == [
        "in/.x/y",
        "in/a/b/_new",
    ]
    assert write_and_poll(landed("in/delayed", "x", 1)) == ["in/delayed", "in/old"]
    assert write_and_poll(landed("in/delayed", "y", 2)) == ["in/delayed", "in/old"]


def test_packed_landing_can_be_streamed_in_place(warehouse_of, snapshot_of):
    warehouse = warehouse_of(exchanges=[exchange(1, "NYSE")])
    snapshot = snapshot_of(
        landing_files=[
            landed("daily files/NYSE_1.csv", "Header\nAAA,15-Jul-2024,1,1,1,7,1")
        ]
    )
    arrivals_df = PackedLanding(snapshot.stream(LANDING_FILES)).list_files()
    ingest_file_stream(
        warehouse, PackedLanding(snapshot.read(LANDING_FILES)), DAILY_FILES, arrivals_df
    ).awaitTermination()
    assert values(warehouse.read(BARS), "close") == [(7,)]


def test_running_stream_reingests_overwritten_file(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(exchanges=[exchange(1, "NYSE")])
    (folder := tmp_path / "landing" / "daily files" / "_held").mkdir(parents=True)
    query = ingest_new_files(
        warehouse,
        LandingFolder(spark, str(tmp_path / "landing")),
        DAILY_FILES,
        "1 second",
    )
    try:
        for close in (1, 2):
            write_landing_files(
                tmp_path,
                landed(
                    "draft", f"Header\nAAA,15-Jul-2024,1,1,1,{close},1", minute=close
                ),
            )
            (tmp_path / "draft").replace(folder / "NYSE_1.csv")
            deadline = time.monotonic() + 120
            while warehouse.version.number <= close and not query.awaitTermination(0.2):
                assert time.monotonic() < deadline
            assert values(warehouse.read(BARS), "close") == [(close,)]
    finally:
        query.stop()
