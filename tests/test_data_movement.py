"""Use Spark's metrics to test what jobs broadcast and shuffle when their batches exceed the broadcast threshold."""

import re
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from closebook.analytics import periods
from closebook.operators import companies, series, sieve, trading_days
from closebook.plans import (
    amendments,
    calendar,
    history,
    loads,
    maintenance,
    prices,
    summary,
)
from closebook.plans.upkeep import keeping_current
from closebook.queries import trial
from closebook.schema import BARS, SYMBOLS
from closebook.scratch import materialize
from closebook.session import get_size_setting_bytes, tuned_for_bars
from tests.support.compare import get_query_plan, values
from tests.support.rows import bar, data_file, day, exchange, staged, symbol

SYMBOL_COUNT, DAYS, CORRECTED = 100, 200, 5
BAR_COUNT = SYMBOL_COUNT * DAYS


class ShuffleCost(NamedTuple):
    """Shuffle records written: the maximum for any single stage and the total across all stages."""

    most: int
    total: int


@pytest.fixture
def shuffled(spark, request):
    """Provide a function that runs a job and returns its ``ShuffleCost``."""

    def measure_shuffle(job, *args):
        sc, group = spark.sparkContext, request.node.name
        sc.setLocalProperty("spark.jobGroup.id", group)
        try:
            job(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job_id in tracker.getJobIdsForGroup(group)
            for stage in tracker.getJobInfo(job_id).stageIds
        }
        counts = [
            store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
            if tracker.getStageInfo(stage)
        ]
        return ShuffleCost(max(counts), sum(counts))

    return measure_shuffle


@pytest.fixture
def warehouse(warehouse_of, configure, monkeypatch):
    """Build a warehouse with stored bars, including one duplicate, and staged corrections for a few symbols.

    Only the catalog tables are small enough to broadcast.
    """
    grid = [(i, i // DAYS, day(i % DAYS)) for i in range(BAR_COUNT)]
    warehouse = warehouse_of(
        exchanges=[exchange(1, "NYSE")],
        data_files=[data_file(1, "/in/NYSE_1.csv"), data_file(2, "/in/NYSE_2.csv")],
        symbols=[symbol(i, f"T{i}", name=f"Company {i}") for i in range(SYMBOL_COUNT)],
        bars=[
            *(bar(i, symbol_id, date, 9000 + i) for i, symbol_id, date in grid),
            bar(BAR_COUNT, 50, day(0), 1),
        ],
        stage_eod=[
            staged(i, f"T{symbol_id}", date, 1 + i, file_id=2)
            for i, symbol_id, date in grid[: CORRECTED * DAYS]
        ],
    )
    maintenance.store_bars(warehouse, warehouse.read(BARS))
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    monkeypatch.setattr("closebook.sources.change._MAX_BROADCAST_IDS", 0)
    return warehouse


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    spark, many_partitions, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", max_blocks)
    left = spark.range(2000).selectExpr("nullif(id % 900 - 9, 7) AS key", "id")
    right = spark.range(160).selectExpr(
        "int(nullif(id % 150 * 3 - 9, 6)) AS key", "id AS other"
    )
    for how in ("inner", "left", "semi", "anti"):
        assert values(sieve.sparse_join(left, right, ["key"], how)) == values(
            left.join(right, "key", how)
        ), how
    assert (
        sieve.sift(left, right, ["key"]).candidates.filter(F.isnull("key")).count() == 3
    )


def test_large_changed_id_sets_are_not_broadcast_despite_small_files(
    spark, warehouse, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    calendar.publish_calendar(warehouse)
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan))
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    maintenance.deduplicate_bars(warehouse)
    joins = [
        line.split("Build")[0]
        for plan in plans
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    ]
    bar_key_joins = [join for join in joins if "bar_id" in join or "trade_date" in join]
    assert bar_key_joins and all("_block" in join for join in bar_key_joins)
    expected = trading_days.build_trading_calendar(
        warehouse.read(BARS), warehouse.read(SYMBOLS)
    )
    assert values(calendar.read_current_calendar(warehouse)) == values(expected)


def lower_prices(warehouse):
    with warehouse.change("correct") as change, keeping_current(change):
        bars = change.read(BARS, located=True).filter(F.col("symbol_id") < CORRECTED)
        change.update(
            BARS,
            materialize(
                bars.withColumns(dict.fromkeys(("high", "close", "file_id"), F.lit(2)))
            ),
        )


def test_incremental_series_refresh_does_not_shuffle_unchanged_days(
    warehouse, many_partitions, shuffled
):
    prices.publish_series(warehouse)
    assert shuffled(lower_prices, warehouse).most < BAR_COUNT / 4
    assert values(prices.read_current_series(warehouse)) == values(
        series.consolidated_bars(warehouse.read(BARS))
    )


def test_change_caps_partition_size_writes_zstd_and_restores_config(
    spark, warehouse_of, configure
):
    split_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure({split_key: "1g", advisory_key: "1m"})
    warehouse = warehouse_of(bars=[bar(1, 1, day(0), 1)])
    original_conf = spark.conf.getAll
    with warehouse.change("compact") as change:
        with tuned_for_bars(spark):
            change.compact(BARS)
        assert (
            get_size_setting_bytes(spark, split_key),
            get_size_setting_bytes(spark, advisory_key),
        ) == (16 << 20, 1 << 20)
    assert spark.conf.getAll == original_conf
    assert [file.endswith(".zstd.parquet") for file in warehouse.files(BARS)] == [True]


def test_incremental_periods_refresh_does_not_shuffle_unchanged_months(
    warehouse, many_partitions, shuffled
):
    prices.publish_periods(warehouse)
    assert shuffled(lower_prices, warehouse).most < BAR_COUNT / 4
    assert values(prices.read_current_periods(warehouse)) == values(
        periods.resample(warehouse.read(BARS))
    )


def test_recomputing_invalidated_min_max_shuffles_only_aggregates(
    warehouse, many_partitions, shuffled
):
    summary.publish_summary(warehouse)
    assert shuffled(lower_prices, warehouse).most < BAR_COUNT / 4
    expected = companies.company_summary(warehouse.read(BARS), warehouse.read(SYMBOLS))
    assert values(summary.read_current_summary(warehouse)) == values(expected)


def test_audit_trail_sorts_change_log_once(warehouse):
    warehouse.record_changes()
    maintenance.deduplicate_bars(warehouse)
    trail = history.get_audit_trail(warehouse, BARS)
    dedup_version = warehouse.version.number
    assert len(re.findall(r"\(\d+\) Sort\n", get_query_plan(trail))) == 1
    assert values(trail, "revision", "action", "until_version") == [
        (0, "original", dedup_version),
        (1, "deleted", None),
    ]


def test_file_rollback_does_not_shuffle_bars_from_other_files(
    spark, warehouse, many_partitions, shuffled
):
    warehouse.record_changes()
    original_bars = values(warehouse.read(BARS))
    lower_prices(warehouse)
    assert (
        shuffled(
            amendments.back_out_files, warehouse, spark.range(2, 3).toDF("file_id")
        ).most
        < BAR_COUNT / 4
    )
    assert values(warehouse.read(BARS)) == original_bars


def test_manual_corrections_do_not_shuffle_unaffected_bars(
    warehouse, many_partitions, shuffled
):
    corrections = (
        warehouse.read(BARS).filter("bar_id % 100 = 1").withColumn("close", F.lit(3))
    )
    assert (
        shuffled(amendments.correct_bars, warehouse, corrections, "desk").most
        < BAR_COUNT / 4
    )
    assert values(warehouse.read(BARS).filter("close = 3"), "bar_id") == [
        (i,) for i in range(1, BAR_COUNT, 100)
    ]


def test_adopted_bars_are_partitioned_with_bounded_task_size(warehouse_of, configure):
    warehouse = warehouse_of(
        exchanges=[exchange(1, "NYSE")],
        data_files=[data_file(1, "/in/NYSE_1.csv")],
        symbols=[symbol(0, "AAA")],
        bars=[bar(i, i // DAYS, day(i % DAYS), i) for i in range(BAR_COUNT)],
        stage_eod=[staged(1, "AAA", day(0), 7)],
    )
    warehouse.read(BARS).repartition(20).write.parquet(
        external_path := f"{warehouse.root}-bars"
    )
    with warehouse.change("adopt") as change:
        change.replace(BARS, change.read(BARS).limit(0))
        change.link(BARS, external_path)
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.minPartitionNum": "20",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    loads.run_load(warehouse, loads.LOAD_EOD_DAILY)
    bars = warehouse.read(BARS)
    assert (
        max(
            row_count
            for _, row_count in values(bars.groupBy("_metadata.file_path").count())
        )
        < BAR_COUNT / 4
    )
    assert values(bars, "bar_id", "close") == [(i, i or 7) for i in range(BAR_COUNT)]


def test_compacting_undated_table_joins_totals_by_key(warehouse_of, scalable_plans):
    warehouse = warehouse_of(symbols=[symbol(1, "AAA"), symbol(2, "BBB")])
    assert values(maintenance.compact(warehouse, SYMBOLS)) == [(0, 2, 1, 2, 1)]


def test_version_reconstruction_does_not_shuffle_unchanged_bars(
    warehouse, many_partitions, shuffled
):
    warehouse.record_changes()
    version, actual = warehouse.version.number, []
    lower_prices(warehouse)
    assert (
        shuffled(
            lambda: actual.extend(
                values(history.reconstruct_version(warehouse, BARS, version))
            )
        ).most
        < BAR_COUNT / 4
    )
    assert actual == values(warehouse.as_of(version).read(BARS))


@pytest.mark.parametrize("bytes_per_table", [100, 1 << 20])
@pytest.mark.parametrize("unlisted", [0, 2000])
def test_joining_bars_to_listings_does_not_require_a_sort(
    warehouse_of, many_partitions, monkeypatch, bytes_per_table, unlisted
):
    monkeypatch.setattr(
        "closebook.operators.skew._FILE_BYTES_PER_HASH_TABLE",
        bytes_per_table,
        raising=False,
    )
    symbol_ids = [*range(200), *[None] * unlisted]
    tickers = {symbol_id: f"T{symbol_id}" for symbol_id in range(150)}
    bars = [
        bar(bar_id, symbol_id, day(0), 1) for bar_id, symbol_id in enumerate(symbol_ids)
    ]
    warehouse = warehouse_of(
        bars=bars, symbols=[symbol(*item) for item in tickers.items()]
    )
    joined = trial.with_listing(warehouse, warehouse.read(BARS))
    assert "Sort" not in get_query_plan(joined)
    assert values(joined, "bar_id", "symbol") == list(
        enumerate(map(tickers.get, symbol_ids))
    )


@pytest.mark.parametrize("bars_on_one_day", [0, 6000])
def test_series_is_published_with_bounded_task_size(
    warehouse_of, monkeypatch, shuffled, bars_on_one_day
):
    monkeypatch.setattr("closebook.operators.skew._ROWS_PER_TASK", 1000, raising=False)
    uniform_bars = [bar(i, i // 100, day(i % 100), 5) for i in range(4000)]
    warehouse = warehouse_of(
        bars=[
            *uniform_bars,
            *(bar(4000 + i, 1, day(1), 6) for i in range(bars_on_one_day)),
        ]
    )
    cost = shuffled(prices.publish_series, warehouse)
    shuffle_passes = 3 if bars_on_one_day else 1
    probe_rows = 1000
    assert (
        cost.most < 4500
        and cost.total < shuffle_passes * len(uniform_bars) + probe_rows
    )
    published = prices.read_current_series(warehouse)
    assert (
        max(
            row_count
            for _, row_count in values(published.groupBy("_metadata.file_path").count())
        )
        < 1500
    )
    assert values(published) == values(series.consolidated_bars(warehouse.read(BARS)))


@pytest.mark.parametrize(
    "load", [loads.LOAD_EOD_DAILY, loads.LOAD_EOD_BY_TICKER], ids=lambda load: load.name
)
def test_large_batch_load_does_not_shuffle_unaffected_bars(
    warehouse, many_partitions, shuffled, load
):
    assert shuffled(loads.run_load, warehouse, load).most < BAR_COUNT / 4
    assert warehouse.version.counts["bars"] == {
        "inserted": 0,
        "updated": CORRECTED * DAYS,
    }
    assert values(warehouse.read(BARS), "bar_id") == [
        (i,) for i in range(BAR_COUNT + 1)
    ]
