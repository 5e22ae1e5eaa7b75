"""Tables maintained incrementally by streams. Results do not depend on the order or batching of input rows.

Without a watermark, Spark's state store would duplicate the table, so the table itself serves as the state: each
micro-batch is aggregated, merged with the existing rows for the same keys, and upserted.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.decimals import difference
from closebook.operators.companies import company_summary, pool_summaries
from closebook.operators.relational import (
    null_safe_join,
    last_per_key,
    count_rows_per_day,
)
from closebook.operators.screening import filter_loadable, screen_eod
from closebook.operators.series import build_daily_series, filter_usable_bars
from closebook.schema import (
    BARS,
    DATA_FILES,
    EXCHANGES,
    MEASURES,
    PRICES,
    STAGE_CRYPTO,
    STAGE_EOD,
    SYMBOLS,
    Table,
)
from closebook.scratch import materialize
from closebook.sources.change import Change
from closebook.sources.snapshot import Snapshot
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import start_stream

CURRENT_BARS = "current_staged_bars"
COIN_PERIODS = "coin_periods"
COIN_CANDLES = "coin_candles"
LATEST_QUOTES = "latest_quotes"
COMPANY_SUMMARY = "company_summary"
LOAD_RUNS = "load_runs"

_STAGED_BAR_KEY = ("source_id", "exchange_id", "symbol", "trade_date")
_PERIOD_KEY = ("start_ts", "period_minutes")
_CANDLE_KEY = ("candle_date", "period_minutes")
_QUOTE_COLUMNS = ("trade_date", "source_id", "bar_id", "close", "volume")


def _merge_batch_summary(
    txn: Change,
    table_name: str,
    summary: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    sort_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Merge a batch's ``summary`` with the existing rows matching on ``key``. Return the materialized summary."""
    summary = materialize(summary)
    table = Table(table_name, summary.schema, sort_columns)
    if not txn.segments(table):
        txn.append(table, summary)
        return summary
    days = count_rows_per_day(summary) if sort_columns else None
    existing_df = txn.read_days(table, days) if sort_columns else txn.read(table)
    matched_df = null_safe_join(existing_df, summary.select(*key), key, "left_semi")
    txn.upsert(table, materialize(merge_fn(matched_df.unionByName(summary))), key, days)
    return summary


def track_corrections(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_staged_bars``: each staged bar's latest version, version count and first close."""

    def merge_versions(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy(*_STAGED_BAR_KEY)
            .agg(
                F.max_by(F.struct("row_id", "file_id", *MEASURES), "row_id").alias(
                    "latest"
                ),
                F.sum("versions").alias("versions"),
                F.min_by("first_close", "first_row_id").alias("first_close"),
                F.min("first_row_id").alias("first_row_id"),
            )
            .select(
                *_STAGED_BAR_KEY, "latest.*", "versions", "first_close", "first_row_id"
            )
        )

    def write_batch(txn: Change, batch: DataFrame) -> None:
        loadable_df = filter_loadable(
            screen_eod(batch, txn.read(DATA_FILES), txn.read(EXCHANGES))
        ).drop("symbol")
        versions = loadable_df.selectExpr(
            "*",
            "ticker AS symbol",
            "1L AS versions",
            "close AS first_close",
            "row_id AS first_row_id",
        )
        _merge_batch_summary(
            txn,
            CURRENT_BARS,
            merge_versions(versions),
            _STAGED_BAR_KEY,
            merge_versions,
            ("trade_date", "symbol"),
        )

    return start_stream(warehouse, "stream_eod_corrections", staged, write_batch, every)


def build_candles(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``coin_candles``: one candle per day and period length, aggregated from the coin's intraday periods.

    A resent period may lower a high, so the periods are stored in ``coin_periods`` and affected candles recomputed.
    """
    minutes_rounded_up = (
        "(end_ts - start_ts - INTERVAL 1 MICROSECOND) DIV INTERVAL 1 MINUTE + 1"
    )
    periods = (
        staged.dropna(subset=list(PRICES))
        .filter("end_ts > start_ts")
        .selectExpr(
            "start_ts",
            f"{minutes_rounded_up} AS period_minutes",
            "row_id",
            *PRICES,
            "volume",
        )
        .withColumn("trade_date", F.col("start_ts").cast("date"))
    )
    key = ("trade_date", *_PERIOD_KEY)
    deduplicate = partial(last_per_key, key=key, order=["row_id"])

    def write_batch(txn: Change, batch: DataFrame) -> None:
        batch_periods = _merge_batch_summary(
            txn, COIN_PERIODS, deduplicate(batch), key, deduplicate, _PERIOD_KEY
        )
        candles = materialize(
            txn.read_days(COIN_PERIODS, count_rows_per_day(batch_periods))
            .groupBy(F.col("trade_date").alias("candle_date"), "period_minutes")
            .agg(
                F.min_by("open", "start_ts").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.max_by("close", "start_ts").alias("close"),
                F.sum("volume").alias("volume"),
                F.count("*").alias("periods"),
            )
        )
        txn.upsert(Table(COIN_CANDLES, candles.schema), candles, _CANDLE_KEY)

    return start_stream(warehouse, "stream_crypto_candles", periods, write_batch, every)


def track_quotes(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_quotes``: each symbol's latest close and its change from the previous close.

    Each row stores the bars for both days, which is all the state needed to merge a late-arriving bar.
    """
    newest_first = Window.partitionBy("symbol_id").orderBy(F.desc("trade_date"))

    def get_latest_quotes(df: DataFrame) -> DataFrame:
        return (
            build_daily_series(df, "source_id", "bar_id", "volume")
            .withColumn("age", F.row_number().over(newest_first))
            .filter("age <= 2")
            .withColumn(
                "previous", F.lead(F.struct(*_QUOTE_COLUMNS)).over(newest_first)
            )
            .filter("age = 1")
            .select(
                "symbol_id",
                *_QUOTE_COLUMNS,
                "previous",
                difference("close", "previous.close").alias("close_change"),
            )
        )

    def merge_quotes(df: DataFrame) -> DataFrame:
        return get_latest_quotes(
            df.select(
                "symbol_id", F.inline(F.array(F.struct(*_QUOTE_COLUMNS), "previous"))
            )
        )

    def write_batch(txn: Change, batch: DataFrame) -> None:
        _merge_batch_summary(
            txn, LATEST_QUOTES, get_latest_quotes(batch), ["symbol_id"], merge_quotes
        )

    return start_stream(
        warehouse,
        "stream_latest_quotes",
        filter_usable_bars(bars).select("symbol_id", *_QUOTE_COLUMNS),
        write_batch,
        every,
    )


def track_companies(
    warehouse: Warehouse, bars: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``company_summary`` by merging in each batch's summary instead of rescanning history."""

    def write_batch(txn: Change, batch: DataFrame) -> None:
        summary = company_summary(batch, txn.read(SYMBOLS))
        _merge_batch_summary(
            txn,
            COMPANY_SUMMARY,
            summary,
            ["company"],
            partial(pool_summaries, key="company"),
        )

    projected_bars = bars.select("symbol_id", "trade_date", "low", "high", "volume")
    return start_stream(
        warehouse, "stream_company_summary", projected_bars, write_batch, every
    )


def monitor_loads(
    warehouse: Warehouse,
    bars: DataFrame,
    every: str | None = None,
    pause_minutes: int = 30,
    late_after_days: int = 3,
) -> StreamingQuery:
    """Maintain ``load_runs``: each source's writes, sessionized into runs with no gap over ``pause_minutes``.

    Bars written in the same time bucket of that length always share a run, so they are pre-aggregated per bucket.
    The per-source window then processes only buckets and existing runs, however many bars the source has.
    """
    session_gap = f"INTERVAL {pause_minutes} MINUTES"
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("bar_count").alias("bar_count"),
        F.sum("late_bars").alias("late_bars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    by_start = Window.partitionBy("source_id").orderBy("started_at", "ended_at")

    def sessionize(intervals: DataFrame) -> DataFrame:
        return (
            intervals.withColumn(
                "busy_until",
                F.max("ended_at").over(
                    by_start.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .withColumn(
                "run",
                F.count_if(F.expr(f"started_at > busy_until + {session_gap}")).over(
                    by_start
                ),
            )
            .groupBy("source_id", "run")
            .agg(*aggregations)
            .drop("run")
        )

    def write_batch(txn: Change, batch: DataFrame) -> None:
        buckets = batch.groupBy("source_id", "slot").agg(*aggregations)
        _merge_batch_summary(
            txn, LOAD_RUNS, sessionize(buckets), ["source_id"], sessionize
        )

    bar_intervals = bars.selectExpr(
        "source_id",
        f"(changed_at - TIMESTAMP_NTZ '0001-01-01') DIV {session_gap} AS slot",
        "changed_at AS started_at",
        "changed_at AS ended_at",
        "1L AS bar_count",
        f"bigint(datediff(date(changed_at), trade_date) > {late_after_days}) AS late_bars",
        "trade_date AS first_date",
        "trade_date AS last_date",
    )
    return start_stream(
        warehouse, "stream_load_monitor", bar_intervals, write_batch, every
    )


class LiveTable(NamedTuple):
    """A live table's name, its source table, and the function that starts its streaming query."""

    name: str
    fed_with: Table
    start: Callable[[Warehouse, DataFrame, str | None], StreamingQuery]

    def follow(
        self,
        warehouse: Warehouse,
        source: Snapshot,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        """Process the files available in ``source``, or keep running if given the trigger interval ``every``."""
        self.start(
            warehouse, source.stream(self.fed_with, files_per_batch), every
        ).awaitTermination()


LIVE_TABLES = {
    live_table.name: live_table
    for live_table in (
        LiveTable(CURRENT_BARS, STAGE_EOD, track_corrections),
        LiveTable(COIN_CANDLES, STAGE_CRYPTO, build_candles),
        LiveTable(LATEST_QUOTES, BARS, track_quotes),
        LiveTable(COMPANY_SUMMARY, BARS, track_companies),
        LiveTable(LOAD_RUNS, BARS, monitor_loads),
    )
}
