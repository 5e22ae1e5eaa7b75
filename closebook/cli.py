"""The command line: ``python -m closebook <command> ...``. Jobs print what they committed, reports print CSV."""

import argparse
import csv
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import escape_glob, read_parquet
from closebook.functions.dates import Lookback
from closebook.plans import (
    admission,
    amendments,
    calendar,
    catalog,
    catalog_feeds,
    history,
    ingest,
    loads,
    maintenance,
    prices,
    reports,
    routines,
    summary,
    withdrawals,
)
from closebook.queries import all_queries
from closebook.schema import CHANGE_LOGS, DECLARED_TABLES, STAGING_TABLES
from closebook.session import build_session
from closebook.sources.archives import inspect_archives
from closebook.sources.feeds import FEEDS
from closebook.sources.landing import LandingFolder
from closebook.sources.snapshot import Snapshot
from closebook.sources.warehouse import Warehouse
from closebook.streaming.boards import LIVE_TABLES
from closebook.streaming.ingest import ingest_backlog, ingest_new_files

_FEEDS = {feed.name: feed for feed in FEEDS}
_LOADS = {load.name: load for load in loads.LOADS}
_STAGES = {stage.name: stage for stage in STAGING_TABLES}
_REPAIRS = {
    "all": maintenance.repair_warehouse,
    "symbol-sources": maintenance.backfill_symbol_source,
    "repeated-bars": maintenance.deduplicate_bars,
    "unknown-symbols": maintenance.merge_unknown_symbols,
    "symbols-by-prices": maintenance.merge_symbols_by_prices,
}
_PUBLISHERS = {
    "calendar": calendar.publish_calendar,
    "summary": summary.publish_summary,
    "series": prices.publish_series,
    "periods": prices.publish_periods,
    "name-history": reports.publish_name_history,
    "proposed-types": reports.publish_proposed_types,
    "volume-forecasts": reports.publish_volume_forecasts,
}
_MAX_PRINTED_ROWS = 100_000
_HANDLED_ERRORS = (
    ValueError,
    LookupError,
    FileNotFoundError,
    FileExistsError,
    AnalysisException,
    maintenance.IntegrityError,
)


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, either empty or on top of a snapshot's Parquet tables."""
    if args.snapshot:
        Warehouse.adopt(Snapshot(spark, args.snapshot), args.location)
    else:
        catalog.create_warehouse(spark, args.location)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a warehouse from the vendors' files alone, finish one that was stopped, or bring one up to date."""
    landing = LandingFolder(spark, args.landing)
    routines.rebuild_warehouse(
        spark, landing, args.location, refuse_long_paths=args.refuse_long_paths
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the delivered text files without loading them, and write their bad lines to a new folder."""
    return (
        ingest.validate_files(LandingFolder(spark, args.landing), args.errors)
        .groupBy("feed", "reason")
        .count()
    )


def _inspect_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the members of the delivered ZIP archives, and which of them are damaged or were sent before."""
    return inspect_archives(LandingFolder(spark, args.landing))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job or report on a snapshot folder, which stays unchanged."""
    return all_queries()[args.name](spark, args.snapshot)


def _add_source(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add a source to the catalog."""
    texts = (
        "name",
        "parent",
        "description",
        "url",
        "stage_table",
        "data_dir",
        "error_dir",
    )
    request = warehouse.spark.createDataFrame(
        [(1, args.id, *(getattr(args, name) for name in texts))],
        f"request_id bigint, source_id bigint, {', '.join(f'{name} string' for name in texts)}",
    )
    return catalog.add_sources(warehouse, request).select(
        "source_id", "parent_id", "name", "status"
    )


def _lock(warehouse: Warehouse, args: Namespace) -> None:
    """Lock or unlock the registered files that meet a SQL condition."""
    catalog.set_file_locks(warehouse, F.expr(args.condition), locked=not args.unlock)


def _close_books(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Lock the files whose bars all precede a cutoff, and list those that this run locked."""
    return catalog.lock_history(warehouse, args.cutoff).filter("action = 'locked'")


def _restatements(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store and list the bars that differ between the files that two deliveries share."""
    return ingest.find_restatements(
        warehouse,
        *(LandingFolder(warehouse.spark, root) for root in (args.old, args.new)),
    )


def _withdrawals(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace or remove the bars that a later delivery withdrew, and list those that had to be held."""
    first, later = (
        LandingFolder(warehouse.spark, root) for root in (args.old, args.new)
    )
    return withdrawals.settle_withdrawals(warehouse, first, later)


def _correct(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Correct bars by hand from a Parquet table of bar_id and the six measures, and list the refused requests."""
    requests = warehouse.spark.read.parquet(escape_glob(args.requests))
    return amendments.correct_bars(warehouse, requests, args.user).filter(
        "status = 'refused'"
    )


def _record_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Have every later commit log the bars and symbols that it changes, so that files can be backed out."""
    warehouse.record_changes()


def _back_out(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Undo what some files did to the bars, and list whether each was recalled or refused."""
    files = warehouse.spark.createDataFrame(
        [(file_id,) for file_id in args.file_id], "file_id bigint"
    )
    return amendments.back_out_files(warehouse, files)


def _audit_trail(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List every recorded state of the changed bars or symbols, with the job and the file behind it."""
    return history.get_audit_trail(warehouse, DECLARED_TABLES[args.table], args.id)


def _rewind(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Put out the bars or symbols of an earlier version from the change log, even if its files are gone."""
    return history.reconstruct_version(
        warehouse, DECLARED_TABLES[args.table], args.version
    )


def _restated_movers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the places in the month-end top movers of an earlier version that later changes have altered."""
    lookback = Lookback(args.unit, args.interval)
    lists = history.get_restated_movers(
        warehouse, args.version, lookback, args.count, args.min_price
    )
    return lists.filter("outcome != 'confirmed'")


def _admit(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the sound rows of some Parquet files, and quarantine the others with the reason."""
    stage = _STAGES[args.stage]
    admission.admit_batch(
        warehouse, stage, read_parquet(warehouse.spark, stage.schema, args.batch)
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Register, validate and merge the new files of one feed, or of all."""
    landing = LandingFolder(warehouse.spark, args.landing)
    if args.feed:
        ingest.ingest_feed(warehouse, landing, _FEEDS[args.feed])
    else:
        routines.ingest_all(warehouse, landing)


def _ingest_catalog(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest the new files of every source that the catalog gives a folder, and count what nothing loaded."""
    findings = catalog_feeds.ingest_catalog(
        warehouse, LandingFolder(warehouse.spark, args.landing)
    )
    return findings.groupBy("finding", "source_id").count()


def _stage(warehouse: Warehouse, args: Namespace) -> None:
    """Register and validate new files, and leave their records in the staging tables."""
    landing = LandingFolder(warehouse.spark, args.landing)
    for feed in [_FEEDS[args.feed]] if args.feed else FEEDS:
        ingest.stage_feed(warehouse, landing, feed)


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest a feed's files as a stream: those that arrived since the last run or, with --every, for good."""
    landing = LandingFolder(warehouse.spark, args.landing)
    feed = _FEEDS[args.feed]
    if args.every:
        ingest_new_files(warehouse, landing, feed, args.every).awaitTermination()
    else:
        ingest_backlog(warehouse, landing, feed)


def _follow(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a live table current from the Parquet files that arrive in <inbox>/<table>.parquet/."""
    LIVE_TABLES[args.board].follow(
        warehouse,
        Snapshot(warehouse.spark, args.inbox),
        args.files_per_batch,
        args.every,
    )


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a staged batch: the given Parquet files, or else the load's staging table."""
    load = _LOADS[args.name]
    rows = (
        read_parquet(warehouse.spark, load.stage.schema, args.batch)
        if args.batch
        else None
    )
    loads.run_load(warehouse, load, rows)


def _nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Merge what all six staging tables have gained since the last run."""
    routines.nightly_refresh(warehouse)


def _clear(warehouse: Warehouse, args: Namespace) -> None:
    """Take the rows that a nightly run has dealt with out of a staging table."""
    routines.clear_loaded_rows(warehouse, _STAGES[args.stage])


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Fill in symbol sources, fold unknown symbols by ticker, remove repeated bars, do all three, or fold by prices."""
    _REPAIRS[args.what](warehouse)


def _compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rewrite a table, or some years of the bars, into few and well-sorted files."""
    return maintenance.compact(warehouse, DECLARED_TABLES[args.table], args.year)


def _superseded(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the storage files that the latest version doesn't use, and that can be removed while no job runs."""
    return maintenance.find_superseded_files(warehouse)


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Store the findings of the integrity checks, and fail if an id is repeated or points nowhere."""
    maintenance.check_keys(warehouse)
    maintenance.check_foreign_keys(warehouse)
    maintenance.check_bars(warehouse)
    maintenance.assert_integrity(warehouse)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Store a derived table beside the warehouse's own."""
    _PUBLISHERS[args.what](warehouse)


def _top_movers(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Report the tickers of an exchange that grew most."""
    report = routines.evening_report if args.after_load else reports.top_movers
    return report(
        warehouse, args.exchange, args.count, args.unit, args.interval, args.min_price
    )


def _price_history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Report one company's bars."""
    return reports.read_price_history(warehouse, args.company)


def _export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Put out a stored table, as it is or as an earlier version left it."""
    tables = warehouse if args.version is None else warehouse.as_of(args.version)
    return tables.read(args.table)


def _history(warehouse: Warehouse, args: Namespace) -> None:
    """List the committed versions, with their inserted and updated counts."""
    _print_history(warehouse, after=0)


def _print_history(warehouse: Warehouse, after: int) -> None:
    for version in warehouse.history(after):
        print(json.dumps(version.summary()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="An end-of-day price warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write a report to this new Parquet folder instead",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str) -> Callable[..., argparse.Action]:
        purpose = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=purpose, description=purpose
        )
        sub.set_defaults(run=run)
        for name in positional:
            sub.add_argument(name)
        return sub.add_argument

    command(_create, "location")(
        "--snapshot", help="a folder of <table>.parquet to start from"
    )
    command(_rebuild, "location", "landing")(
        "--refuse-long-paths", action="store_true", help="over 255 characters"
    )
    command(_validate, "landing", "errors")
    command(_inspect_archives, "landing")
    command(_query, "snapshot")(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    command(_ingest, "warehouse", "landing")("--feed", choices=_FEEDS)
    command(_stage, "warehouse", "landing")("--feed", choices=_FEEDS)
    command(_nightly, "warehouse")
    command(_clear, "warehouse")("stage", choices=_STAGES)
    command(_repair, "warehouse")("what", choices=_REPAIRS)
    command(_check, "warehouse")
    command(_publish, "warehouse")("what", choices=_PUBLISHERS)
    command(_price_history, "warehouse", "company")
    command(_export, "warehouse", "table")("--version", type=int)
    command(_history, "warehouse")
    command(_superseded, "warehouse")
    command(_close_books, "warehouse")("cutoff", type=date.fromisoformat)
    command(_restatements, "warehouse", "old", "new")
    command(_withdrawals, "warehouse", "old", "new")
    command(_ingest_catalog, "warehouse", "landing")
    command(_correct, "warehouse", "requests", "user")
    command(_record_changes, "warehouse")
    command(_back_out, "warehouse")("file_id", type=int, nargs="+")

    add = command(_audit_trail, "warehouse")
    add("table", choices=CHANGE_LOGS)
    add("--id", type=int, nargs="+")

    add = command(_rewind, "warehouse")
    add("table", choices=CHANGE_LOGS)
    add("version", type=int)

    add = command(_admit, "warehouse")
    add("stage", choices=_STAGES)
    add("batch", nargs="+", metavar="PATH")

    add = command(_add_source, "warehouse", "name")
    add("--id", type=int)
    add("--parent", help="the parent source's name or id")
    add("--description")
    add("--url")
    add("--stage-table", choices=_STAGES, help="what kind of files it delivers")
    add("--data-dir", help="where they land, below the landing folder")
    add("--error-dir", help="where their rejects go")

    add = command(_lock, "warehouse")
    add("condition", help="for example: file_name LIKE '%%_2021%%'")
    add("--unlock", action="store_true")

    watch = command(_watch, "warehouse", "landing")
    follow = command(_follow, "warehouse", "inbox")
    watch("--feed", choices=_FEEDS, default="daily")
    follow("board", choices=LIVE_TABLES)
    follow("--files-per-batch", type=int)
    for add in (watch, follow):
        add("--every", help="for example: 1 minute")

    add = command(_load, "warehouse")
    add("name", choices=_LOADS)
    add("--batch", nargs="+", metavar="PATH")

    add = command(_compact, "warehouse")
    add("table", choices=DECLARED_TABLES)
    add("--year", type=int, nargs="+")

    top = command(_top_movers, "warehouse")
    restated = command(_restated_movers, "warehouse")
    top("exchange", help="code or id")
    top(
        "--after-load",
        action="store_true",
        help="load the staged daily bars first, and store the report",
    )
    restated("version", type=int)
    for add in (top, restated):
        add("count", type=int)
        add(
            "unit", help="year, quarter, month, week, day, hour, ... or an abbreviation"
        )
        add("interval", type=int)
        add("--min-price", type=Decimal, default=Decimal(0))
    return parser


def _write_output(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
        return
    shown = rows.take(_MAX_PRINTED_ROWS + 1)
    if len(shown) > _MAX_PRINTED_ROWS:
        raise ValueError(
            f"The result has over {_MAX_PRINTED_ROWS:,} rows. Write it to a folder with --output."
        )
    csv.writer(sys.stdout, lineterminator="\n").writerows([rows.columns, *shown])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    try:
        spark = build_session(
            args.master, dict(setting.split("=", 1) for setting in args.conf)
        )
        warehouse = (
            Warehouse.open(spark, args.warehouse) if "warehouse" in args else None
        )
        started_at = warehouse.version.number if warehouse else 0
        rows = args.run(warehouse or spark, args)
        if rows is not None:
            _write_output(rows, args.output)
        elif warehouse:
            _print_history(warehouse, after=started_at)
    except _HANDLED_ERRORS as refusal:
        print(f"closebook: {refusal}", file=sys.stderr)
        return 1
    return 0
