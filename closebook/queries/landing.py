"""Queries that route, validate, stage and ingest vendor files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions import paths
from closebook.operators.skew import lookup_join
from closebook.plans import ingest, routines
from closebook.queries import trial
from closebook.queries.trial import (
    read_tables,
    create_sandbox_landing,
    create_sandbox_warehouse,
)
from closebook.schema import (
    BARS,
    DATA_FILES,
    DELIVERIES,
    EXCHANGES,
    LATER_FILES,
    LINEAGE_COLUMNS,
    SOURCES,
    SYMBOLS,
    Table,
)
from closebook.scratch import scratch_path
from closebook.sources import archives, feeds
from closebook.sources.feeds import Feed
from closebook.sources.versions import INSERTED, KEPT, UPDATED
from closebook.sources.warehouse import Warehouse


def _stage_and_read(
    spark: SparkSession, data_dir: str, feed: Feed, *from_file: Column | str
) -> DataFrame:
    """Stage a feed and return the staged rows with their landing path and the ``from_file`` metadata columns."""
    warehouse = create_sandbox_warehouse(spark, data_dir, DATA_FILES)
    ingest.stage_feed(warehouse, create_sandbox_landing(spark, data_dir, feed), feed)
    files = (
        warehouse.read(DELIVERIES)
        .select("file_id", "path")
        .join(warehouse.read(DATA_FILES), "file_id")
    )
    files = files.select("file_id", "path", *from_file)
    staged = warehouse.read(feed.stage)
    joined = lookup_join(staged, files, "file_id", spread_by="row_id")
    return joined.select(
        *files.columns[1:], *staged.drop("row_id", *LINEAGE_COLUMNS).columns
    )


def _run_ingest(
    spark: SparkSession, data_dir: str, feed: Feed, *tables: Table
) -> Warehouse:
    warehouse = create_sandbox_warehouse(spark, data_dir, DATA_FILES, *tables)
    ingest.ingest_feed(warehouse, create_sandbox_landing(spark, data_dir, feed), feed)
    return warehouse


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the landing folder with its matching feed, if any."""
    return feeds.list_files_with_feed(create_sandbox_landing(spark, data_dir))


def inspect_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each member of the delivered ZIP archives with its size, corruption status and any earlier delivery."""
    return archives.inspect_archives(create_sandbox_landing(spark, data_dir))


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered daily files and archives with the column layout inferred from each file name."""
    routed_feeds = (feeds.DAILY_FILES, feeds.ARCHIVES)
    manifest = feeds.manifest(
        create_sandbox_landing(spark, data_dir, *routed_feeds), routed_feeds
    ).selectExpr(
        "path", "feed AS kind", "layout", "archive_stem", "size_bytes", "modified_at"
    )
    return create_sandbox_warehouse(spark, data_dir).publish(
        "landing_manifest", manifest
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid line of the delivered text files with its rejection reason."""
    landing = create_sandbox_landing(spark, data_dir, *feeds.TEXT_FEEDS)
    return ingest.validate_files(landing, scratch_path(spark, "errors")).drop("feed")


def read_eod_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the daily exchange files of both layouts and return the rows."""
    return _stage_and_read(spark, data_dir, feeds.DAILY_FILES)


def read_zip_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the yearly archives and return the bars with their archive member's registered name."""
    return _stage_and_read(spark, data_dir, feeds.ARCHIVES, "file_name")


def read_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the per-ticker histories and return the rows with the raw ticker from the file name."""
    return _stage_and_read(
        spark,
        data_dir,
        feeds.TICKER_FILES,
        paths.first_token("path").alias("file_token"),
    )


def read_crypto_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the crypto periods and return the rows."""
    return _stage_and_read(spark, data_dir, feeds.CRYPTO_FILES)


def read_exchanges_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the XML exchange lists and return the rows."""
    return _stage_and_read(spark, data_dir, feeds.EXCHANGE_LISTS)


def read_symbols_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the XML symbol lists and return the rows with their file's parent folder."""
    folder = F.substring_index(paths.directory("path"), "/", -1)
    return _stage_and_read(spark, data_dir, feeds.SYMBOL_LISTS, folder.alias("folder"))


def read_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the manually downloaded ticker lists and return the rows with their file's stem."""
    return _stage_and_read(
        spark, data_dir, feeds.MANUAL_LISTS, paths.stem("path").alias("stem")
    )


def ingest_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily exchange files and return all bars."""
    return trial.get_ingested_bars(
        _run_ingest(spark, data_dir, feeds.DAILY_FILES, EXCHANGES, SYMBOLS, BARS)
    )


def ingest_historic_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly archives and return all bars."""
    return trial.get_ingested_bars(
        _run_ingest(spark, data_dir, feeds.ARCHIVES, EXCHANGES, SYMBOLS, BARS)
    )


def ingest_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the per-ticker histories and return all bars."""
    return trial.get_ingested_bars(
        _run_ingest(spark, data_dir, feeds.TICKER_FILES, SYMBOLS, BARS)
    )


def ingest_crypto_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crypto files and return all bars."""
    return trial.get_ingested_bars(
        _run_ingest(spark, data_dir, feeds.CRYPTO_FILES, SYMBOLS, BARS)
    )


def ingest_exchange_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the XML exchange lists and return all exchanges."""
    exchanges = trial.read_table_after_ingest(
        _run_ingest(spark, data_dir, feeds.EXCHANGE_LISTS, EXCHANGES), EXCHANGES
    )
    return exchanges.select(
        "exchange_id",
        "old_exchange_id",
        "source_id",
        *trial.EXCHANGE_ATTRIBUTES,
        "path",
        "action"
    )


def ingest_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the XML symbol lists and return all symbols."""
    warehouse = _run_ingest(spark, data_dir, feeds.SYMBOL_LISTS, EXCHANGES, SYMBOLS)
    return trial.read_table_after_ingest(warehouse, SYMBOLS).select(
        *trial.SYMBOL_COLUMNS, "path", "action"
    )


def ingest_manual_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the manually downloaded lists and return all symbols."""
    warehouse = _run_ingest(spark, data_dir, feeds.MANUAL_LISTS, EXCHANGES, SYMBOLS)
    return trial.read_table_after_ingest(warehouse, SYMBOLS).select(
        *trial.SYMBOL_COLUMNS, "path", "action"
    )


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the vendor files alone and return its bars with their source paths."""
    landing = create_sandbox_landing(spark, data_dir, *feeds.FEEDS)
    [sources] = read_tables(spark, data_dir, SOURCES)
    warehouse = routines.rebuild_warehouse(
        spark, landing, scratch_path(spark, "warehouse"), sources
    )
    return trial.get_bars_by_natural_key(warehouse, warehouse.read(BARS))


def ingest_later_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, ingest a second delivery from the same folder and return each bar with its merge action."""
    landing = create_sandbox_landing(spark, data_dir, *feeds.FEEDS)
    root = scratch_path(spark, "warehouse")
    [sources] = read_tables(spark, data_dir, SOURCES)
    last_ids = routines.rebuild_warehouse(
        spark, landing, root, sources, refuse_long_paths=True
    ).version.last_ids
    trial.land(landing, data_dir, LATER_FILES, *feeds.FEEDS)
    warehouse = routines.rebuild_warehouse(
        spark, landing, root, sources, refuse_long_paths=True
    )
    is_new = {
        id_column: F.col(id_column) > last_ids.get(id_column, 0)
        for id_column in ("bar_id", "file_id")
    }
    action = (
        F.when(is_new["bar_id"], INSERTED)
        .when(is_new["file_id"], UPDATED)
        .otherwise(KEPT)
    )
    return trial.get_bars_by_natural_key(
        warehouse, warehouse.read(BARS), "modified_at", action.alias("action")
    )


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars that the vendor added, changed or removed in redelivered files."""
    old_landing = create_sandbox_landing(spark, data_dir, *feeds.PRICE_FEEDS)
    new_landing = create_sandbox_landing(
        spark, data_dir, *feeds.PRICE_FEEDS, delivery=LATER_FILES
    )
    return ingest.find_restatements(
        create_sandbox_warehouse(spark, data_dir), old_landing, new_landing
    )
