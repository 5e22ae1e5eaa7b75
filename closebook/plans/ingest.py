"""Incremental ingestion of vendor files from the landing folder into the warehouse.

Source files are never moved. The ``deliveries`` table tracks processed files and is committed in the same
transaction as their rows, so a rerun reads only new or modified files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.background import BackgroundExecutor
from closebook.filesystem import read_parquet
from closebook.functions import paths
from closebook.operators import restatements
from closebook.operators.catalog import build_file_records
from closebook.operators.relational import union_all
from closebook.operators.skew import lookup_join
from closebook.plans import loads
from closebook.plans.loads import Batch
from closebook.schema import DATA_FILES, DELIVERIES, MAX_TEXT_LENGTH, QUARANTINE
from closebook.scratch import materialize, materialize_with_metrics, scratch_scope
from closebook.sources.change import Change
from closebook.sources.feeds import PRICE_FEEDS, REFUSED, TEXT_FEEDS, UNREAD, Feed
from closebook.sources.landing import Landing
from closebook.sources.versions import Tables, Version
from closebook.sources.warehouse import Warehouse

LOAD_BY_STAGE = {
    load.stage.name: load
    for load in (
        loads.LOAD_EXCHANGES,
        loads.LOAD_DAILY_SYMBOLS,
        loads.LOAD_MANUAL_SYMBOLS,
        loads.LOAD_EOD_DAILY,
        loads.LOAD_TICKER_FILES,
        loads.LOAD_CRYPTO_FILES,
    )
}
# The layout is part of the delivery key, so a skipped file is ingested once a routing rule matches it.
_DELIVERY_COLUMNS = ["feed", "path", "modified_at", "layout"]
_ARRIVAL_ORDER = ("modified_at", "path", "member", "member_no")


class Delivery(NamedTuple):
    """A feed's new ``files``, their ``records`` as returned by ``Feed.read``, and the maximum line number."""

    feed: Feed
    files: DataFrame
    records: DataFrame
    longest_file: int


def stage_feed(
    warehouse: Warehouse, landing: Landing, feed: Feed, audit: Audit | None = None
) -> Version:
    """Register and validate the feed's new files, and append their records to its staging table."""
    with warehouse.change(f"stage_{feed.name}", audit) as change:
        if delivery := read_delivery(
            change, landing, feed, landing.list_files([feed.folder])
        ):
            change.append(feed.stage, _prepare_batch(change, delivery).rows)
    return warehouse.version


def ingest_feed(
    warehouse: Warehouse, landing: Landing, feed: Feed, audit: Audit | None = None
) -> Version:
    """Register, validate and merge the feed's new files in a single transaction."""
    with warehouse.change(f"ingest_{feed.name}", audit) as change:
        if delivery := read_delivery(
            change, landing, feed, landing.list_files([feed.folder])
        ):
            load_delivery(change, delivery)
    return warehouse.version


def read_delivery(
    tables: Tables, landing: Landing, feed: Feed, listing: DataFrame
) -> Delivery | None:
    """Read and validate the feed's unprocessed files in ``listing``. Return None if there are none."""
    processed = tables.read(DELIVERIES).filter(
        (F.col("feed") == feed.name) & F.isnull("member")
    )
    pending = feed.route(listing).join(processed, _DELIVERY_COLUMNS, "left_anti")
    files, metrics = materialize_with_metrics(pending, files="count(*)")
    if not metrics["files"]:
        return None
    records = feed.read(landing, files)
    return Delivery(feed, files, records, records.agg(F.max("line_no")).first()[0] or 0)


def load_delivery(change: Change, delivery: Delivery) -> None:
    """Register a delivery's files and merge its valid records within the given transaction."""
    LOAD_BY_STAGE[delivery.feed.stage.name].apply(
        change, _prepare_batch(change, delivery)
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Filter ``Feed.read`` output to valid data records, excluding file-level metadata rows."""
    return records.filter("reason IS NULL AND line_no > 0")


def _prepare_batch(change: Change, delivery: Delivery) -> Batch:
    """Register and log the files, quarantine invalid records, and return the valid ones as a staged batch."""
    feed, pending, records, id_block_size = delivery
    is_first_delivery = not change.segments(DELIVERIES)
    rejects = records.filter("reason IS NOT NULL")
    rejected_files = pending.filter(F.col("layout") == REFUSED).withColumn(
        "reason", F.lit("long_path")
    )
    rejects = rejects.withColumn("line_no", F.expr("nullif(line_no, 0)")).unionByName(
        rejected_files, allowMissingColumns=True
    )
    change.log(QUARANTINE, change.audit.stamp(rejects))

    opened_files = records.filter("line_no = 0").select(
        *pending.columns, "member_no", "member", "reason"
    )
    first_file_id = change.last_id("file_id") + 1
    files = _register_files(change, feed, opened_files)
    file_count = change.last_id("file_id") + 1 - first_file_id
    file_ids = files.select("path", "member_no", "file_id")
    _log_deliveries(
        change, pending, opened_files.join(file_ids, ["path", "member_no"], "left")
    )

    # File ids are assigned in arrival order. Reserving a block of row ids per file preserves that order for
    # the records without a sort.
    row_id_offset = change.reserve_ids("row_id", file_count * id_block_size)
    valid_records = lookup_join(
        filter_valid_records(records), file_ids, ["path", "member_no"], "line_no"
    )
    rows = valid_records.selectExpr(
        "*",
        f"{row_id_offset}L + (file_id - {first_file_id}L) * {id_block_size}L + line_no AS row_id",
        f"{feed.source_id}L AS source_id",
    )
    return Batch(
        rows=change.audit.stamp(rows).selectExpr(*feed.stage.columns),
        # Landing paths are relative. Prepend a slash so that loads parse the top-level folder like any other.
        files=files.selectExpr("file_id", "concat('/', file_name) AS file_name"),
        first_delivery=is_first_delivery,
    )


def _register_files(change: Change, feed: Feed, opened_files: DataFrame) -> DataFrame:
    """Register each opened file or, for an archive, each member under the archive's stem."""
    file_name = (
        F.concat_ws("/", paths.stem("path"), "member")
        if feed.is_archived
        else F.col("path")
    )
    data_files = (
        opened_files.filter("member IS NOT NULL") if feed.is_archived else opened_files
    )
    metadata = data_files.select(
        *_ARRIVAL_ORDER,
        file_name.alias("file_name"),
        F.lit(feed.source_id).alias("source_id"),
    )
    return change.insert(
        DATA_FILES, build_file_records(metadata, change.audit), _ARRIVAL_ORDER
    )


def _log_deliveries(
    change: Change, pending: DataFrame, opened_files: DataFrame
) -> None:
    status_sql = f"CASE WHEN reason IS NOT NULL THEN 'unreadable' WHEN length(path) > {MAX_TEXT_LENGTH} THEN 'long_path'"
    read_files = opened_files.withColumn(
        "status", F.expr(f"{status_sql} ELSE 'read' END")
    )
    skipped_files = pending.filter(F.col("layout").isin(*UNREAD)).withColumn(
        "status", F.col("layout")
    )
    change.log(
        DELIVERIES,
        change.audit.stamp(
            read_files.unionByName(skipped_files, allowMissingColumns=True)
        ),
    )


def validate_files(
    landing: Landing, error_folder: str, feeds: Sequence[Feed] = TEXT_FEEDS
) -> DataFrame:
    """Validate a delivery without loading it. Write rejects to a new ``error_folder``, partitioned by feed."""
    listing = landing.list_files([feed.folder for feed in feeds])
    with scratch_scope(listing.sparkSession), BackgroundExecutor(
        listing.sparkSession
    ) as background:
        listing = materialize(listing)
        futures = [
            background.start(feed.read, landing, feed.route(listing)) for feed in feeds
        ]
        records = (
            future.result().select("path", "line_no", "reason", "line", "feed")
            for future in futures
        )
        rejects = union_all(records).filter("reason IS NOT NULL")
        rejects.write.partitionBy("feed").parquet(error_folder)
    return read_parquet(listing.sparkSession, rejects.schema, [error_folder])


def find_restatements(
    warehouse: Warehouse,
    old: Landing,
    new: Landing,
    feeds: Sequence[Feed] = PRICE_FEEDS,
) -> DataFrame:
    """Compare the price files present in both deliveries. Write and return ``vendor_restatements``."""

    def read_quotes(landing: Landing, listing: DataFrame, feed: Feed) -> DataFrame:
        return restatements.quoted_bars(
            filter_valid_records(feed.read(landing, feed.route(listing))), feed.stage
        )

    with warehouse.change("find_restatements") as change:
        listings = [
            materialize(landing.list_files([feed.folder for feed in feeds]))
            for landing in (old, new)
        ]
        futures_by_landing = [
            [
                change.background.start(
                    read_quotes, landing, listing.join(other, "path", "semi"), feed
                )
                for feed in feeds
            ]
            for landing, listing, other in zip((old, new), listings, reversed(listings))
        ]
        versions = (
            union_all(future.result() for future in futures)
            for futures in futures_by_landing
        )
        return change.publish(
            "vendor_restatements", restatements.restatements(*versions)
        )
