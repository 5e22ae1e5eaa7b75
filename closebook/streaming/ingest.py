"""Streaming ingestion of vendor files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.plans.ingest import load_delivery, read_delivery
from closebook.sources.change import Change
from closebook.sources.feeds import DAILY_FILES, Feed
from closebook.sources.landing import Landing, LandingFolder
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import start_stream


def ingest_new_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    feed: Feed = DAILY_FILES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the feed's new and modified files: one batch, or until stopped if ``every`` is set (e.g. "1 minute").

    Each batch is one atomic transaction. The resulting bars do not depend on arrival order, since an earlier
    record never overwrites the bar from a later one.
    """
    return ingest_file_stream(
        warehouse, landing, feed, landing.watch(feed.folder), every
    )


def ingest_backlog(
    warehouse: Warehouse, landing: LandingFolder, feed: Feed = DAILY_FILES
) -> None:
    """Complete any interrupted batch, then keep ingesting until the folder has no new files."""
    query = ingest_new_files(warehouse, landing, feed, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def ingest_file_stream(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    file_events: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each file listed in a stream of ``path``, ``modified_at`` and ``size_bytes`` exactly once."""

    def write_batch(txn: Change, listing: DataFrame) -> None:
        if delivery := read_delivery(txn, landing, feed, listing):
            load_delivery(txn, delivery)

    return start_stream(
        warehouse, f"stream_ingest_{feed.name}", file_events, write_batch, every
    )
