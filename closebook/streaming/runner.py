"""Write a stream to a warehouse with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.session import tuned_for_bars
from closebook.sources.change import Change
from closebook.sources.warehouse import Warehouse

BatchWriter = Callable[[Change, DataFrame], None]


def commit_batch_once(
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Commit a micro-batch's writes and its id atomically, so replaying it after a restart is a no-op."""
    warehouse.refresh()
    if batch_id <= warehouse.version.bookmarks.get(name, -1):
        return
    # Micro-batches run in the stream's cloned session, where the transaction's settings don't apply.
    with tuned_for_bars(batch_df.sparkSession), warehouse.change(name) as txn:
        write_batch(txn, batch_df)
        txn.version.bookmarks[name] = batch_id


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Process new data since the last run and stop, or keep running if ``trigger_interval`` (e.g. "1 minute") is set.

    The checkpoint is stored inside the warehouse because the two must stay consistent with each other.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: commit_batch_once(
                warehouse, name, write_batch, batch_df, batch_id
            )
        )
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
