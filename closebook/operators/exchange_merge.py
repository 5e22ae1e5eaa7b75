"""Upsert the vendor's list of exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import normalize_text
from closebook.operators.lineage import with_lock_state
from closebook.operators.merging import (
    MergeResult,
    apply_incoming_values,
    join_incoming,
    find_unmatched_rows,
)
from closebook.operators.relational import last_per_key
from closebook.schema import LINEAGE_COLUMNS

_TEXT_COLUMNS = ("description", "country", "currency", "suffix", "timezone")
_METRIC_COLUMNS = ("is_intraday", "last_trade", "advances", "declines")
_MERGE_KEY = ["exchange_code"]


def merge_exchanges(
    exchanges: DataFrame, incoming: DataFrame, files: DataFrame
) -> MergeResult:
    """Upsert the latest row per code, updating every exchange with that code unless one is from a locked file."""
    stored = exchanges.withColumn("exchange_code", normalize_text("code"))
    latest = (
        last_per_key(
            incoming.withColumn("exchange_code", normalize_text("code")),
            _MERGE_KEY,
            ["row_id"],
        )
        .withColumnRenamed("name", "description")
        .withColumns({name: F.trim(name) for name in ("code", *_TEXT_COLUMNS)})
    )
    unlocked = find_unmatched_rows(
        latest,
        with_lock_state(stored, files, "exchange_id").filter("file_locked"),
        _MERGE_KEY,
    )
    return MergeResult(
        inserts=find_unmatched_rows(latest, stored, _MERGE_KEY).withColumn(
            "wiki_url", F.lit(None).cast("string")
        ),
        updates=apply_incoming_values(
            join_incoming(stored, unlocked, _MERGE_KEY),
            [*_TEXT_COLUMNS, *_METRIC_COLUMNS, *LINEAGE_COLUMNS],
        ),
    )
