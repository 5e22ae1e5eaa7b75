"""Plan changes to stored bars outside regular loads: manual corrections and rollbacks of recalled files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.lineage import with_lock_state
from closebook.operators.sieve import sparse_join
from closebook.operators.skew import lookup_join
from closebook.schema import AMOUNT, AUDIT_COLUMNS, MEASURES
from closebook.scratch import materialize

# The columns that a load sets when it overwrites a bar.
OVERWRITTEN_COLUMNS = (*MEASURES, "file_id", *AUDIT_COLUMNS)


def validate_corrections(
    requests: DataFrame, bars: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the stored bar, the ``new`` measures and any rejection ``reason`` for each requested ``bar_id``."""
    measures = F.struct(*(F.col(name).cast(AMOUNT).alias(name) for name in MEASURES))
    corrections = materialize(
        requests.groupBy("bar_id").agg(
            F.max(measures).alias("new"), F.count("*").alias("requests")
        )
    )
    # Prefilter the bars; otherwise the left join below would shuffle all of them.
    requested_bars = sparse_join(bars, corrections.select("bar_id"), ["bar_id"], "semi")
    stored = with_lock_state(requested_bars, files, "bar_id")
    reason = """CASE WHEN trade_date IS NULL THEN 'unknown_bar' WHEN requests > 1 THEN 'repeated_bar'
                     WHEN is_locked THEN 'locked_bar' WHEN file_locked THEN 'locked_file' END"""
    return corrections.join(stored, "bar_id", "left").selectExpr(
        *bars.columns, "new", f"{reason} AS reason"
    )


def validate_recalls(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each requested ``file_id`` a ``status``: recalled, locked or unregistered."""
    status = "CASE is_locked WHEN false THEN 'recalled' WHEN true THEN 'locked' ELSE 'unregistered' END AS status"
    return (
        requests.select("file_id")
        .distinct()
        .join(files, "file_id", "left")
        .selectExpr("file_id", status)
    )


def find_writes_to_revert(
    bar_changes: DataFrame, recalled: DataFrame, all_recalled: DataFrame
) -> DataFrame:
    """Find the bars that a ``recalled`` file wrote to and whose latest writes all came from ``all_recalled`` files.

    ``new`` holds the values from before the first of those writes, and is null if that write inserted the bar.
    ``last_job`` is the job that made the last write. ``all_recalled`` includes earlier recalls, so reverting one
    bad file cannot restore values from another.
    """
    recalled_writes = lookup_join(
        bar_changes.filter("sign > 0"), recalled, "file_id", "bar_id", "semi"
    )
    history = sparse_join(
        bar_changes, recalled_writes.select("bar_id"), ["bar_id"], "semi"
    )
    recall_flags = all_recalled.selectExpr("file_id", "true AS is_recalled")
    history = lookup_join(
        history, recall_flags, "file_id", "bar_id", "left", hot_in=bar_changes
    )

    change_order = F.struct("version", "step", "sign")
    last_valid_write = F.max(
        F.when(F.expr("sign > 0 AND is_recalled IS NULL"), change_order)
    ).over(Window.partitionBy("bar_id"))
    to_revert = history.withColumn(
        "is_undone", F.coalesce(change_order > last_valid_write, F.lit(True))
    ).filter("is_undone")
    return to_revert.groupBy("bar_id").agg(
        F.min_by(
            F.when(F.col("sign") < 0, F.struct(*OVERWRITTEN_COLUMNS)), change_order
        ).alias("new"),
        F.max_by("job", change_order).alias("last_job"),
        F.max_by("symbol_id", change_order).alias("symbol_id"),
        F.max("trade_date").alias("trade_date"),
    )
