"""Jobs that manually override vendor data: correcting bars and rolling back bad files."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.operators.amendments import (
    OVERWRITTEN_COLUMNS,
    validate_corrections,
    validate_recalls,
    find_writes_to_revert,
)
from closebook.operators.catalog import build_file_records
from closebook.operators.merging import apply_incoming_values
from closebook.operators.sieve import sparse_join
from closebook.plans.upkeep import keeping_current
from closebook.schema import (
    AUDIT_COLUMNS,
    BACKED_OUT_BARS,
    BAR_CHANGES,
    BARS,
    DATA_FILES,
    HAND_CORRECTIONS,
    HAND_ENTRY_SOURCE,
    MEASURES,
    RECALLED_FILES,
)
from closebook.scratch import materialize, materialize_with_metrics
from closebook.sources.change import Change
from closebook.sources.warehouse import Warehouse

CORRECTION_REQUESTS = "last_correction_requests"
RECALL_REQUESTS = "last_recall_requests"
_BACK_OUT_JOB = "back_out_files"


def correct_bars(
    warehouse: Warehouse, requests: DataFrame, user: str, file_name: str | None = None
) -> DataFrame:
    """Update bars with the measures in ``requests``, matched on ``bar_id``, in one atomic transaction.

    The batch is registered as a locked file, by default ``<user>/corrections.csv``. Corrected bars are attributed to
    that file, so no load overwrites them. The bars and their previous files are flagged as altered, and
    ``hand_corrections`` records the old and new values. Duplicate requests and requests for unknown or locked bars
    are rejected, so reapplying a batch changes no bars.

    Returns each id's ``status`` and ``reason``, also stored as ``last_correction_requests``.
    """
    audit = replace(Audit.now(warehouse.spark), user=user)
    with warehouse.change("correct_bars", audit) as change, keeping_current(change):
        files = change.read(DATA_FILES, located=True)
        validated = materialize(
            validate_corrections(requests, change.read(BARS, located=True), files)
        )
        accepted = validated.filter("reason IS NULL")
        previous_files = files.filter("NOT is_altered").join(
            accepted.select("file_id").distinct(), "file_id", "semi"
        )
        change.update(
            DATA_FILES,
            materialize(previous_files.withColumn("is_altered", F.lit(True))),
        )

        file_id = _register_batch(change, file_name or f"{user}/corrections.csv")
        old_values = {f"old_{name}": F.col(name) for name in ("file_id", *MEASURES)}
        new_values = {f"new_{name}": F.col(f"new.{name}") for name in MEASURES}
        metadata = {
            "file_id": F.lit(file_id),
            "is_altered": F.lit(True),
            "is_locked": F.lit(True),
        }
        corrected = apply_incoming_values(
            audit.stamp(accepted.drop(*AUDIT_COLUMNS)).withColumns(
                old_values | new_values | metadata
            ),
            MEASURES,
        )
        change.update(BARS, corrected)
        change.log(HAND_CORRECTIONS, corrected)
        status_sql = "if(reason IS NULL, 'applied', 'refused') AS status"
        return change.publish(
            CORRECTION_REQUESTS, validated.selectExpr("bar_id", status_sql, "reason")
        )


def _register_batch(change: Change, file_name: str) -> int:
    file_id = change.reserve_ids("file_id", 1) + 1
    columns = {
        "file_id": file_id,
        "source_id": HAND_ENTRY_SOURCE,
        "file_name": file_name,
        "is_locked": True,
    }
    file_record = build_file_records(
        change.spark.range(1, numPartitions=1), change.audit
    )
    change.append(
        DATA_FILES,
        materialize(
            file_record.withColumns(
                {name: F.lit(value) for name, value in columns.items()}
            )
        ),
    )
    return file_id


def back_out_files(
    warehouse: Warehouse, files: DataFrame, audit: Audit | None = None
) -> DataFrame:
    """Roll back the bar changes made by ``files``, identified by ``file_id``, in one atomic transaction.

    Each bar's logged writes are reverted newest first, stopping at the first write from a file that was not recalled.
    A bar whose insert is reverted is deleted; the others have their earlier measures, file, user and timestamp
    restored. ``backed_out_bars`` records the bars as they were before the rollback. Symbols and file registrations
    are kept, and the job is idempotent. Locked and unregistered files are rejected.

    Returns each file's ``status``, also stored as ``last_recall_requests``.
    """
    with warehouse.change(_BACK_OUT_JOB, audit) as change, keeping_current(change):
        if not change.version.records_changes:
            raise ValueError(
                "Only recorded changes can be undone, and this warehouse records none."
            )
        validated = change.publish(
            RECALL_REQUESTS, validate_recalls(files, change.read(DATA_FILES))
        )
        recalled_files = validated.filter("status = 'recalled'").select("file_id")
        change.log(
            RECALLED_FILES,
            change.audit.stamp(
                recalled_files.join(change.read(RECALLED_FILES), "file_id", "anti")
            ),
        )
        bars = _find_bars_to_back_out(change, recalled_files)
        change.log(
            BACKED_OUT_BARS, bars.withColumn("version", F.lit(change.version.number))
        )
        change.amend(
            BARS,
            apply_incoming_values(bars.filter("new IS NOT NULL"), OVERWRITTEN_COLUMNS),
            removed=bars.filter("new IS NULL"),
        )
    return validated


def _find_bars_to_back_out(change: Change, recalled_files: DataFrame) -> DataFrame:
    writes_to_revert, metrics = materialize_with_metrics(
        find_writes_to_revert(
            change.read(BAR_CHANGES), recalled_files, change.read(RECALLED_FILES)
        ),
        days="collect_set(trade_date)",
        ranges=f"collect_set({BARS.ranges.number})",
    )
    existing_bars = change.read_days(
        BARS,
        list(map(date.fromisoformat, metrics["days"])),
        located=True,
        ranges=metrics["ranges"],
    )
    joined = sparse_join(
        existing_bars, writes_to_revert.select("bar_id", "new", "last_job"), ["bar_id"]
    )
    already_reverted = f"last_job = '{_BACK_OUT_JOB}' AND new <=> struct({', '.join(OVERWRITTEN_COLUMNS)})"
    outcome = F.expr("if(new IS NULL, 'removed', 'restored')")
    return materialize(
        joined.filter(f"NOT ({already_reverted})").withColumn("outcome", outcome)
    )
