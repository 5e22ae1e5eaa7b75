"""Validate and quarantine batches that are supplied by a caller rather than a feed."""

from pyspark.sql import DataFrame

from closebook.audit import Audit
from closebook.operators.quality import with_rejection_reason
from closebook.schema import DATA_FILES, SOURCES, Table
from closebook.scratch import materialize_with_metrics
from closebook.sources.change import Change
from closebook.sources.versions import INSERTED, Version
from closebook.sources.warehouse import Warehouse


def admit_batch(
    warehouse: Warehouse, stage: Table, rows: DataFrame, audit: Audit | None = None
) -> Version:
    """Append the valid ``rows`` unchanged to a staging table and quarantine the rest, in one transaction.

    A ``row_id`` that is already staged counts as a duplicate. So does one at or below the nightly run's bookmark,
    since that run would never load the row.
    """
    with warehouse.change(f"admit_{stage.name}", audit) as change:
        used_ids = change.read(stage).select("row_id")
        if (bookmark := change.version.bookmarks.get(stage.name)) is not None:
            used_ids = used_ids.union(
                rows.select("row_id").filter(f"row_id <= {bookmark}L")
            )
        change.append(stage, quarantine_invalid_rows(change, stage, rows, used_ids))
    return warehouse.version


def quarantine_invalid_rows(
    change: Change, stage: Table, rows: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``with_rejection_reason``.

    Rejected rows are written in full to ``stage.refused``, along with their rejection reason.
    """
    validated = with_rejection_reason(
        rows, stage, change.read(SOURCES), change.read(DATA_FILES), used_ids
    )
    validated, metrics = materialize_with_metrics(
        validated, refused="count(reason)", highest="max(if(reason IS NULL, row_id, 0))"
    )
    change.count(stage.refused, INSERTED, metrics["refused"])
    if metrics["refused"]:
        change.log(stage.refused, validated.filter("reason IS NOT NULL"))
    change.reserve_ids(
        "row_id", max((metrics["highest"] or 0) - change.last_id("row_id"), 0)
    )
    return validated.filter("reason IS NULL").drop("reason")
