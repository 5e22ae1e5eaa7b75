"""Catalog-driven ingestion: adding or moving a feed only requires a row in the source catalog.

A source is ingested if it has a ``data_dir``, relative to the landing folder. Its ``stage_table`` determines which
file types to look for, and rejected records go to its ``error_dir``, either a URI or relative to the landing folder.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.filesystem import Location
from closebook.operators.relational import any_of
from closebook.plans.routines import ingest_all
from closebook.schema import (
    AUDIT_COLUMNS,
    MAX_TEXT_LENGTH,
    QUARANTINE,
    SOURCES,
    STAGING_TABLES,
)
from closebook.scratch import materialize, scratch_scope
from closebook.sources.feeds import FEEDS, Feed
from closebook.sources.landing import LandingFolder
from closebook.sources.warehouse import Warehouse

FINDINGS = "catalog_findings"
_REJECTS_BOOKMARK = "rejects_copied_through"
_UNSAFE_PATH_PATTERN = r"^[\\/]*$|^[\\/]|:|(^|[\\/])\.\.?([\\/]|$)"


def ingest_catalog(
    warehouse: Warehouse, landing: LandingFolder, audit: Audit | None = None
) -> DataFrame:
    """Ingest new files from every source, using one transaction per file type and source.

    Sources without a dedicated ``error_dir`` are assigned one first. Each commit's rejects are copied there once.
    Writes and returns ``catalog_findings``, which lists what was not loaded: sources flagged ``unknown_stage_table``
    or ``bad_data_dir``, and files flagged ``stray_file`` or ``long_path``.
    """
    _assign_error_dirs(warehouse, audit)
    sources = _with_findings(warehouse.read(SOURCES))
    valid_sources = (
        sources.filter("data_dir IS NOT NULL AND finding IS NULL")
        .orderBy("source_id")
        .collect()
    )
    feeds = build_feeds(valid_sources)
    error_dirs = {
        source.source_id: _error_location(landing, source.error_dir)
        for source in valid_sources
    }
    with scratch_scope(warehouse.spark):
        listing = materialize(landing.list_files())
        ingest_all(warehouse, landing, audit, feeds, listing)
        _copy_rejects(
            warehouse,
            {f"ingest_{feed.name}": error_dirs[feed.source_id] for feed in feeds},
        )
        with warehouse.change("report_on_catalog", audit) as change:
            change.version.bookmarks[_REJECTS_BOOKMARK] = change.version.number
            files = _build_file_findings(
                listing,
                feeds,
                [_normalize_path(source.error_dir) for source in valid_sources],
            )
            findings = files.unionByName(
                sources.select("source_id", "finding"), allowMissingColumns=True
            )
            return change.publish(FINDINGS, findings.filter("finding IS NOT NULL"))


def build_feeds(sources: Sequence[Row]) -> list[Feed]:
    """Build a feed for each file type and source that share a staging table, in dependency order."""
    return [
        replace(
            template,
            name=(
                template.name
                if source.source_id == template.source_id
                else f"{template.name}_{source.source_id}"
            ),
            folder=_normalize_path(source.data_dir),
            source_id=source.source_id,
            refuses_long_paths=True,
        )
        for template in FEEDS
        for source in sources
        if source.stage_table == template.stage.name
    ]


def _normalize_path(folder: str) -> str:
    return re.sub(r"[\\/]+", "/", folder).rstrip("/")


def _error_location(landing: LandingFolder, folder: str) -> Location:
    if "://" in folder:
        return Location(landing.spark, folder)
    if re.search(_UNSAFE_PATH_PATTERN, folder):
        raise ValueError(
            f"The error folder {folder!r} is neither a URI nor below the landing folder."
        )
    return Location(landing.spark, landing.root) / _normalize_path(folder)


def _assign_error_dirs(warehouse: Warehouse, audit: Audit | None) -> None:
    """Assign each source its own error directory. If one is shared, the lowest ``source_id`` keeps it."""
    warehouse.refresh()
    owner_id = F.min("source_id").over(Window.partitionBy("error_dir"))
    sources = (
        warehouse.read(SOURCES)
        .filter("data_dir IS NOT NULL")
        .withColumn("owner", owner_id)
    )
    unassigned = sources.filter("error_dir IS NULL OR owner != source_id").drop(
        *AUDIT_COLUMNS
    )
    if not unassigned.isEmpty():
        with warehouse.change("assign_error_dirs", audit) as change:
            assigned = unassigned.withColumn(
                "error_dir", F.expr("'errors/' || source_id")
            )
            change.update(SOURCES, materialize(change.audit.stamp(assigned)))


def _with_findings(sources: DataFrame) -> DataFrame:
    is_known = F.col("stage_table").isin([stage.name for stage in STAGING_TABLES])
    is_unknown = F.coalesce(~is_known, F.isnotnull("data_dir"))
    finding = F.when(is_unknown, "unknown_stage_table").when(
        F.col("data_dir").rlike(_UNSAFE_PATH_PATTERN), "bad_data_dir"
    )
    return sources.select(
        "source_id", "stage_table", "data_dir", "error_dir", finding.alias("finding")
    )


def _build_file_findings(
    listing: DataFrame, feeds: Sequence[Feed], error_dirs: Sequence[str]
) -> DataFrame:
    path = F.col("path")
    in_error_dir = any_of(
        [F.lit(False), *(path.startswith(f"{folder}/") for folder in error_dirs)]
    )
    source_id = F.coalesce(
        *(F.when(feed.owns(path), feed.source_id) for feed in feeds),
        F.lit(None).cast("bigint"),
    )
    finding = F.when(F.isnull("source_id"), "stray_file").when(
        F.length(path) > MAX_TEXT_LENGTH, "long_path"
    )
    return (
        listing.filter(~in_error_dir)
        .withColumn("source_id", source_id)
        .select(finding.alias("finding"), "source_id", path)
    )


def _copy_rejects(warehouse: Warehouse, error_dir_by_job: dict[str, Location]) -> None:
    """Copy each ingest's quarantined rows to its error directory, including interrupted runs. Each copy is atomic."""
    for version in warehouse.history(
        after=warehouse.version.bookmarks.get(_REJECTS_BOOKMARK, 0)
    ):
        if version.job not in error_dir_by_job:
            continue
        folder = error_dir_by_job[version.job]
        snapshot = warehouse.as_of(version.number)
        target = folder / f"version={version.number}"
        prev_segments = warehouse.as_of(version.number - 1).segments(QUARANTINE)
        if snapshot.segments(QUARANTINE) != prev_segments and not target.exists():
            temp_dir = folder / f"_draft-{uuid.uuid4().hex}"
            snapshot.read_added(QUARANTINE, prev_segments).write.parquet(str(temp_dir))
            temp_dir.rename(target)
