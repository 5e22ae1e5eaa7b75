"""Maintenance jobs that validate, repair and compact warehouse tables."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.functions import paths
from closebook.operators import price_matches, quality, repairs
from closebook.operators.skew import lookup_join
from closebook.operators.symbol_merge import backfill_sources
from closebook.plans.upkeep import keeping_current
from closebook.schema import (
    BARS,
    DATA_FILES,
    DATA_TABLES,
    STAGE_MANUAL,
    STORED_TABLES,
    SYMBOLS,
    Table,
)
from closebook.scratch import materialize
from closebook.sources.change import Change
from closebook.sources.landing import LandingFolder
from closebook.sources.versions import STORED_IN, Tables, Version
from closebook.sources.warehouse import Warehouse

REMOVED_BARS = "removed_bars"
REPEATED_BARS = "repeated_bars"
SYMBOL_MERGES = "symbol_merges"
PRICE_MERGES = "price_merges"
COMPACTION = "last_compaction"

_REPAIRS_DONE = "repairs_done"
_REPAIRED_FROM = "repaired_from_version"


class IntegrityError(RuntimeError):
    """Raised for null or duplicate ids, orphaned foreign keys, or unexpectedly modified rows."""


def store_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    year: int | None = None,
    audit: Audit | None = None,
) -> Version:
    """Overwrite the bars table, or one ``year`` of it, partitioned by year and clustered by symbol, file and date."""
    with warehouse.change("store_bars", audit) as change:
        change.replace(BARS, bars, year)
    return warehouse.version


def compact(
    warehouse: Warehouse,
    table: Table,
    years: Collection[int] | None = None,
    audit: Audit | None = None,
) -> DataFrame:
    """Rewrite a table, or selected years of it, to merge the small files left by loads and restore clustering.

    Commits only if each year's row count and checksum are unchanged.
    Writes and returns ``last_compaction``: row and file counts per year, before and after.
    """
    if years is not None and not table.order_in_year:
        raise ValueError(f"{table.name} is not stored by year.")
    with warehouse.change(f"compact_{table.name}", audit) as change, keeping_current(
        change
    ):
        totals_before = _compute_control_totals(change, table, years, "before")
        change.compact(table, years)
        totals = totals_before.join(
            _compute_control_totals(change, table, years, "after"), "trade_year", "full"
        )
        report = change.publish(COMPACTION, totals)
        if mismatch := report.filter(
            "NOT (rows_before, hashes_before) <=> (rows_after, hashes_after)"
        ).first():
            raise IntegrityError(
                f"Compacting {table.name} would have altered its rows: {mismatch.asDict()}."
            )
    return report.drop("hashes_before", "hashes_after").orderBy("trade_year")


def _compute_control_totals(
    tables: Tables, table: Table, years: Collection[int] | None, suffix: str
) -> DataFrame:
    """Compute the row count, file count and checksum per year, using year 0 for tables not partitioned by year.

    ``xxhash64`` skips nulls, so each column's null indicator is hashed too.
    """
    # Spark would constant-fold a plain literal into the join on year, resulting in a nested loop join.
    year = (
        F.year("trade_date")
        if table.order_in_year
        else F.least(F.length(STORED_IN), F.lit(0))
    )
    row_hash = F.xxhash64(*table.columns, *map(F.isnull, table.columns)).cast(
        "decimal(28,0)"
    )
    grouped = tables.read(table, years, located=True).groupBy(
        year.alias("trade_year"), STORED_IN
    )
    file_totals = grouped.agg(
        F.count("*").alias("rows"),
        F.sum(row_hash).alias("hashes"),
        F.lit(1).alias("files"),
    )
    agg_exprs = (
        F.sum(name).alias(f"{name}_{suffix}") for name in ("rows", "files", "hashes")
    )
    return file_totals.groupBy("trade_year").agg(*agg_exprs)


def find_superseded_files(warehouse: Warehouse) -> DataFrame:
    """Return ``path`` and ``size_bytes`` of warehouse-managed Parquet files not referenced by the latest version.

    Deleting them while no job is running leaves current tables intact, but makes earlier versions unreadable.
    """
    warehouse.refresh()
    segments = (
        segment
        for table_segments in warehouse.version.segments.values()
        for segment in table_segments
    )
    partitions = pa.array(
        [path for segment in segments for path in segment.partitions], pa.string()
    )
    active_partitions = warehouse.spark.createDataFrame(
        pa.table({"folder": partitions})
    )
    all_files = (
        LandingFolder(warehouse.spark, warehouse.root)
        .list_files(["data"])
        .filter("path LIKE '%.parquet'")
    )
    unreferenced_files = all_files.join(
        active_partitions, paths.directory("path") == active_partitions.folder, "anti"
    )
    return unreferenced_files.select(
        F.concat(F.lit(f"{warehouse.root}/"), "path").alias("path"), "size_bytes"
    )


def backfill_symbol_source(
    warehouse: Warehouse,
    manual_rows: DataFrame | None = None,
    audit: Audit | None = None,
) -> Version:
    """Backfill missing symbol sources from each ticker's latest row in ``manual_rows`` or the staged manual lists."""
    with warehouse.change("backfill_symbol_source", audit) as change:
        _backfill_symbol_source(change, manual_rows)
    return warehouse.version


def deduplicate_bars(warehouse: Warehouse, audit: Audit | None = None) -> DataFrame:
    """Keep one bar per source, symbol and day, and move the duplicates to ``removed_bars``.

    Returns the deduplicated groups, which are also written to ``repeated_bars``.
    """
    with warehouse.change("deduplicate_bars", audit) as change:
        _deduplicate_bars(change)
    return warehouse.read(REPEATED_BARS)


def merge_unknown_symbols(
    warehouse: Warehouse, audit: Audit | None = None
) -> DataFrame:
    """Merge symbols on the unknown exchange into known listings when prices confirm the match, preserving all bars.

    Returns the merge decision for each unknown symbol, which is also written to ``symbol_merges``.
    """
    with warehouse.change("merge_unknown_symbols", audit) as change:
        _merge_unknown_symbols(change)
    return warehouse.read(SYMBOL_MERGES)


def merge_symbols_by_prices(
    warehouse: Warehouse, min_percent: int = 80, audit: Audit | None = None
) -> DataFrame:
    """Merge symbols on the unknown exchange into listings with matching closing prices, regardless of ticker.

    Reassigned bars keep their id, source and file. Symbols with tied matches are not merged. A vendor that keeps
    using its own ticker spelling recreates the symbol, so run this and ``deduplicate_bars`` after such loads.
    Returns the merge decision for each unknown symbol, which is also written to ``price_merges``.
    """
    with warehouse.change("merge_symbols_by_prices", audit) as change:
        symbols = change.read(SYMBOLS)
        bars = change.read(BARS)
        matches = price_matches.find_matching_histories(symbols, bars, min_percent)
        _apply_symbol_merges(
            change,
            change.publish(
                PRICE_MERGES, price_matches.select_merge_targets(symbols, bars, matches)
            ),
        )
    return warehouse.read(PRICE_MERGES)


def repair_warehouse(warehouse: Warehouse, audit: Audit | None = None) -> Version:
    """Backfill missing sources, merge unknown symbols, deduplicate bars, and verify the result.

    Each step commits a progress bookmark, so an interrupted run resumes at the first incomplete step.
    """
    warehouse.refresh()
    repair_steps = (_backfill_symbol_source, _merge_unknown_symbols, _deduplicate_bars)
    while (step_index := warehouse.version.bookmarks.get(_REPAIRS_DONE, 0)) < len(
        repair_steps
    ):
        with warehouse.change(
            repair_steps[step_index].__name__.strip("_"), audit
        ) as change:
            repair_steps[step_index](change)
            change.version.bookmarks.setdefault(
                _REPAIRED_FROM, warehouse.version.number
            )
            change.version.bookmarks[_REPAIRS_DONE] = step_index + 1
    with warehouse.change("verify_repairs", audit) as change:
        del change.version.bookmarks[_REPAIRS_DONE]
        pre_repair_snapshot = warehouse.as_of(
            change.version.bookmarks.pop(_REPAIRED_FROM)
        )
        deleted_symbols = pre_repair_snapshot.read(SYMBOLS).join(
            change.read(SYMBOLS), "symbol_id", "anti"
        )
        if (
            not change.read(BARS)
            .select("symbol_id")
            .distinct()
            .join(deleted_symbols, "symbol_id", "semi")
            .isEmpty()
        ):
            raise IntegrityError("Bars point to a symbol that was merged away.")
        if not quality.id_violations(change.read, (SYMBOLS, BARS)).isEmpty():
            raise IntegrityError("Symbols or bars have null or repeated ids.")
    return warehouse.version


def _backfill_symbol_source(
    change: Change, manual_rows: DataFrame | None = None
) -> None:
    manual_lists = change.read(STAGE_MANUAL) if manual_rows is None else manual_rows
    with keeping_current(change):
        change.update(
            SYMBOLS,
            materialize(
                backfill_sources(change.read(SYMBOLS, located=True), manual_lists)
            ),
        )


def _deduplicate_bars(change: Change) -> None:
    bars = change.read(BARS, located=True)
    groups = change.publish(
        REPEATED_BARS, repairs.repeated_bar_groups(bars, change.read(DATA_FILES))
    )
    duplicates = materialize(repairs.surplus_bars(bars, groups))
    change.append(Table(REMOVED_BARS, duplicates.drop(STORED_IN).schema), duplicates)
    with keeping_current(change):
        change.delete(BARS, duplicates)


def _merge_unknown_symbols(change: Change) -> None:
    decisions = change.publish(
        SYMBOL_MERGES,
        repairs.unknown_symbol_targets(change.read(SYMBOLS), change.read(BARS)),
    )
    _apply_symbol_merges(change, decisions)


def _apply_symbol_merges(change: Change, decisions: DataFrame) -> None:
    id_mapping = decisions.filter("target_id IS NOT NULL").select(
        "symbol_id", "target_id"
    )
    bars_to_remap = lookup_join(
        change.read(BARS, located=True), id_mapping, "symbol_id", spread_by="bar_id"
    )
    with keeping_current(change):
        change.update(
            BARS,
            materialize(
                bars_to_remap.drop("symbol_id").withColumnRenamed(
                    "target_id", "symbol_id"
                )
            ),
        )
        change.delete(SYMBOLS, id_mapping)


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Write null or duplicate ids to ``id_violations``. Write and return duplicate business keys as ``key_violations``."""
    with warehouse.change("check_keys") as change:
        change.publish(
            "id_violations", quality.id_violations(change.read, STORED_TABLES)
        )
        return change.publish(
            "key_violations", quality.find_duplicate_keys(change.read)
        )


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Write and return ``orphans``: orphaned foreign keys in the stored and staging tables."""
    with warehouse.change("check_foreign_keys") as change:
        return change.publish(
            "orphans", quality.find_orphaned_keys(change.read, DATA_TABLES)
        )


def check_bars(warehouse: Warehouse) -> DataFrame:
    """Write and return ``implausible_bars``: invalid bars with the violated rule and source file."""
    with warehouse.change("check_bars") as change:
        return change.publish(
            "implausible_bars",
            quality.implausible_bars(change.read(BARS), change.read(DATA_FILES)),
        )


def find_integrity_violations(
    warehouse: Warehouse, tables: Sequence[Table] = STORED_TABLES
) -> list[str]:
    """Return a message for each table with null or duplicate ids and each column with orphaned foreign keys."""
    invalid_ids = quality.id_violations(warehouse.read, tables).selectExpr(
        "table_name", "'null or repeated ids'"
    )
    orphans = quality.find_orphaned_keys(warehouse.read, tables).selectExpr(
        "table_name", "'unknown ' || column_name"
    )
    return [
        f"{table} has {violation}"
        for table, violation in sorted(invalid_ids.union(orphans).distinct().collect())
    ]


def assert_integrity(
    warehouse: Warehouse, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Raise ``IntegrityError`` if ``find_integrity_violations`` reports any violations."""
    if violations := find_integrity_violations(warehouse, tables):
        raise IntegrityError("; ".join(violations))
