"""Multi-table writes that are committed as a single transaction."""

import copy
import itertools
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.audit import Audit
from closebook.background import BackgroundExecutor
from closebook.filesystem import decode_uri, read_parquet
from closebook.operators.numbering import number_rows
from closebook.operators.relational import null_safe_join, union_all
from closebook.operators.sieve import sift, sift_out
from closebook.schema import CHANGE_LOGS, DATA_TABLES, DECLARED_TABLES, Table
from closebook.scratch import observe
from closebook.sources.versions import (
    ACTION_FOLDER,
    DELETED,
    INSERTED,
    KEPT,
    RANGE_FOLDER,
    STORED_IN,
    UPDATED,
    YEAR_FOLDER,
    Segment,
    Tables,
    Version,
)

_GENERATED_ID_COLUMNS = ("file_id", "exchange_id", "symbol_id", "bar_id", "row_id")
# Broadcast changed ids directly up to this limit. Above it, broadcast only a bounded-size filter.
_MAX_BROADCAST_IDS = 100_000
# Rebalance change log entries into fewer files up to this many changed rows. Larger changes don't justify a shuffle.
_MAX_GATHERED_CHANGES = 50_000

# Controls how a partitioned table's rows are distributed across write tasks.
PartitionStrategy = Callable[[Table, DataFrame], DataFrame]


class Change(Tables):
    """The uncommitted changes that form the next warehouse version.

    Changes to stored rows are copy-on-write: affected partitions are rewritten in full and the rest are untouched.
    If change logging is enabled, inserts and id-based updates and deletes also log the affected bars and symbols.

    Writes are asynchronous. Reading a table waits for this transaction's pending writes to it and includes them.
    Other steps may also run on the ``background`` executor, provided no two of them write to the same table.
    """

    def __init__(
        self, base: Tables, job: str, audit: Audit, background: BackgroundExecutor
    ):
        version = copy.deepcopy(base.version)
        version.number += 1
        version.job, version.user, version.at, version.counts = (
            job,
            audit.user,
            audit.at.isoformat(),
            {},
        )
        super().__init__(base.spark, base.root, version)
        self.audit = audit
        self.background = background
        self._lock = threading.Lock()
        self._ids_lock = threading.Lock()
        self._writing: dict[str, list[Future[list[Segment]]]] = {}
        self._steps = itertools.count(1)

    def finish(self) -> Version:
        """Wait for all pending writes and return the new version. Raise if any write failed."""
        for table_name in list(self._writing):
            self._wait_for(table_name)
        return self.version

    def segments(
        self, table: Table, years: Collection[int] | None = None
    ) -> list[Segment]:
        self._wait_for(table.name)
        return super().segments(table, years)

    def declare(self, table: Table) -> None:
        """Register the table's schema so that the table exists even when empty."""
        self.version.schemas[table.name] = table.schema.jsonValue()
        self.version.segments.setdefault(table.name, [])

    def link(self, table: Table, path: str) -> None:
        """Add the Parquet file or folder at a fully qualified ``path`` to a table without copying it."""
        self.declare(table)
        self._bypass_log(table)
        if read_parquet(self.spark, table.schema, [path]).inputFiles():
            self.version.segments[table.name].append(Segment(path))

    def last_id(self, column: str) -> int:
        """Return the highest id ever used or referenced, so that new rows never match orphaned references.

        This high-water mark is computed by scanning the tables once, then carried forward between versions.
        """
        self._remember_ids()
        return self.version.last_ids[column]

    def reserve_ids(self, column: str, count: int) -> int:
        """Reserve ``count`` ids and return the id just before the reserved range."""
        previous_id = self.last_id(column)
        self.version.last_ids[column] = previous_id + count
        return previous_id

    def count(self, table: Table, action: str, rows: int) -> None:
        """Increment the version's changed-row count for a table and action."""
        counts = self.version.counts.setdefault(table.name, {})
        counts[action] = counts.get(action, 0) + rows

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without assigning ids. Any new ids in them must come from ``reserve_ids``."""
        self._bypass_log(table)
        self._write(table, {INSERTED: rows}, _rebalance_by_partition)

    def log(self, table: Table, rows: DataFrame) -> None:
        """Rebalance and append sparsely partitioned rows, to avoid writing one small file per task."""
        self.append(table, rows.select(*table.columns).hint("rebalance"))

    def insert(
        self, table: Table, rows: DataFrame, id_order: Sequence[Column | str]
    ) -> DataFrame:
        """Insert rows with sequential ids assigned in ``id_order``, and return the rows with their ids."""
        numbered_df, row_count = number_rows(
            rows, table.id_column, id_order, after=self.last_id(table.id_column)
        )
        self.reserve_ids(table.id_column, row_count)
        self.count(table, INSERTED, row_count)
        if row_count:
            self._write(table, {INSERTED: numbered_df}, _rebalance_by_partition)
            self._record(table, [(INSERTED, 1, numbered_df)], row_count)
        return numbered_df

    def update(self, table: Table, rows: DataFrame) -> None:
        """Update stored rows by id. Including ``STORED_IN`` in ``rows`` avoids a scan to locate them."""
        self._change_by_id(table, {UPDATED: rows})

    def delete(self, table: Table, rows: DataFrame) -> None:
        """Delete stored rows by id. Including ``STORED_IN`` in ``rows`` avoids a scan to locate them."""
        self._change_by_id(table, {DELETED: rows})

    def amend(self, table: Table, rows: DataFrame, removed: DataFrame) -> None:
        """Update ``rows`` and delete ``removed``, rewriting each affected partition only once."""
        self._change_by_id(table, {UPDATED: rows, DELETED: removed})

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        days: Collection[date] | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows that match on ``key``, limited to ``days`` if given."""
        self.supersede(table, rows.select(*key), rows, days)

    def supersede(
        self,
        table: Table,
        keys: DataFrame,
        rows: DataFrame,
        days: Collection[date] | None = None,
        ranges: Collection[int] | None = None,
    ) -> None:
        """Delete all stored rows that match ``keys``, limited to ``days`` if given, and append ``rows``.

        Pass the id ``ranges`` that contain the keys to prune the other partitions from the scan.
        """
        self._bypass_log(table)
        options = {"located": True, "ranges": ranges}
        existing_df = (
            self.read(table, **options)
            if days is None
            else self.read_days(table, days, **options)
        )
        join_key, key_count = keys.columns, keys.count()
        candidates_df, _, lookup_df = sift(existing_df, keys, join_key, key_count)
        if affected_segments := self._take_out(
            table,
            _count_rows_per_partition(
                null_safe_join(candidates_df, lookup_df, join_key, "semi")
            ),
        ):
            existing_df = self._scan(table, affected_segments)
            candidates_df, unmatched_df, lookup_df = sift_out(
                existing_df, keys, join_key, key_count
            )
            retained_df = null_safe_join(candidates_df, lookup_df, join_key, "anti")
            is_sorted = all(segment.action for segment in affected_segments)
            if is_sorted and candidates_df is not existing_df:
                retained_df = _repartition_after_join(table, retained_df)
            self._write(
                table,
                {KEPT: unmatched_df.unionByName(retained_df)},
                _keep_partitioning if is_sorted else _rebalance_by_partition,
            )
        self._write(table, {UPDATED: rows}, _rebalance_by_partition)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        year: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, or overwrite one ``year`` and leave other years' files untouched.

        Set ``arranged`` to skip the shuffle when each task already holds only a few table partitions.
        """
        self._bypass_log(table)
        if self.segments(table):
            self._remember_ids()
        parts = {INSERTED: rows}
        if year is not None:
            in_year = F.col("trade_date").between(date(year, 1, 1), date(year, 12, 31))
            adopted_df = self._scan(
                table,
                [segment for segment in self.segments(table) if not segment.action],
            )
            parts = {INSERTED: rows.filter(in_year), KEPT: adopted_df.filter(~in_year)}
        self._write_afresh(
            table,
            parts,
            None if year is None else [year],
            _keep_partitioning if arranged else _cluster_by_sort_order,
        )
        if table in DATA_TABLES and (last_ids := self.version.last_ids):
            # The new rows have their own ids, and the ids of deleted rows must never be reused.
            self.version.last_ids = {
                name: max(last_ids[name], max_id)
                for name, max_id in self._highest_ids([table]).items()
            }

    def publish(
        self, name: str, rows: DataFrame, order_in_year: Sequence[str] = ()
    ) -> DataFrame:
        """Save a report as a table, overwriting any previous contents, and return the saved table."""
        if name in DECLARED_TABLES:
            raise ValueError(f"{name} is one of the warehouse's own tables.")
        table = Table(name, rows.schema, tuple(order_in_year))
        self._unlist(table, self.segments(table))
        self.append(table, rows)
        return self.read(name)

    def compact(self, table: Table, years: Collection[int] | None = None) -> None:
        """Compact the whole table, or only the segments that may contain one of ``years``."""
        df = self._scan(table, self.segments(table, years))
        self._write_afresh(
            table,
            {KEPT: df if _partition_columns(table) else df.hint("rebalance")},
            years,
            _cluster_by_sort_order,
        )

    def _change_by_id(self, table: Table, parts: Mapping[str, DataFrame]) -> None:
        partition_counts = sum(
            (self._locate(table, df, action) for action, df in parts.items()), Counter()
        )
        if not partition_counts:
            return
        affected_segments = self._take_out(table, partition_counts)
        existing_df = self._scan(table, affected_segments)
        join_key = [table.id_column]

        def get_preimage(rows: DataFrame) -> DataFrame:
            candidates_df, _, ids_df = sift(
                existing_df,
                rows.select(*join_key),
                join_key,
                partition_counts.total(),
                _MAX_BROADCAST_IDS,
            )
            return candidates_df.join(ids_df, join_key, "semi")

        changed_ids_df = union_all(df.select(*join_key) for df in parts.values())
        candidates_df, unmatched_df, ids_df = sift_out(
            existing_df,
            changed_ids_df,
            join_key,
            partition_counts.total(),
            _MAX_BROADCAST_IDS,
        )
        retained_df = candidates_df.join(ids_df, join_key, "anti")
        # Adopted (externally written) files are unsorted.
        is_sorted = all(segment.action for segment in affected_segments)
        if is_sorted and candidates_df is not existing_df:
            retained_df = _repartition_after_join(table, retained_df)
        self._write(
            table,
            {KEPT: unmatched_df.unionByName(retained_df)},
            _keep_partitioning if is_sorted else _rebalance_by_partition,
        )
        images = [(action, -1, get_preimage(df)) for action, df in parts.items()]
        if UPDATED in parts:
            self._write(table, {UPDATED: parts[UPDATED]}, _rebalance_by_partition)
            images.append((UPDATED, 1, parts[UPDATED]))
        self._record(table, images, partition_counts.total())

    def _locate(self, table: Table, rows: DataFrame, action: str) -> Counter[str]:
        """Count stored rows matching the ids in ``rows`` per partition, and record the total under ``action``."""
        if STORED_IN not in rows.columns:
            rows = self.read(table, located=True).join(
                rows.select(table.id_column), table.id_column, "semi"
            )
        partition_counts = _count_rows_per_partition(rows)
        self.count(table, action, partition_counts.total())
        return partition_counts

    def _record(
        self, table: Table, images: Iterable[tuple[str, int, DataFrame]], row_count: int
    ) -> None:
        """Write one step's row images to the change log, each tagged with its action and sign."""
        if not self.version.records_changes or table.name not in CHANGE_LOGS:
            return
        step_exprs = f"{self.version.number} AS version", f"{next(self._steps)} AS step"
        changes_df = union_all(
            _cast_to_table_schema(table, df).selectExpr(
                "*", *step_exprs, f"'{action}' AS action", f"{sign} AS sign"
            )
            for action, sign, df in images
        )
        write = self.log if row_count <= _MAX_GATHERED_CHANGES else self.append
        write(
            CHANGE_LOGS[table.name],
            changes_df.withColumn("job", F.lit(self.version.job)),
        )

    def _bypass_log(self, table: Table) -> None:
        if table.name in CHANGE_LOGS:
            self.version.unlogged[table.name] = self.version.number

    def _take_out(self, table: Table, folders: Collection[str]) -> list[Segment]:
        """Unregister and return the partitions stored in ``folders``. Adopted data counts as one partition."""
        if table in DATA_TABLES:
            self._remember_ids()
        segments = {
            self._absolute(segment.path): segment for segment in self.segments(table)
        }
        removed_ranges = defaultdict(set)
        for folder in map(decode_uri, folders):
            path, _, range_no = folder.partition(f"/{RANGE_FOLDER}=")
            if not folder.startswith(self._absolute("data/")) and not all(
                segment.action for segment in segments.values()
            ):
                removed_ranges |= {
                    adopted_path: set()
                    for adopted_path, segment in segments.items()
                    if not segment.action
                }
            elif path in segments and (
                not range_no or segments[path].has_range(int(range_no))
            ):
                removed_ranges[path].update([int(range_no)] if range_no else [])
            else:
                raise ValueError(
                    f"{folder} is no longer part of {table.name}. Read the rows again."
                )
        self.version.segments[table.name] = [
            (
                segment.within(segment.ranges - removed_ranges[path])
                if path in removed_ranges
                else segment
            )
            for path, segment in segments.items()
            if path not in removed_ranges or segment.ranges - removed_ranges[path]
        ]
        return [
            segments[path].within(ranges) for path, ranges in removed_ranges.items()
        ]

    def _write_afresh(
        self,
        table: Table,
        parts: Mapping[str, DataFrame],
        years: Collection[int] | None,
        strategy: PartitionStrategy,
    ) -> None:
        self._unlist(table, self.segments(table, years))
        self._write(table, parts, strategy)

    def _write(
        self, table: Table, parts: Mapping[str, DataFrame], strategy: PartitionStrategy
    ) -> None:
        """Write each action's rows separately, so that later corrections to new rows don't rewrite old ones."""
        self.declare(table)
        for action, df in parts.items():
            future = self.background.start(
                self._save, table, _cast_to_table_schema(table, df), action, strategy
            )
            self._writing.setdefault(table.name, []).append(future)

    def _save(
        self, table: Table, rows: DataFrame, action: str, strategy: PartitionStrategy
    ) -> list[Segment]:
        """Write rows and return the new segments. Writes are always partitioned so empty input creates no files."""
        output_dir = f"data/{table.name}/{uuid.uuid4().hex}"
        partition_columns = _partition_columns(table)
        path = f"{output_dir}/{ACTION_FOLDER}={action}"
        if not partition_columns:
            rows, get_metrics = observe(
                rows.withColumn(ACTION_FOLDER, F.lit(action)), written="count(*)"
            )
            rows.write.partitionBy(ACTION_FOLDER).parquet(self._absolute(output_dir))
            return [Segment(path, action)] if get_metrics()["written"] else []

        rows = strategy(table, rows.withColumns(partition_columns))
        stats_columns = (YEAR_FOLDER, RANGE_FOLDER, "source_id", "trade_date")
        year_expr, range_expr, source_expr, date_expr = (
            name if name in rows.columns else "int(NULL)" for name in stats_columns
        )
        parts_expr = f"collect_set(array({year_expr}, {range_expr}, {source_expr}))"
        rows, get_metrics = observe(
            rows, parts=parts_expr, first=f"min({date_expr})", last=f"max({date_expr})"
        )
        # Adding a constant partition column would make Spark replace this sort with its own.
        rows.sortWithinPartitions(*_sort_columns(table)).write.partitionBy(
            *partition_columns
        ).parquet(self._absolute(path))
        return _build_segments(Segment(path, action), **get_metrics())

    def _wait_for(self, table_name: str) -> None:
        for future in list(self._writing.get(table_name, [])):
            future.result()
        with self._lock:
            for future in self._writing.pop(table_name, []):
                self.version.segments[table_name] += future.result()

    def _unlist(self, table: Table, segments: Collection[Segment]) -> None:
        removed_paths = {segment.path for segment in segments}
        self.version.segments[table.name] = [
            segment
            for segment in self.segments(table)
            if segment.path not in removed_paths
        ]

    def _remember_ids(self) -> None:
        with self._ids_lock:
            if not self.version.last_ids:
                self.version.adopted_ids = self._highest_ids(DATA_TABLES)
                self.version.last_ids = dict(self.version.adopted_ids)

    def _highest_ids(self, tables: Iterable[Table]) -> dict[str, int]:
        id_dfs = [
            self.spark.range(1, numPartitions=1).selectExpr(
                *[f"0L AS {name}" for name in _GENERATED_ID_COLUMNS]
            )
        ]
        for table in filter(self.segments, tables):
            columns = [
                name if name in table.columns else f"0L AS {name}"
                for name in _GENERATED_ID_COLUMNS
            ]
            id_dfs.append(self.read(table).selectExpr(*columns))
        return dict(
            zip(
                _GENERATED_ID_COLUMNS,
                union_all(id_dfs).groupBy().max(*_GENERATED_ID_COLUMNS).first(),
            )
        )


def _cast_to_table_schema(table: Table, rows: DataFrame) -> DataFrame:
    types = {field.name: field.dataType.simpleString() for field in table.schema}
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in types.items()
        )
    )


def _partition_columns(table: Table) -> dict[str, Column]:
    year_partition = {YEAR_FOLDER: F.year("trade_date")} if table.order_in_year else {}
    return year_partition | (
        {RANGE_FOLDER: F.expr(table.ranges.number)} if table.ranges else {}
    )


def _sort_columns(table: Table) -> list[str]:
    return [*_partition_columns(table), *(table.order_in_year or [table.ranges.column])]


def _keep_partitioning(table: Table, rows: DataFrame) -> DataFrame:
    return rows


def _rebalance_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance to avoid one small file per task and id range. Skewed ranges are still split across tasks."""
    return rows.hint("rebalance", *_partition_columns(table)) if table.ranges else rows


def _repartition_after_join(table: Table, rows: DataFrame) -> DataFrame:
    """Regroup rows by table partition after a join shuffle, so they can be written alongside unshuffled rows."""
    return _rebalance_by_partition(
        table, rows.withColumns(_partition_columns(table))
    ).select(*table.columns)


def _cluster_by_sort_order(table: Table, rows: DataFrame) -> DataFrame:
    """Range-partition by the table's sort columns so that files cover non-overlapping key ranges."""
    return rows.repartitionByRange(*_sort_columns(table))


def _count_rows_per_partition(df: DataFrame) -> Counter[str]:
    folder_expr = f"left({STORED_IN}, length({STORED_IN}) - length(substring_index({STORED_IN}, '/', -1)) - 1)"
    return Counter(dict(df.groupBy(F.expr(folder_expr)).count().collect()))


def _build_segments(
    base_segment: Segment,
    parts: list[list[int | None]],
    first: str | None,
    last: str | None,
) -> list[Segment]:
    """Build segments from a write's (year, range, source) triples: one per year, or just one for an undated table."""
    segments = []
    for year in sorted({year for year, _, _ in parts}):
        _, range_nos, sources = map(
            set, zip(*(part for part in parts if part[0] == year))
        )
        segment = (
            base_segment if None in range_nos else base_segment.with_ranges(range_nos)
        )
        if year is not None:
            date_bounds = {
                "first": max(first, f"{year:04}-01-01"),
                "last": min(last, f"{year:04}-12-31"),
            }
            segment = replace(
                segment,
                path=f"{base_segment.path}/{YEAR_FOLDER}={year}",
                sources=list(sources),
                **date_bounds,
            )
        segments.append(segment)
    return segments
