"""Read a single version of a warehouse. See ``closebook.sources.warehouse`` for the on-disk layout."""

from bisect import bisect_right
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.filesystem import decode_uri, read_parquet
from closebook.operators.relational import (
    SourceDays,
    filter_by_days,
    filter_by_source_days,
    union_all,
)
from closebook.schema import DECLARED_TABLES, Table

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
DELETED = "deleted"
ACTION_FOLDER = "row_action"
YEAR_FOLDER = "trade_year"
RANGE_FOLDER = "id_range"

# The column that holds the path of each row's Parquet file.
STORED_IN = "stored_in"


@dataclass(frozen=True)
class Segment:
    """A folder of Parquet files produced by one write, or adopted from a snapshot if it has no ``action``.

    ``first`` and ``last`` bound its trade dates. ``sources`` lists its possible source ids, or is None if unknown.
    A partition is the whole folder or, if the table is partitioned by id range, one range's subfolder. In that case
    ``runs`` lists the active ranges as inclusive ``[first, last]`` pairs.
    """

    path: str
    action: str | None = None
    first: str = str(date.min)
    last: str = str(date.max)
    sources: list[int | None] | None = None
    runs: list[list[int]] | None = None

    @property
    def ranges(self) -> set[int]:
        return {
            range_no
            for first, last in self.runs or ()
            for range_no in range(first, last + 1)
        }

    @property
    def partitions(self) -> list[str]:
        if self.runs is None:
            return [self.path]
        return [
            f"{self.path}/{RANGE_FOLDER}={range_no}" for range_no in sorted(self.ranges)
        ]

    def with_ranges(self, range_nos: Iterable[int]) -> "Segment":
        runs = (
            list(run)
            for _, run in groupby(
                enumerate(sorted(range_nos)), key=lambda pair: pair[1] - pair[0]
            )
        )
        return replace(self, runs=[[run[0][1], run[-1][1]] for run in runs])

    def within(self, ranges: Collection[int] | None) -> "Segment":
        """Return this segment pruned to the partitions that may contain rows in ``ranges``."""
        return (
            self
            if ranges is None or self.runs is None
            else self.with_ranges(self.ranges.intersection(ranges))
        )

    def overlaps(self, start_date: date, end_date: date) -> bool:
        return self.first <= str(end_date) and str(start_date) <= self.last

    def has_year(self, year: int) -> bool:
        return self.overlaps(date(year, 1, 1), date(year, 12, 31))

    def has_any(self, days: Collection[date]) -> bool:
        return any(self.overlaps(day, day) for day in days)

    def has_range(self, range_no: int) -> bool:
        index = bisect_right(self.runs, range_no, key=lambda run: run[0])
        return index > 0 and range_no <= self.runs[index - 1][1]

    def has_source(self, source_id: int | None) -> bool:
        return self.sources is None or source_id in self.sources


@dataclass
class Version:
    """The metadata for one commit: its user, job, row counts and resulting warehouse state.

    ``unlogged`` holds, for bars and symbols, the last version that wrote to the table bypassing the change log.
    """

    number: int = 0
    job: str = ""
    user: str = ""
    at: str = ""
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    segments: dict[str, list[Segment]] = field(default_factory=dict)
    adopted_ids: dict[str, int] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    bookmarks: dict[str, int] = field(default_factory=dict)
    records_changes: bool = False
    unlogged: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, fields: dict) -> "Version":
        if "records_changes" not in fields:
            raise ValueError(
                "This warehouse predates closebook 0.3. Export its tables with the version that wrote it."
            )
        segments = {
            name: [Segment(**entry) for entry in entries]
            for name, entries in fields["segments"].items()
        }
        return cls(**fields | {"segments": segments})

    def summary(self) -> dict:
        """Return a human-readable summary of the commit, without the warehouse state."""
        return {
            "version": self.number,
            "job": self.job,
            "user": self.user,
            "at": self.at,
            "counts": self.counts,
        }


class Tables:
    """Read access to the tables of one version. A table is identified by its definition or its name.

    Reads by date or source prune segments that cannot match and push a filter down to the rest.
    Reads by id ``ranges`` only prune partitions, so they may still return rows from other ranges.
    """

    def __init__(self, spark: SparkSession, root: str, version: Version):
        self.spark = spark
        self.root = root
        self.version = version

    def segments(
        self, table: Table, years: Collection[int] | None = None
    ) -> list[Segment]:
        """Return the table's segments, optionally limited to those that overlap ``years``."""
        segments = self.version.segments.get(table.name, [])
        return [
            segment
            for segment in segments
            if years is None or any(map(segment.has_year, years))
        ]

    def files(
        self, table: Table | str, years: Collection[int] | None = None
    ) -> list[str]:
        """Return the segments' file paths for inspection. Unlike a read, this collects them all into a list."""
        table = self._describe(table)
        return sorted(
            map(decode_uri, self._scan(table, self.segments(table, years)).inputFiles())
        )

    def date_span(self, table: Table) -> tuple[date, date] | None:
        """Return the table's trade date bounds, or None if the metadata alone does not provide them."""
        segments = self.segments(table)
        if not segments or not all(segment.action for segment in segments):
            return None
        min_date = min(segment.first for segment in segments)
        max_date = max(segment.last for segment in segments)
        return date.fromisoformat(min_date), date.fromisoformat(max_date)

    def read(
        self,
        table: Table | str,
        years: Collection[int] | None = None,
        located: bool = False,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtering ``trade_date`` to ``years``. If ``located``, add ``STORED_IN``."""
        table = self._describe(table)
        df = self._scan(
            table,
            [segment.within(ranges) for segment in self.segments(table, years)],
            located,
        )
        return df if years is None else df.filter(F.year("trade_date").isin(*years))

    def read_between(
        self, table: Table | str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read the rows with a ``trade_date`` between ``start_date`` and ``end_date``, inclusive."""
        table = self._describe(table)
        df = self._scan(
            table,
            [
                segment
                for segment in self.segments(table)
                if segment.overlaps(start_date, end_date)
            ],
        )
        return df.filter(
            f"trade_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )

    def read_days(
        self,
        table: Table | str,
        days: Collection[date],
        located: bool = False,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the rows whose ``trade_date`` is in ``days``."""
        table = self._describe(table)
        segments = [
            segment.within(ranges)
            for segment in self.segments(table)
            if segment.has_any(days)
        ]
        return filter_by_days(self._scan(table, segments, located), days)

    def read_source_days(
        self,
        table: Table,
        source_days: SourceDays,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read each source's rows for its dates in ``source_days``, adding ``STORED_IN``."""
        segments = [
            segment.within(ranges)
            for segment in self.segments(table)
            if any(
                segment.has_source(source_id) and segment.has_any(days)
                for source_id, days in source_days.items()
            )
        ]
        return filter_by_source_days(
            self._scan(table, segments, located=True), source_days
        )

    def read_changes(self, table: Table, previous: "Tables") -> DataFrame:
        """Read the table with each row's ``action`` relative to ``previous``, derived from segment metadata."""
        previous_paths = {segment.path for segment in previous.segments(table)}
        by_action = {KEPT: []}
        for segment in self.segments(table):
            by_action.setdefault(
                KEPT if segment.path in previous_paths else segment.action, []
            ).append(segment)
        return union_all(
            self._scan(table, by_action[action]).withColumn("action", F.lit(action))
            for action in by_action
        )

    def read_added(
        self, table: Table, previous_segments: Collection[Segment]
    ) -> DataFrame:
        """Read the rows appended to a log table since it consisted of ``previous_segments``."""
        previous_paths = {segment.path for segment in previous_segments}
        return self._scan(
            table,
            [
                segment
                for segment in self.segments(table)
                if segment.path not in previous_paths
            ],
        )

    def _describe(self, table: Table | str) -> Table:
        if isinstance(table, Table):
            return table
        if table in DECLARED_TABLES:
            return DECLARED_TABLES[table]
        if table not in self.version.schemas:
            raise LookupError(f"The warehouse at {self.root} has no table {table!r}.")
        return Table(table, StructType.fromJson(self.version.schemas[table]))

    def _absolute(self, path: str) -> str:
        return path if "://" in path else f"{self.root}/{path}"

    def _scan(
        self, table: Table, segments: Sequence[Segment], located: bool = False
    ) -> DataFrame:
        paths = [
            self._absolute(path) for segment in segments for path in segment.partitions
        ]
        df = read_parquet(self.spark, table.schema, paths)
        return (
            df.withColumn(
                STORED_IN, F.col("_metadata.file_path") if paths else F.lit("")
            )
            if located
            else df
        )
