"""Parquet tables with atomic multi-table commits.

Spark writes each transaction to new folders. The transaction becomes visible when a small JSON manifest, which
lists the folders of every table, is renamed into place::

    <root>/versions/0000000007.json
    <root>/data/<table>/<write>/row_action=<inserted|updated|kept>/[trade_year=<y>/][id_range=<n>/]part-*.parquet

A manifest lists no individual files and stores id ranges as contiguous runs, so it grows with the changes since the
last compaction rather than with table size. Files are never overwritten or deleted, so an interrupted job leaves the
last version intact and readers are isolated from loads. Only one writer may run at a time.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from closebook.audit import Audit
from closebook.background import BackgroundExecutor
from closebook.filesystem import Location
from closebook.schema import DECLARED_TABLES, Table
from closebook.scratch import scratch_scope
from closebook.session import tuned_for_bars
from closebook.sources.change import Change
from closebook.sources.snapshot import Snapshot
from closebook.sources.versions import Tables, Version


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first. None of this transaction's writes are visible, and it can be retried."""


class Warehouse(Tables):
    """The tables at ``root``, pinned to the latest version as of the last open, refresh or commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._location = Location(spark, root)
        super().__init__(spark, str(self._location), Version())
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped location raises an error instead of creating a new one."""
        warehouse = cls(spark, root)
        if not warehouse.exists:
            raise FileNotFoundError(f"There is no warehouse at {root}.")
        return warehouse

    @classmethod
    def start(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a new warehouse with no versions. Raise an error if one already exists at ``root``."""
        warehouse = cls(spark, root)
        if warehouse.exists:
            raise FileExistsError(f"There is already a warehouse at {root}.")
        return warehouse

    @classmethod
    def adopt(
        cls, snapshot: Snapshot, root: str, tables: Iterable[Table] | None = None
    ) -> "Warehouse":
        """Create a warehouse that references a snapshot's files in place, never copying or modifying them."""
        warehouse = cls.start(snapshot.spark, root)
        if tables is None and not (
            tables := list(filter(snapshot.has, DECLARED_TABLES.values()))
        ):
            raise FileNotFoundError(f"There are no tables in {snapshot.folder}.")
        with warehouse.change("adopt") as txn:
            for table in tables:
                txn.link(table, str(Location(snapshot.spark, snapshot.path(table))))
        return warehouse

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def refresh(self) -> None:
        """Load the latest version. Version numbers are consecutive, so an exponential search avoids a full listing."""
        latest, step = self.version.number, 1
        while step:
            found = self._version_file(latest + step).exists()
            latest, step = (latest + step, step * 2) if found else (latest, step // 2)
        if latest != self.version.number:
            self.version = self._read_version(latest)

    def as_of(self, version_no: int) -> Tables:
        """Return the tables as of the given version (time travel)."""
        if not 0 <= version_no <= self.version.number:
            raise LookupError(
                f"The warehouse at {self.root} has no version {version_no}."
            )
        return Tables(
            self.spark,
            self.root,
            self._read_version(version_no) if version_no else Version(),
        )

    def history(self, after: int = 0) -> Iterator[Version]:
        """Iterate over the versions newer than ``after``, oldest first."""
        return map(self._read_version, range(after + 1, self.version.number + 1))

    @contextmanager
    def change(self, job: str, audit: Audit | None = None) -> Iterator[Change]:
        """Open a transaction that commits if the block succeeds. Intermediate tables are dropped on exit."""
        self.refresh()
        with tuned_for_bars(self.spark), scratch_scope(self.spark), BackgroundExecutor(
            self.spark
        ) as background:
            txn = Change(self, job, audit or Audit.now(self.spark), background)
            yield txn
            version = txn.finish()
        if not self._version_file(version.number).create_text(
            json.dumps(asdict(version))
        ):
            raise ConcurrentChangeError(
                f"Version {version.number} of {self.root} was written meanwhile."
            )
        self.version = version

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Run ``Transaction.publish`` in its own transaction."""
        with self.change(f"publish_{name}") as txn:
            return txn.publish(name, df)

    def record_changes(self) -> None:
        """Enable change data capture: later commits log before and after images of changed bars and symbols."""
        with self.change("record_changes") as txn:
            txn.version.records_changes = True

    def read_with_actions(self, table: Table) -> DataFrame:
        """Read the table with an ``action`` column: whether the latest commit inserted, updated or kept each row."""
        return self.read_changes(table, self.as_of(self.version.number - 1))

    def _read_version(self, version_no: int) -> Version:
        return Version.from_dict(json.loads(self._version_file(version_no).read_text()))

    def _version_file(self, version_no: int) -> Location:
        return self._location / f"versions/{version_no:010d}.json"
