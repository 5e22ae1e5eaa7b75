"""A streaming source for files that land in a folder, identified by path and modification time.

Spark's built-in file source tracks every path it has seen, so it misses overwritten files. It also skips empty and
hidden ones. This source keeps no per-path state. Subtrees are hashed into a fixed number of buckets, and an offset
stores only each bucket's latest modification time and a checksum of its paths, modification times and sizes. Each
micro-batch lists the buckets that changed.

If a bucket's older files still match the previous checksum, only its newer files are emitted. Otherwise a file arrived
late, was overwritten or was deleted, and the whole bucket is re-emitted, so the consumer must skip files it has
already processed.
"""

import hashlib
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import compute as pc
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from closebook.sources.tasks import LISTING_COLUMNS, walk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUCKETS = 256
# Folders at this depth are listed recursively, and shallower ones non-recursively.
_SUBTREE_DEPTH = 2
_MAX_CONCURRENT_LISTINGS = 16

# A folder, and whether to list it recursively.
Subtree = tuple[str, bool]


class LandedFiles(DataSource):
    """Streams the file listing of ``folder`` under ``root``, using up to ``tasks`` tasks per micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return LISTING_COLUMNS

    def streamReader(self, schema: StructType) -> "Arrivals":
        return Arrivals(
            self.options["root"],
            self.options["folder"],
            int(self.options.get("tasks", _BUCKETS)),
        )


class Arrivals(DataSourceStreamReader):
    """Reader whose offsets map each non-empty bucket to its latest modification time (microseconds) and checksum."""

    def __init__(self, root: str, folder: str, tasks: int = _BUCKETS):
        self.root = root
        self.folder = folder
        self.tasks = tasks

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        buckets = self._buckets()
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            states = pool.map(
                lambda subtrees: _state(self._files(subtrees)), buckets.values()
            )
            return {
                bucket: state for bucket, state in sorted(zip(buckets, states)) if state
            }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        subtrees_by_bucket = self._buckets()
        changed_buckets = [
            bucket for bucket, state in end.items() if state != start.get(bucket)
        ]
        scans = [
            (subtrees_by_bucket[bucket], start.get(bucket), end[bucket])
            for bucket in changed_buckets
        ]
        return [
            InputPartition(scans[task :: self.tasks])
            for task in range(min(self.tasks, len(scans)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for subtrees, start_state, (max_mtime, _) in partition.value:
            yield from self._arrived(subtrees, start_state, max_mtime)

    def _arrived(
        self, subtrees: list[Subtree], start_state: list[int] | None, max_mtime: int
    ) -> Iterator[pa.RecordBatch]:
        is_append_only = start_state and start_state == _state(
            _filter_by_time_range(batch, None, start_state[0])
            for batch in self._files(subtrees)
        )
        for files in self._files(subtrees):
            if len(
                files_to_emit := _filter_by_time_range(
                    files, start_state[0] if is_append_only else None, max_mtime
                )
            ):
                yield files_to_emit

    def _buckets(self) -> dict[str, list[Subtree]]:
        buckets = defaultdict(list)
        folders = [self.folder]
        for depth in range(_SUBTREE_DEPTH + 1):
            for folder in folders:
                buckets[str(zlib.crc32(folder.encode()) % _BUCKETS)].append(
                    (folder, depth == _SUBTREE_DEPTH)
                )
            if depth < _SUBTREE_DEPTH:
                listings = walk(self.root, folders, recursive=False)
                folders = [
                    path
                    for batch in listings
                    for path in batch.filter(batch["is_folder"])["path"].to_pylist()
                ]
        return buckets

    def _files(self, subtrees: Iterable[Subtree]) -> Iterator[pa.RecordBatch]:
        for folder, recursive in subtrees:
            for entries in walk(self.root, [folder], recursive):
                yield entries.filter(pc.invert(entries["is_folder"]))


def _filter_by_time_range(
    files: pa.RecordBatch, after: int | None, until: int
) -> pa.RecordBatch:
    mtimes = files["modified_at"].cast(pa.int64()).to_numpy()
    return files.filter((mtimes <= until) & (after is None or mtimes > after))


def _state(listings: Iterable[pa.RecordBatch]) -> list[int] | None:
    """Return the latest modification time and an order-independent checksum, or None if there are no files."""
    max_mtime, checksum = [], 0
    for files in listings:
        mtimes = files["modified_at"].cast(pa.int64()).to_pylist()
        max_mtime = [max(max_mtime + mtimes)] if mtimes else max_mtime
        for file_info in zip(
            files["path"].to_pylist(), mtimes, files["size_bytes"].to_pylist()
        ):
            checksum ^= int.from_bytes(
                hashlib.blake2b(ascii(file_info).encode(), digest_size=8).digest(),
                signed=True,
            )
    return [*max_mtime, checksum] if max_mtime else None
