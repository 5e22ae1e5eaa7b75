"""Read and write directories of binary files that tasks create and name directly.

Each task renames its temporary files once all are written, and a retried task overwrites its earlier output.
The file names and lengths that tasks report are saved as a manifest through Spark's commit protocol, and a
completion marker is written last. No single node has to access every file, and readers can detect incomplete output.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import Location, escape_glob
from closebook.stores import get_output_filesystem

# Encodes a partition's rows as (file index, byte chunk) pairs. File indices must be non-decreasing.
Encoder = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[int, bytes]]]

_MANIFEST = "manifest"
_MANIFEST_COLUMNS = "name string, length long"
_COMPLETE = "_COMPLETE"
# A retried task may write fewer files than before, leaving orphans. Exceeding this limit suggests another cause.
_MAX_LEFTOVERS = 1000


def write_raw_files(df: DataFrame, folder: str, suffix: str, encode: Encoder) -> None:
    """Encode each partition and write it to a new directory, which executors must be able to access via ``pyarrow.fs``."""
    target = Location(df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists.")
    (target / _MANIFEST).make_folder()
    location = str(target)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, path), attempt_id, lengths = (
            get_output_filesystem(location),
            uuid.uuid4().hex,
            {},
        )
        for file_index, chunks in groupby(encode(batches), key=lambda chunk: chunk[0]):
            name = f"part-{TaskContext.get().partitionId():06}-{file_index:04}{suffix}"
            with filesystem.open_output_stream(
                f"{path}/.{name}.{attempt_id}", compression=None
            ) as file:
                lengths[name] = sum(file.write(chunk) for _, chunk in chunks)
        for name, length in lengths.items():
            filesystem.move(f"{path}/.{name}.{attempt_id}", f"{path}/{name}")
            yield pa.record_batch({"name": [name], "length": [length]})

    df.mapInArrow(write_partition, _MANIFEST_COLUMNS).hint("rebalance").write.parquet(
        str(target / _MANIFEST), mode="append"
    )
    (target / _COMPLETE).create_text("")


def read_raw_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of files in ``folder`` whose names match the glob ``pattern``.

    If a manifest exists, only the listed files are read, and ValueError is raised if any is missing or incomplete.
    """
    files = spark.read.load(
        escape_glob(folder),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    source = Location(spark, folder)
    file_name = F.substring_index("path", "/", -1)
    if (source / _MANIFEST).exists():
        if not (source / _COMPLETE).exists():
            raise ValueError(f"The job that wrote {folder} did not finish.")
        manifest = spark.read.schema(_MANIFEST_COLUMNS).parquet(
            escape_glob(str(source / _MANIFEST))
        )
        actual_files = files.select(file_name.alias("name"), "length")
        orphan_files = [
            row.name
            for row in actual_files.join(manifest, "name", "anti").take(
                _MAX_LEFTOVERS + 1
            )
        ]
        if (
            len(orphan_files) > _MAX_LEFTOVERS
            or not manifest.subtract(actual_files).isEmpty()
        ):
            raise ValueError(f"The files in {folder} don't match their manifest.")
        files = files.filter(~file_name.isin(orphan_files))
    return files.select("path", "content")
