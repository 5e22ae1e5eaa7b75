"""Read any number of listed files through Spark's file sources, in bounded batches.

A file source keeps its file index on the driver and, given a folder, lists every file that ever landed there. It is
therefore given explicit paths instead, in batches (waves) taken from the listing table.

For a small file, the path lookup and reader setup take far longer than the read itself. When there are many small
text files, they are split off and tasks fetch their bytes directly from the listed paths.
"""

import math
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.filesystem import escape_glob
from closebook.scratch import materialize
from closebook.session import overridden
from closebook.sources.landing import Landing

FILES_PER_WAVE = 10_000
BYTES_PER_WAVE = 1 << 40
BYTES_PER_TASK = 32 << 20
SMALL_FILE_BYTES = 256 << 10
# Above this many paths, a file source launches a separate job just to list them.
FEW_FILES = 32
# The estimated cost of opening a file, expressed in bytes read.
_OPEN_COST = 64 << 10
_FETCH_COST = 4 << 10
_URI_PREFIX_PATTERN = "^[^:]+:(//[^/]*)?"
# Spark's text source decompresses files with these extensions.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"


def separate_small_files(files: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Split a listing into small uncompressed files, repartitioned across tasks, and the remaining files.

    The first result is None if there are too few small files to split off; the second is None if no files remain.
    """
    is_small = F.expr(f"(size_bytes <= {SMALL_FILE_BYTES}) IS TRUE") & ~F.col(
        "path"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    small_sizes = F.when(is_small, F.col("size_bytes"))
    total_count, small_count, small_bytes = files.agg(
        F.count("*"), F.count(small_sizes), F.sum(small_sizes)
    ).first()
    if small_count <= FEW_FILES:
        return None, files
    small_files = files.filter(is_small).repartition(
        _estimate_task_count(
            files.sparkSession, small_bytes + small_count * _FETCH_COST
        ),
        "path",
    )
    return small_files, files.filter(~is_small) if small_count < total_count else None


def split_into_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Split a listing into one or more batches, each roughly capped at ``FILES_PER_WAVE`` and ``BYTES_PER_WAVE``."""
    file_count, total_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
    batch_count = math.ceil(
        max(file_count / FILES_PER_WAVE, (total_bytes or 0) / BYTES_PER_WAVE)
    )
    if batch_count <= 1:
        yield files
        return
    bucketed_files = files.withColumn(
        "_wave", F.pmod(F.xxhash64("path"), F.lit(batch_count))
    )
    sorted_files = materialize(
        bucketed_files.repartitionByRange("_wave").sortWithinPartitions("_wave")
    )
    for batch_no in range(batch_count):
        yield sorted_files.filter(F.col("_wave") == batch_no).drop("_wave")


class Wave:
    """A batch of files small enough to pass as explicit paths and to broadcast its listing.

    ``files`` is that listing with each file's ``location`` and its ``file_no`` within the batch.
    """

    def __init__(self, landing: Landing, listing: DataFrame):
        self.spark = listing.sparkSession
        self.columns = listing.columns
        located_files = landing.locate(listing)
        arrow_table = located_files.toArrow()
        self._locations = arrow_table["location"].to_pylist()
        indexed_table = arrow_table.append_column(
            "file_no", pa.array(range(len(arrow_table)), pa.int32())
        )
        self.files = self.spark.createDataFrame(
            indexed_table, located_files.selectExpr("*", "0 AS file_no").schema
        )
        cost_bytes = (
            pc.sum(arrow_table["size_bytes"], min_count=0).as_py()
            + len(arrow_table) * _OPEN_COST
        )
        self.tasks = _estimate_task_count(self.spark, cost_bytes)

    def locations(self) -> DataFrame:
        """Return ``file_no`` and ``location``, repartitioned across tasks."""
        return self.files.select("file_no", "location").repartition(
            self.tasks, "file_no"
        )

    def scan(
        self, source: str, schema: str, without: Collection[int] = (), **options: str
    ) -> DataFrame:
        """Read the files with a file source, adding each row's ``file_no`` and 1-based ``line_no`` in that file.

        A task cannot know how many rows precede its block of a large file. The rows are therefore materialized in
        read order and joined to a broadcast table of per-block offsets, so they are never shuffled.
        """
        paths = [
            escape_glob(location)
            for file_no, location in enumerate(self._locations)
            if file_no not in without
        ]
        # By default Spark launches one listing task per path.
        with overridden(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            self.tasks,
        ):
            df = self.spark.read.load(paths, source, schema, **options)
        with_metadata = df.selectExpr(
            "*", "_metadata.file_path AS uri", "_metadata.file_block_start AS block"
        )
        with_ids = materialize(
            with_metadata.coalesce(self.tasks).withColumn(
                "place", F.monotonically_increasing_id()
            )
        )

        preceding_rows = F.sum(F.count("*")).over(
            Window.partitionBy("uri").orderBy("block")
        ) - F.count("*")
        offsets = with_ids.groupBy("uri", "block").agg(
            (preceding_rows + 1 - F.min("place")).alias("shift")
        )
        join_keys = (
            F.regexp_replace(column, _URI_PREFIX_PATTERN, "")
            for column in ("location", _decode_uri("uri"))
        )
        offsets = offsets.join(
            F.broadcast(self.files), F.equal_null(*join_keys)
        ).select(*offsets.columns, "file_no")
        with_offsets = with_ids.join(F.broadcast(offsets), ["uri", "block"])
        return with_offsets.select(
            "file_no", (F.col("place") + F.col("shift")).alias("line_no"), *df.columns
        )

    def with_listing(self, rows: DataFrame) -> DataFrame:
        """Replace ``file_no`` with the listing's columns."""
        data_columns = [name for name in rows.columns if name != "file_no"]
        return rows.join(F.broadcast(self.files), "file_no").select(
            *self.columns, *data_columns
        )


def _estimate_task_count(spark: SparkSession, bulk: int) -> int:
    return max(
        math.ceil(bulk / BYTES_PER_TASK), spark.sparkContext.defaultParallelism, 2
    )


def _decode_uri(uri: str) -> Column:
    return F.expr(f"url_decode(replace({uri}, '+', '%2B'))")
