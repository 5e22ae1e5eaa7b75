"""The landing zone for vendor files, backed by either a folder tree or a table of file contents."""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import Location, read_parquet
from closebook.operators.relational import any_of
from closebook.schema import LANDING_FILES
from closebook.scratch import scratch_path
from closebook.sources import tasks
from closebook.sources.arrivals import LandedFiles

# Number of folder levels to distribute across tasks before each task lists its subtrees recursively.
_DISTRIBUTED_LISTING_LEVELS = 2
# Paths that Spark's file sources treat as hidden, or that Hadoop and the JVM's locale may be unable to represent.
_SPARK_UNREADABLE_PATH_PATTERN = r"(^|/)[._]|\._COPYING_|:|[^ -~]"


class Landing(Protocol):
    """The landing zone interface used by ingest jobs. Paths are relative to its root and separated by ``/``."""

    def list_files(self, folders: Sequence[str] = ()) -> DataFrame:
        """List ``path``, ``modified_at`` and ``size_bytes`` for all files, or those under the top-level ``folders``."""

    def locate(self, files: DataFrame) -> DataFrame:
        """Add a ``location`` column to a listing, holding a path that Spark's file sources can open."""

    def fetch(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column with each file's bytes to a listing of small files."""


def _is_under_folders(folders: Sequence[str]) -> Column:
    return (
        any_of(F.col("path").startswith(f"{folder}/") for folder in folders)
        if folders
        else F.lit(True)
    )


def _copy_to_scratch(files: DataFrame) -> DataFrame:
    """Copy each ``original`` to the scratch folder on the executors, so that one reader can handle all files."""
    folder = Location(files.sparkSession, scratch_path(files.sparkSession, "stand-ins"))
    folder.make_folder()
    schema = files.drop("original").schema.add("location", "string")
    return files.mapInArrow(partial(tasks.write_stand_ins, folder=str(folder)), schema)


class LandingFolder:
    """A read-only landing zone backed by a folder tree that every executor can access."""

    def __init__(self, spark: SparkSession, root: str):
        location = Location(spark, root)
        if not location.exists():
            raise FileNotFoundError(f"There is no landing folder at {root}.")
        self.spark = spark
        self.root = str(location)

    def list_files(self, folders: Sequence[str] = ()) -> DataFrame:
        """List files in parallel on the executors, so that no single machine holds the whole listing."""
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(_drop_nested_folders(folders) or [""])).alias("path"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"),
            F.lit(None).cast("bigint").alias("size_bytes"),
            F.lit(True).alias("is_folder"),
        )
        for level in range(_DISTRIBUTED_LISTING_LEVELS + 1):
            if level:
                entries_df = entries_df.repartition(
                    self.spark.sparkContext.defaultParallelism, "path"
                )
            list_level = partial(
                tasks.list_folders,
                root=self.root,
                recursive=level == _DISTRIBUTED_LISTING_LEVELS,
            )
            entries_df = entries_df.mapInArrow(list_level, tasks.LISTING_COLUMNS)
        return self._as_listing(entries_df)

    def watch(self, folder: str) -> DataFrame:
        """Stream the listing of a top-level folder without opening any files. A file may be emitted more than once."""
        self.spark.dataSource.register(LandedFiles)
        options = {
            "root": self.root,
            "folder": folder,
            "tasks": self.spark.sparkContext.defaultParallelism,
        }
        return self._as_listing(
            self.spark.readStream.load(format=LandedFiles.name(), **options)
        )

    def locate(self, files: DataFrame) -> DataFrame:
        """Set ``location`` to each file's original path, or to a scratch copy if Spark can't open that path."""
        location = F.concat(F.lit(f"{self.root}/"), "path")
        needs_copy = F.col("path").rlike(_SPARK_UNREADABLE_PATH_PATTERN)
        to_copy_df = files.filter(needs_copy).repartition(
            max(self.spark.sparkContext.defaultParallelism, 2), "path"
        )
        in_place_df = files.filter(~needs_copy).withColumn("location", location)
        return in_place_df.union(
            _copy_to_scratch(to_copy_df.withColumn("original", location))
        )

    def fetch(self, files: DataFrame) -> DataFrame:
        schema = files.selectExpr("*", "binary(NULL) AS content").schema
        return files.mapInArrow(partial(tasks.fetch_files, root=self.root), schema)

    def _as_listing(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.filter("NOT is_folder").drop("is_folder")


def _drop_nested_folders(folders: Sequence[str]) -> list[str]:
    """Return the distinct folders that are not nested under another folder in the list."""
    return sorted(
        {
            folder
            for folder in folders
            if not folder.startswith(tuple(f"{other}/" for other in folders))
        }
    )


class PackedLanding:
    """A landing zone that stores many small files as rows of ``path``, ``modified_at`` and ``content``."""

    def __init__(self, files: DataFrame):
        self.files = files

    def list_files(self, folders: Sequence[str] = ()) -> DataFrame:
        return self.files.filter(_is_under_folders(folders)).selectExpr(
            "path", "modified_at", "bigint(length(content)) AS size_bytes"
        )

    def locate(self, files: DataFrame) -> DataFrame:
        contents_df = self.files.selectExpr("path", "content AS original")
        return _copy_to_scratch(
            contents_df.join(files, "path").select(*files.columns, "original")
        )

    def fetch(self, files: DataFrame) -> DataFrame:
        return (
            self.files.select("path", "content")
            .join(files, "path")
            .select(*files.columns, "content")
        )


class RestoredFolder(LandingFolder):
    """A new folder into which packed deliveries are extracted, on any file system shared by the executors.

    Few storage systems allow setting modification times, so listings join ``modified_at`` from the deliveries on path.
    """

    def __init__(self, spark: SparkSession, root: str):
        location = Location(spark, root)
        if location.exists():
            raise FileExistsError(f"{root} already exists.")
        location.make_folder()
        super().__init__(spark, root)
        self._times = read_parquet(spark, LANDING_FILES.schema, []).select(
            "path", "modified_at"
        )

    def land(self, delivery: PackedLanding, folders: Sequence[str] = ()) -> None:
        """Extract a delivery, or only the given top-level ``folders``, overwriting files with the same path."""
        files_df = delivery.files.filter(_is_under_folders(folders))
        written_df = files_df.mapInArrow(
            partial(tasks.write_files, root=self.root), "path string"
        )
        written_df.write.format("noop").mode("append").save()
        mtimes_df = files_df.select("path", "modified_at")
        self._times = mtimes_df.union(self._times.join(mtimes_df, "path", "anti"))

    def _as_listing(self, entries_df: DataFrame) -> DataFrame:
        listing_df = super()._as_listing(entries_df)
        return (
            listing_df.drop("modified_at")
            .join(self._times, "path")
            .select(*listing_df.columns)
        )
