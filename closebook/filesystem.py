"""File system metadata operations that run outside Spark jobs.

They use the Hadoop FileSystem API, so any location Spark can read works here with the same credentials.
"""

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def decode_uri(uri: str) -> str:
    """Decode a percent-encoded URI reported by Spark into a normalized path that Spark accepts."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def read_parquet(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return spark.range(1).filter("false").selectExpr(*null_exprs)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


class Location:
    """A file or folder on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._to_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._text = decode_uri(self._fs.makeQualified(hadoop_path).toUri().toString())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._text = f"{self}/{name}"
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._to_path(self._text))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._to_path(self._text))

    def size(self) -> int:
        return self._fs.getFileStatus(self._to_path(self._text)).getLen()

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(
            self._to_path(self._text), self._to_path(str(target))
        ):
            raise OSError(f"Can't rename {self} to {target}.")

    def read_text(self) -> str:
        stream = self._fs.open(self._to_path(self._text))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._to_path(f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(
            temp_path, self._to_path(self._text)
        )

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subfolder and delete it on exit. Nothing else is ever deleted."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            self._fs.delete(self._to_path(str(folder)), True)
