"""A read-only folder with one ``<table>.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebook.filesystem import Location, escape_glob, read_parquet
from closebook.schema import Table


@dataclass(frozen=True)
class Snapshot:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, table.schema, [self.path(table)])

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, including files added to its folder later."""
        reader = self.spark.readStream.schema(table.schema).options(
            **file_stream_options(files_per_batch)
        )
        # The streaming file source rejects a literal path to a single file but accepts a glob that matches it.
        return reader.parquet(
            f"{escape_glob(str(self.folder))}/{{{table.name}.parquet}}"
        )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options with no effective age limit. By default Spark skips files a week behind the newest."""
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {"maxFileAge": "365000d", **rate_limit}
