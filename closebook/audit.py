"""Audit columns that record who wrote each row and when."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Audit:
    """The user and timestamp of a run. The timestamp is captured once, so retried tasks write the same value."""

    user: str
    at: datetime

    @classmethod
    def now(cls, spark: SparkSession) -> "Audit":
        """Create an ``Audit`` from the session's user and the current UTC time."""
        return cls(
            spark.sparkContext.sparkUser(), datetime.now(UTC).replace(tzinfo=None)
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Fill ``changed_by`` and ``changed_at`` wherever they are missing or null."""
        defaults = {
            "changed_by": F.lit(self.user),
            "changed_at": F.lit(self.at.isoformat()).cast("timestamp_ntz"),
        }
        return df.withColumns(
            {
                name: F.coalesce(name, value) if name in df.columns else value
                for name, value in defaults.items()
            }
        )
