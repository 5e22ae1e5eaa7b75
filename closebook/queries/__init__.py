"""Every job as a function of ``(spark, data_dir)``, where ``data_dir`` is a snapshot folder of Parquet tables.

The snapshot is never modified. A job that writes runs in a new sandbox warehouse on top of it, in the shared
scratch folder, and returns what it stored there.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import (
    analytics,
    catalog,
    landing,
    loads,
    quality,
    reports,
    streams,
    symbols,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            landing,
            loads,
            catalog,
            quality,
            symbols,
            reports,
            analytics,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
