"""Spark session setup for the CLI, and tuning helpers. The library itself works with any session."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CODEC = "spark.sql.parquet.compression.codec"
_PARTITIONS = "spark.sql.shuffle.partitions"
# A task may have to sort this many incoming bars plus an equal number of stored bars.
_BATCH_ROWS_PER_TASK = 250_000
# A bar is about 15x larger in memory than on disk, and 5x larger than in a shuffle. The file open cost is
# scaled down with the split size so that each task still reads the same number of small files.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}

_overriding = threading.Lock()
_tuning = threading.Lock()
_active_tuning_scopes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Sizing and ``spark.checkpoint.dir`` are left to the cluster's own settings."""
    builder = (
        SparkSession.builder.appName("closebook")
        .config("spark.ui.enabled", "false")
        # Recording the Python call site of every column expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # One load generates more classes than the default codegen cache holds, so each batch would recompile them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_setting_bytes(spark: SparkSession, setting: str) -> int:
    """Return the value of a size setting, such as ``10m``, in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return int(number) << 10 * " kmgtp".index(unit)


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily override a tuning setting. A lock serializes overrides so the user's value is always restored."""
    with _overriding:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)


@contextmanager
def tuned_for_bars(spark: SparkSession, batch_rows: int = 0) -> Iterator[None]:
    """Temporarily limit task sizes so bars can be sorted in memory, and default Parquet compression to zstd.

    Adaptive execution coalesces small shuffle partitions but rarely splits large ones, so the partition count scales
    with ``batch_rows``, the number of rows to merge. Smaller sizes, a higher partition count or a codec set by the
    user take precedence. Scopes may overlap; the last one to exit restores the original settings.
    """
    with _tuning:
        if not _active_tuning_scopes[spark]:
            overrides = {
                name: min(size, get_size_setting_bytes(spark, name))
                for name, size in _TASK_SIZE_SETTINGS.items()
            }
            overrides[_CODEC] = spark.conf.get(_CODEC, "zstd")
            _original_settings[spark] = {
                name: spark.conf.get(name, None) for name in overrides
            }
            _apply_settings(spark, overrides)
        if (
            num_partitions := batch_rows // _BATCH_ROWS_PER_TASK
        ) and num_partitions > int(spark.conf.get(_PARTITIONS)):
            _original_settings[spark].setdefault(
                _PARTITIONS, spark.conf.get(_PARTITIONS, None)
            )
            spark.conf.set(_PARTITIONS, num_partitions)
        _active_tuning_scopes[spark] += 1
    try:
        yield
    finally:
        with _tuning:
            _active_tuning_scopes[spark] -= 1
            if not _active_tuning_scopes[spark]:
                del _active_tuning_scopes[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
