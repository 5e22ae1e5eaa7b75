"""Materialization of intermediate tables in the cluster's shared checkpoint folder."""

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import Location, read_parquet

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.path.join(tempfile.gettempdir(), "closebook-scratch")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_scope_folder.get() or shared_folder(spark)}/closebook-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates lineage in a way that survives executor loss. It also replaces Spark's size estimate with the
    measured size, which Spark then compares with the broadcast threshold.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, rows.schema, [path])


def observe(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach SQL ``aggregates`` to ``rows`` as observed metrics.

    Return the observed DataFrame and a function that returns the JSON-decoded metrics once it has been written.
    """
    observation = Observation()
    metrics_struct = F.struct(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    observed = rows.observe(
        observation,
        F.to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("found"),
    )
    return observed, lambda: json.loads(observation.get["found"])


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute small ``aggregates`` in the same pass, avoiding a separate job for each."""
    observed, get_metrics = observe(rows, **aggregates)
    return materialize(observed), get_metrics()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit."""
    with Location(spark, shared_folder(spark)).temporary_folder(
        "closebook-work"
    ) as folder:
        token = _scope_folder.set(str(folder))
        try:
            yield
        finally:
            _scope_folder.reset(token)
