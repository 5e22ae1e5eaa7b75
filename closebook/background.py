"""Concurrent execution of independent Spark jobs, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 6


class BackgroundExecutor(ThreadPoolExecutor):
    """A thread pool for submitting Spark jobs. Exiting a ``with`` block waits for all jobs to finish."""

    def __init__(self, spark: SparkSession):
        super().__init__(_MAX_CONCURRENT_JOBS)
        self._spark = spark

    def start[T](self, func: Callable[..., T], *args) -> Future[T]:
        """Run ``func`` in a background thread that inherits the caller's job group and scratch directory."""
        return self.submit(
            copy_context().run, inheritable_thread_target(self._spark)(func), *args
        )
