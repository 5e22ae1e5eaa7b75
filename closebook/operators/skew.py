"""Joins for skewed data, where a few hot keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That excludes the
common case of joining rows to aggregates on the same key, so this module salts hot keys instead.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.filesystem import Location, decode_uri
from closebook.session import get_size_setting_bytes

_MAX_SALTS = 2000
_ROWS_PER_TASK, _PROBES_PER_TASK = 400_000, 200
# Spark counts only the selected columns, so it may broadcast a table whose files are several times the threshold.
_BROADCAST_MARGIN = 4
_FILE_BYTES_PER_HASH_TABLE = 4 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot_in: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per ``key`` (inner, left, semi or anti).

    A table whose files fit the broadcast threshold is joined directly. Otherwise, one pass over the join key detects
    the hot keys, including null. Their rows are salted by the ``spread_by`` column, with more salts for more frequent
    keys, and only their lookup rows are replicated. If ``rows`` is expensive to compute, pass the table that its keys
    come from as ``hot_in`` to detect hot keys there instead.

    Set ``hashed`` to use a shuffle hash join for a large file-backed table. Each task holds one partition of the
    table in memory, so ``rows`` is neither sorted nor spilled, regardless of its size.
    """
    key = [key] if isinstance(key, str) else list(key)
    salt_count_sql = (
        None if _is_broadcastable(table) else _salt_count_expr(hot_in or rows, key)
    )
    if not salt_count_sql:
        return rows.join(
            _with_shuffle_hash_hint(table, key) if hashed else table, key, how
        )
    salted = rows.withColumn(
        "_salt", F.expr(f"pmod(hash({spread_by}), {salt_count_sql})")
    )
    replicated = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    key.append("_salt")
    return salted.join(
        _with_shuffle_hash_hint(replicated, key) if hashed else replicated, key, how
    ).drop("_salt")


def aggregate_by_key_range(
    rows: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate rows by ``key`` and return the result in range partitions of bounded size.

    A single shuffle normally does both. Only if one key would exceed a task's row limit are the rows aggregated
    first and the results then shuffled again.
    """
    num_partitions = rows.count() // _ROWS_PER_TASK + 1
    if num_partitions == 1:
        return aggregate(rows.repartitionByRange(*key))
    sample_counts = (
        rows.select(*key)
        .sample(_PROBES_PER_TASK / _ROWS_PER_TASK, seed=0)
        .groupBy(*key)
        .count()
    )
    if sample_counts.filter(F.col("count") > _PROBES_PER_TASK).isEmpty():
        return aggregate(rows.repartitionByRange(num_partitions, *key))
    return aggregate(rows).repartitionByRange(num_partitions, *key)


def _is_broadcastable(table: DataFrame, margin: int = 1) -> bool:
    threshold = get_size_setting_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return all(
        total_bytes <= margin * threshold
        for total_bytes in accumulate(_file_sizes(table), initial=0)
    )


def _file_sizes(table: DataFrame) -> Iterator[int]:
    return (
        Location(table.sparkSession, decode_uri(file)).size()
        for file in table.inputFiles()
    )


def _with_shuffle_hash_hint(table: DataFrame, key: list[str]) -> DataFrame:
    if _is_broadcastable(table, _BROADCAST_MARGIN):
        return table
    num_partitions = sum(_file_sizes(table)) // _FILE_BYTES_PER_HASH_TABLE + 1
    if num_partitions > get_shuffle_partitions(table.sparkSession):
        table = table.repartition(num_partitions, *key)
    return table.hint("shuffle_hash")


def _salt_count_expr(rows: DataFrame, key: list[str]) -> str | None:
    """Return a SQL expression for the number of salts per key, or None if there are no hot keys.

    A key's hash appears among evenly spaced quantiles of the key hashes in proportion to its share of the rows.
    """
    hash_sql = f"hash({', '.join(f'string({name})' for name in key)})"
    num_quantiles = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    probabilities = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    [quantiles] = rows.selectExpr(
        f"percentile_approx({hash_sql}, array({probabilities}), {4 * num_quantiles})"
    ).first()
    salt_counts = {
        key_hash: count for key_hash, count in Counter(quantiles).items() if count > 1
    }
    if not salt_counts:
        return None
    map_entries = ", ".join(
        f"int({key_hash}), {count}" for key_hash, count in salt_counts.items()
    )
    return f"if({hash_sql} IN ({', '.join(map(str, salt_counts))}), map({map_entries})[{hash_sql}], 1)"
