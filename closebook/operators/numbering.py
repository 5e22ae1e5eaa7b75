"""Assign consecutive row numbers in a given order, without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.scratch import materialize

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition id in the upper bits.
_ROWS_PER_PARTITION = 1 << 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, output_col: str, order: Sequence[Column | str], after: int = 0
) -> NumberedRows:
    """Assign ``after + 1``, ``after + 2``, ... to ``output_col``, sorted by ``order``.

    Each task sorts and counts one range partition. A row's number is its position in that partition plus the
    sizes of all preceding partitions. The sorted rows are materialized, so a task retry can't renumber them.
    If ``order`` has no ties, the numbering is deterministic regardless of input partitioning.
    """
    numbered, row_count = _number_by_range(df, output_col, order, after)
    return NumberedRows(numbered.drop("_range"), row_count)


def number_in_groups(
    df: DataFrame, output_col: str, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Compute ``row_number`` per non-null ``key`` for groups too large for one task, and add ``group_size``.

    A large group spans several range partitions. Only one row per group and partition goes through a window,
    and the join back includes the partition id in its key.
    """
    numbered = _number_by_range(df, output_col, [*key, *order], after=0).rows
    group_window = Window.partitionBy(*key)
    group_stats = (
        numbered.groupBy(*key, "_range")
        .agg(F.min(output_col).alias("_first"), F.count("*").alias("group_size"))
        .withColumns(
            {
                "_first": F.min("_first").over(group_window),
                "group_size": F.sum("group_size").over(group_window),
            }
        )
    )
    rebased = numbered.join(group_stats, [*key, "_range"]).withColumn(
        output_col, F.col(output_col) - F.col("_first") + 1
    )
    return rebased.drop("_range", "_first")


def _number_by_range(
    df: DataFrame, output_col: str, order: Sequence[Column | str], after: int
) -> NumberedRows:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index_sql = f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS _place"
    indexed = materialize(
        sorted_df.selectExpr("*", "spark_partition_id() AS _range", index_sql)
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return NumberedRows(
        indexed.withColumn(output_col, F.expr(row_number_sql)).drop("_place"),
        sum(partition_sizes.values()),
    )
