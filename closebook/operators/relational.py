"""Reusable join, deduplication and filter helpers."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps each source_id (which may be null) to a subset of its trade dates.
SourceDays = Mapping[int | None, Collection[date]]

_MAX_LITERALS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)


def non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a struct of all columns except ``key``."""
    return F.expr(
        f"struct({', '.join(f'`{name}`' for name in rows.columns if name not in key)})"
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), plus any group aggregates in ``totals``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    grouped = rows.groupBy(*key).agg(
        F.max_by(non_key_struct(rows, key), F.struct(*order)).alias("_last"), *totals
    )
    return grouped.selectExpr(*key, "_last.*", *grouped.columns[len(key) + 1 :])


def prefer_lowest_id(id_column: str) -> Column:
    """Return a sort key that makes ``last_per_key`` prefer the lowest id, and any id over null.

    Uses bitwise NOT because negation can overflow.
    """
    return F.bitwise_not(id_column)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def as_of_join(
    targets: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    target_date_col: str,
    row_date_col: str,
) -> DataFrame:
    """Join each target to its key's latest row on or before ``target_date_col``, or to nulls if there is none.

    Both sides are unioned and sorted instead of joined pairwise. ``rows`` must have at most one row per key and
    date, which also bounds the work per key. Otherwise, use ``as_of.range_partitioned_as_of_join``.
    """
    payload = non_key_struct(rows, key).alias("_found")
    timeline = rows.select(
        *key, F.col(row_date_col).alias("_day"), payload
    ).unionByName(
        targets.withColumns(
            {"_day": F.col(target_date_col), "_is_target": F.lit(True)}
        ),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy("_day", "_is_target")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_found", F.last("_found", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("_is_target").select(*targets.columns, "_found.*")


def count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    """Count rows per ``trade_date``. The collected result is bounded by the number of dates, not the input size."""
    return dict(rows.groupBy("trade_date").count().collect())


def trade_date_predicate(days: Collection[date]) -> str:
    """Build a SQL predicate on ``trade_date`` from literals, so that it is pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return f"trade_date IN ({date_literals})" if date_literals else "false"


def filter_by_days(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter rows to the given trade dates."""
    return rows.filter(trade_date_predicate(days))


def filter_by_source_days(rows: DataFrame, source_days: SourceDays) -> DataFrame:
    """Filter rows to the given sources and the trade dates listed for each."""
    predicates = [
        f"(source_id {'IS NULL' if source_id is None else f'= {source_id}L'} AND {trade_date_predicate(days)})"
        for source_id, days in source_days.items()
    ]
    return rows.filter(" OR ".join(predicates) or "false")


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter by the single column of ``ids`` with a literal IN list, so that the scan can skip files.

    If there are too many ids, no filter is applied, so callers must always follow up with a join.
    """
    [column] = ids.columns
    values = [value for (value,) in ids.take(_MAX_LITERALS + 1)]
    return (
        rows.filter(F.col(column).isin(values))
        if len(values) <= _MAX_LITERALS
        else rows
    )
