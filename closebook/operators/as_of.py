"""As-of joins for skewed intraday data, where one key may hold most of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.decimals import difference, growth
from closebook.operators.relational import non_key_struct
from closebook.scratch import materialize


def range_partitioned_as_of_join(
    targets: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    target_time: str,
    history_time: str,
    tie_break: str,
) -> DataFrame:
    """Left join each target to its key's latest ``history`` row at or before ``target_time``.

    Among rows with the same time, the highest ``tie_break`` is the latest. Null keys match each other, a null time
    matches nothing, and an empty key treats all rows as one series. The inputs must not share non-key column names.

    The inputs are unioned and range-partitioned into similar sizes, so a partition boundary may split a key or even
    a single timestamp. Only each partition's last history row goes through a window over the whole key, to seed
    the later partitions. Each partition is then forward-filled independently.
    """
    history_rows = history.filter(F.isnotnull(history_time)).select(
        *key,
        F.col(history_time).alias("_time"),
        F.col(tie_break).alias("_turn"),
        non_key_struct(history, key).alias("_found"),
    )
    target_rows = targets.select(
        *key,
        F.col(target_time).alias("_time"),
        non_key_struct(targets, key).alias("_target"),
    )
    # _ticket salts targets with equal timestamps across partitions. It is null for history rows, so they sort first.
    timeline = history_rows.unionByName(
        target_rows.withColumn("_ticket", F.xxhash64("_target")),
        allowMissingColumns=True,
    )
    order = ("_time", "_ticket", "_turn")
    partitioned = materialize(
        timeline.repartitionByRange(*key, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    last_row = F.max_by("_found", F.when(F.isnull("_ticket"), F.struct(*order)))
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = partitioned.groupBy(*key, "_range").agg(
        F.last(last_row, ignorenulls=True).over(preceding_window).alias("_found")
    )

    fill_window = (
        Window.partitionBy(*key, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded = partitioned.unionByName(seed_rows, allowMissingColumns=True)
    filled = seeded.withColumn(
        "_found", F.last("_found", ignorenulls=True).over(fill_window)
    )
    return (
        filled.filter("_ticket IS NOT NULL")
        .select(*key, "_target.*", "_found")
        .select(*targets.columns, "_found.*")
    )


def compute_intraday_growth(
    periods: DataFrame, lookbacks: Mapping[str, str]
) -> DataFrame:
    """Compute growth at each period end of a single series, relative to the latest close as of each lookback.

    ``lookbacks`` maps names to intervals such as "6 months". Only periods with an end time and a positive close are
    used; for equal end times, the last to arrive supplies the price. Growth is null where history is too short.
    """
    valid_periods = periods.filter("end_ts IS NOT NULL AND close > 0").select(
        "row_id", "end_ts", "close"
    )
    lookback_starts = [
        F.struct(
            F.lit(name).alias("lookback"),
            F.expr(f"end_ts - INTERVAL {interval}").alias("target_ts"),
        )
        for name, interval in lookbacks.items()
    ]
    history = valid_periods.toDF("historic_row_id", "historic_ts", "historic_close")
    targets = valid_periods.select("*", F.inline(F.array(*lookback_starts)))
    return range_partitioned_as_of_join(
        targets, history, [], "target_ts", "historic_ts", "historic_row_id"
    ).select(
        *("row_id", "lookback", "end_ts", "close", "target_ts", *history.columns),
        difference("close", "historic_close").alias("absolute_growth"),
        growth("historic_close", "close").alias("percent_growth"),
    )
