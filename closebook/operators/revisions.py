"""Reconstruct row revision history and earlier table states from a change log.

The log stores a row's before image with ``sign`` -1 and its after image with ``sign`` 1. Each commit step changes a
row at most once, so a row's history grows with the number of commits that touched it, not with the table size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.sieve import sparse_join
from closebook.schema import AUDIT_COLUMNS, Table

ORIGINAL = "original"

_CHANGE_ORDER = ("version", "step", "sign")


def build_revision_history(changes: DataFrame, table: Table) -> DataFrame:
    """Return every state of each row in the change log, with the ``action`` and ``job`` that produced it.

    A state is valid from ``from_version`` (inclusive) to ``until_version`` (exclusive, null for the latest state).
    ``revision`` numbers the writes from 1. A row that predates the log also has an original state, revision 0, with
    no job or start version. A deleted row's final state holds its values at deletion. For updates, ``changed`` lists
    the modified columns, excluding audit columns.
    """
    key = table.id_column
    value_columns = [name for name in table.columns if name != table.id_column]
    change_window = Window.partitionBy(key).orderBy(*_CHANGE_ORDER)
    original_state_sql = f"if(sign < 0 AND before_sign IS NULL, '{ORIGINAL}', NULL)"
    write_action_sql = "if(sign > 0 OR action = 'deleted', action, NULL)"
    # Use a single window, since a second would sort every entry again along with its lagged columns.
    lagged = changes.select(
        "*",
        *(
            F.lag(name).over(change_window).alias(f"before_{name}")
            for name in ("sign", *value_columns)
        ),
        F.lead("version").over(change_window).alias("next_version"),
        F.count(F.expr(write_action_sql)).over(change_window).alias("writes"),
    )
    exploded = lagged.selectExpr("*", "explode(array(false, true)) AS is_write")
    states = exploded.withColumn(
        "state", F.expr(f"if(is_write, {write_action_sql}, {original_state_sql})")
    )

    is_write = F.col("is_write")
    changed_columns = (
        F.expr(f"if({name} <=> before_{name}, NULL, '{name}')")
        for name in value_columns
        if name not in AUDIT_COLUMNS
    )
    return states.filter("state IS NOT NULL").select(
        key,
        F.when(is_write, F.col("writes")).otherwise(0).alias("revision"),
        F.col("state").alias("action"),
        F.when(is_write, F.col("job")).alias("job"),
        F.when(is_write, F.col("version")).alias("from_version"),
        F.when(is_write, F.col("next_version"))
        .otherwise(F.col("version"))
        .alias("until_version"),
        F.when(F.col("state") == "updated", F.concat_ws(",", *changed_columns)).alias(
            "changed"
        ),
        *value_columns,
    )


def revert_changes(rows: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Restore a table's ``rows`` to their state before ``changes``, which must include every change made since.

    Only a row's first log entry matters: it is either the before image or an insert, meaning the row did not exist.
    """
    key = table.id_column
    value_columns = [name for name in table.columns if name != table.id_column]
    first_entries = changes.groupBy(key).agg(
        F.min_by(F.struct("sign", *value_columns), F.struct(*_CHANGE_ORDER)).alias(
            "entry"
        )
    )
    before_images = first_entries.select(key, "entry.*").filter("sign < 0").drop("sign")
    return sparse_join(rows, changes.select(key), [key], "anti").unionByName(
        before_images
    )
