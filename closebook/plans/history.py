"""Change log queries: previous values of bars and symbols, and the job and file behind each change.

The change log is a table in the latest version, so history remains available after superseded files are deleted.
"""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import Lookback
from closebook.operators import movers
from closebook.operators.revisions import build_revision_history, revert_changes
from closebook.operators.skew import lookup_join
from closebook.schema import BARS, CHANGE_LOGS, DATA_FILES, SYMBOLS, Table
from closebook.sources.warehouse import Warehouse


def get_audit_trail(
    warehouse: Warehouse, table: Table, ids: Collection[int] | None = None
) -> DataFrame:
    """Return the revision history of changed bars or symbols with source file names, optionally filtered by ``ids``.

    Reads only the change log and the file table. Full table overwrites, such as ``store_bars``, are not logged.
    """
    if not warehouse.version.records_changes or table.name not in CHANGE_LOGS:
        raise ValueError(f"This warehouse records no changes to {table.name}.")
    changes = warehouse.read(CHANGE_LOGS[table.name])
    if ids is not None:
        changes = changes.filter(F.col(table.id_column).isin(list(ids)))
    history = build_revision_history(changes, table)
    files = warehouse.read(DATA_FILES).select("file_id", "file_name")
    return lookup_join(
        history, files, "file_id", table.id_column, "left", hot_in=changes
    ).select(*history.columns, "file_name")


def reconstruct_version(warehouse: Warehouse, table: Table, version: int) -> DataFrame:
    """Reconstruct bars or symbols as of ``version`` by reverting the changes logged since then.

    Unlike ``Warehouse.as_of``, this does not read superseded files. Raises ``ValueError`` if the version predates
    change logging or the table's last overwrite, because the log would produce incorrect results.
    """
    snapshot = warehouse.as_of(version)
    if not snapshot.version.records_changes or table.name not in CHANGE_LOGS:
        raise ValueError(
            f"Changes to {table.name} were not recorded at version {version}."
        )
    if (unlogged_version := warehouse.version.unlogged.get(table.name, 0)) > version:
        raise ValueError(
            f"Version {unlogged_version} wrote {table.name} past the log, which can't lead further back."
        )
    change_log = CHANGE_LOGS[table.name]
    # Filter by version as well, because log compaction rewrites older entries into new segments.
    changes = warehouse.read_added(change_log, snapshot.segments(change_log)).filter(
        F.col("version") > version
    )
    return revert_changes(warehouse.read(table), changes, table)


def get_restated_movers(
    warehouse: Warehouse,
    version: int,
    lookback: Lookback,
    count: int,
    min_price: Decimal | int = 0,
) -> DataFrame:
    """Compare each month-end top-movers ranking as of ``version`` with the current data."""
    previous_dfs = [
        reconstruct_version(warehouse, table, version) for table in (BARS, SYMBOLS)
    ]
    return movers.build_restated_history(
        previous_dfs,
        [warehouse.read(BARS), warehouse.read(SYMBOLS)],
        lookback,
        count,
        min_price,
    )
