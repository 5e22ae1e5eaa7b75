"""Helpers for comparing query results and checking query plans."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from closebook.schema import DATA_TABLES, LANDING_FILES, LATER_FILES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the snapshot's tables loaded by name."""
    connection = duckdb.connect()
    for table in (*DATA_TABLES, LANDING_FILES, LATER_FILES):
        if (path := Path(folder) / f"{table.name}.parquet").exists():
            connection.from_arrow(pq.read_table(path)).create(table.name)
    return connection


def _nulls_last_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def values(frame, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting the given column expressions."""
    return sorted(
        map(tuple, (frame.selectExpr(*columns) if columns else frame).collect()),
        key=_nulls_last_sort_key,
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    found, expected = (
        sorted(map(tuple, rows), key=_nulls_last_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(frame, sql: str, folder: str) -> None:
    cursor = connect(folder).execute(sql)
    assert frame.columns == [column[0] for column in cursor.description]
    found = frame.collect()
    expected = cursor.fetchall()
    assert_same_rows(found, expected)
    if sql.strip().splitlines()[-1].startswith("ORDER BY"):
        assert list(map(tuple, found)) == expected, "the rows are out of order"


def collect_tables(warehouse) -> dict[str, list[tuple]]:
    """Collect every warehouse table for before-and-after comparisons."""
    return {name: values(warehouse.read(name)) for name in warehouse.version.schemas}


def get_query_plan(frame) -> str:
    """Return the formatted ``explain`` output. Capturing stdout would interleave plans from concurrent jobs."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def assert_scalable(frame):
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs.

    Only partial aggregates may be shuffled to a single partition.
    """
    plan = get_query_plan(frame)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    for node_id in re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: SinglePartition", plan
    ):
        assert re.search(rf"\({int(node_id) - 1}\) \w*Aggregate", plan), plan
    return frame
