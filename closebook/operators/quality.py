"""Data quality checks that return violations as rows, covering the constraints that Parquet does not enforce."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.decimals import sign_of_sum
from closebook.functions.paths import is_valid_path
from closebook.functions.text import normalize_text
from closebook.operators.relational import union_all
from closebook.operators.skew import lookup_join
from closebook.schema import (
    BAR_KEY,
    BARS,
    DATA_FILES,
    EXCHANGES,
    MAX_FOLDER_LENGTH,
    MAX_TEXT_LENGTH,
    SOURCES,
    SYMBOLS,
    TEXT,
    UNKNOWN_TYPE,
    Table,
)
from closebook.scratch import materialize

TableReader = Callable[[Table], DataFrame]

# Maps each foreign key column to the id column it references.
_FOREIGN_KEYS = {
    "source_id": "source_id",
    "parent_id": "source_id",
    "file_id": "file_id",
    "exchange_id": "exchange_id",
    "symbol_id": "symbol_id",
    "type_id": "type_id",
}
_BAR_RULES = {
    "missing_price": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "negative_quantity": "least(volume, open_int) < 0",
}
_VIOLATES_ANY_RULE = f"({' OR '.join(_BAR_RULES.values())}) IS TRUE"


def _row_identity(table: Table) -> tuple[str, str]:
    return f"'{table.name}' AS table_name", f"{table.id_column} AS id"


def id_violations(read_table: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return ids that are null or duplicated within their table."""
    ids = union_all(
        read_table(table).selectExpr(*_row_identity(table)) for table in tables
    )
    return (
        ids.groupBy("table_name", "id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1 OR id IS NULL")
    )


def find_duplicate_keys(read_table: TableReader) -> DataFrame:
    """Return duplicate business keys, formatted as ``|``-delimited strings."""
    business_keys = (
        (BARS, [F.col(name) for name in BAR_KEY]),
        (SYMBOLS, [normalize_text("symbol"), F.col("exchange_id")]),
        (EXCHANGES, [normalize_text("code")]),
        (DATA_FILES, [F.col("file_name")]),
    )
    duplicates = []
    for table, key in business_keys:
        key_cols = {f"part_{index}": column for index, column in enumerate(key)}
        key_values_sql = ", ".join(f"coalesce(string({name}), '')" for name in key_cols)
        duplicates.append(
            read_table(table)
            .groupBy(*[column.alias(name) for name, column in key_cols.items()])
            .agg(
                F.count("*").alias("copies"),
                F.min(table.id_column).alias("first_id"),
                F.max(table.id_column).alias("last_id"),
            )
            .filter("copies > 1")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"concat_ws('|', {key_values_sql}) AS key_text",
                "copies",
                "first_id",
                "last_id",
            )
        )
    return union_all(duplicates)


def find_orphaned_keys(read_table: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return foreign keys in ``tables`` with no parent row. Each table is scanned once and aggregated before the join."""
    references = []
    for table in tables:
        foreign_keys = [
            f"'{name}', '{_FOREIGN_KEYS[name]}', {name}"
            for name in table.columns[1:]
            if name in _FOREIGN_KEYS
        ]
        if foreign_keys:
            unpivot_sql = f"stack({len(foreign_keys)}, {', '.join(foreign_keys)}) AS (column_name, target, missing_id)"
            references.append(
                read_table(table).selectExpr(*_row_identity(table), unpivot_sql)
            )
    parent_ids = [
        read_table(table).selectExpr(
            f"'{table.id_column}' AS target", f"{table.id_column} AS missing_id"
        )
        for table in (SOURCES, DATA_FILES, EXCHANGES, SYMBOLS)
    ]
    type_ids = parent_ids[0].sparkSession.range(0, UNKNOWN_TYPE + 1, numPartitions=1)
    existing_ids = union_all(
        [*parent_ids, type_ids.selectExpr("'type_id' AS target", "id AS missing_id")]
    )
    return (
        union_all(references)
        .filter("missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "target", "missing_id")
        .agg(F.count("*").alias("orphan_rows"), F.min("id").alias("first_id"))
        .join(existing_ids, ["target", "missing_id"], "left_anti")
        .select("table_name", "column_name", "missing_id", "orphan_rows", "first_id")
    )


def _build_constraints(table: Table) -> list[tuple[str, str, Column]]:
    """Return a table's constraints as (column name, violation name, failure condition) tuples."""
    constraints = [(name, "missing", F.isnull(name)) for name in table.required]
    for field in table.schema:
        if field.name == "file_name":
            constraints.append((field.name, "bad_name", ~is_valid_path(field.name)))
        elif field.dataType == TEXT and field.name not in table.long_texts:
            max_length = (
                MAX_FOLDER_LENGTH if field.name in table.folders else MAX_TEXT_LENGTH
            )
            constraints.append(
                (field.name, "too_long", F.expr(f"length({field.name}) > {max_length}"))
            )
    return constraints


def with_rejection_reason(
    rows: DataFrame,
    staging_table: Table,
    sources: DataFrame,
    files: DataFrame,
    used_ids: DataFrame | None = None,
) -> DataFrame:
    """Select the columns of ``staging_table`` and add each row's first rejection ``reason``, or null if it is valid.

    The reasons are ``unknown_source``, ``unknown_file``, ``too_long``, ``missing`` and ``repeated_id``. The last applies
    to every row whose ``row_id`` is duplicated or in ``used_ids``. Null foreign keys are allowed.
    """
    rows = rows.select(*staging_table.columns)
    ids = (
        rows.select("row_id")
        if used_ids is None
        else rows.select("row_id").union(used_ids)
    )
    duplicate_ids = materialize(ids.groupBy("row_id").count().filter("count > 1"))
    lookups = {"source_id": sources, "file_id": files, "row_id": duplicate_ids}
    flagged = rows.withColumn("_spread", F.xxhash64(*staging_table.columns))
    for key, lookup in lookups.items():
        flagged = lookup_join(
            flagged,
            lookup.selectExpr(key, f"true AS _has_{key}"),
            key,
            "_spread",
            "left",
            hot_in=rows,
        )
    constraints = sorted(
        _build_constraints(staging_table),
        key=lambda constraint: constraint[1] == "missing",
    )
    reasons = [
        F.expr(
            "if(source_id IS NOT NULL AND _has_source_id IS NULL, 'unknown_source', NULL)"
        ),
        F.expr(
            "if(file_id IS NOT NULL AND _has_file_id IS NULL, 'unknown_file', NULL)"
        ),
        *(F.when(is_violated, violation) for _, violation, is_violated in constraints),
        F.expr("if(_has_row_id, 'repeated_id', NULL)"),
    ]
    return flagged.select(*staging_table.columns, F.coalesce(*reasons).alias("reason"))


def constraint_report(rows: DataFrame, table: Table) -> DataFrame:
    """Report the number of violating rows and their lowest id for each of the table's constraints."""
    constraint_aggs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(violation).alias("fault"),
            F.count_if(is_violated).alias("failing_rows"),
            F.min(F.when(is_violated, F.col(table.id_column))).alias("first_id"),
        )
        for column, violation, is_violated in _build_constraints(table)
    ]
    totals = rows.agg(F.array(*constraint_aggs).alias("outcomes"))
    return totals.select(F.lit(table.name).alias("table_name"), F.inline("outcomes"))


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that pass every rule checked by ``implausible_bars``."""
    return bars.filter(f"NOT ({_VIOLATES_ANY_RULE})")


def implausible_bars(bars: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule, with the name of the bar's source file."""
    checks_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in _BAR_RULES.items()
    )
    violations = bars.filter(_VIOLATES_ANY_RULE).selectExpr(
        "*", f"explode(array_compact(array({checks_sql}))) AS rule"
    )
    enriched = lookup_join(
        violations, files.select("file_id", "file_name"), "file_id", "bar_id", "left"
    )
    return enriched.select("bar_id", "rule", "symbol_id", "trade_date", "file_name")


def find_source_discrepancies(bars: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Return days on which two sources' closes for a symbol differ by more than ``tolerance_pct`` of the larger one.

    Bars are first deduplicated to the latest per source, so each symbol and day has at most one row per source.
    """
    closes = (
        bars.dropna(subset=[*BAR_KEY, "close"])
        .groupBy(*BAR_KEY)
        .agg(F.max_by("close", "bar_id").alias("close"))
    )
    join_keys = ["symbol_id", "trade_date"]
    left, right = (
        closes.selectExpr(
            *join_keys, f"source_id AS source_{side}", f"close AS close_{side}"
        )
        for side in "ab"
    )
    higher = "greatest(close_a, close_b)"
    lower = "least(close_a, close_b)"
    margins = ((100 - tolerance_pct, higher), (-100, lower)), (
        (100, higher),
        (tolerance_pct - 100, lower),
    )
    exceeds_tolerance = F.least(*(sign_of_sum(*terms) for terms in margins)) > 0
    relative_gap = "abs(double(close_a) - double(close_b)) / greatest(abs(double(close_a)), abs(double(close_b)))"
    return (
        left.join(right, join_keys)
        .filter("source_a < source_b")
        .filter(exceeds_tolerance)
        .selectExpr(
            *join_keys,
            "source_a",
            "source_b",
            "close_a",
            "close_b",
            f"{relative_gap} AS relative_gap",
        )
    )
