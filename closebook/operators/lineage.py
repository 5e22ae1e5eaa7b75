"""Row-level lineage: metadata derived from source files, and audit summaries per file and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import paths
from closebook.functions.text import normalize_text
from closebook.operators.graphs import find_ancestors
from closebook.operators.numbering import number_in_groups
from closebook.operators.relational import union_all
from closebook.operators.skew import lookup_join


def split_file_paths(files: DataFrame) -> DataFrame:
    """Split each registered path into the components that loads use to derive exchanges and tickers."""
    extractors = {
        "dir": paths.directory,
        "short_name": paths.short_name,
        "stem": paths.stem,
        "first_token": paths.first_token,
        "prefix": paths.name_prefix,
        "parent_folder": paths.parent_folder,
        "is_valid": paths.is_valid_path,
    }
    return files.select(
        "file_id",
        *[extract("file_name").alias(name) for name, extract in extractors.items()],
    )


def resolve_file_exchanges(
    files: DataFrame, exchanges: DataFrame, extract_code: Callable[[str], Column]
) -> DataFrame:
    """Extract each file's ``exchange_code`` from its path and look up the lowest matching ``exchange_id``."""
    exchange_ids = exchanges.groupBy(normalize_text("code").alias("exchange_code")).agg(
        F.min("exchange_id").alias("exchange_id")
    )
    file_codes = files.select(
        "file_id", normalize_text(extract_code("file_name")).alias("exchange_code")
    )
    return file_codes.join(exchange_ids, "exchange_code", "left")


def with_lock_state(
    df: DataFrame, files: DataFrame, spread_by: str, hot_in: DataFrame | None = None
) -> DataFrame:
    """Add ``file_locked``: whether the row's current file is locked, or null if it has no registered file."""
    return lookup_join(
        df,
        files.selectExpr("file_id", "is_locked AS file_locked"),
        "file_id",
        spread_by,
        "left",
        hot_in,
    )


def count_rows_per_file(
    bars: DataFrame, symbols: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the bar date range and the ``bars``, ``symbols`` and ``exchanges`` row counts per ``file_id``."""
    dimensions = {"symbols": symbols, "exchanges": exchanges}
    dfs = [bars.selectExpr("file_id", "trade_date", "'bars' AS kind")]
    dfs += [
        df.selectExpr("file_id", "NULL AS trade_date", f"'{kind}' AS kind")
        for kind, df in dimensions.items()
    ]
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in ("bars", *dimensions)
    ]
    date_range = F.min("trade_date").alias("first_date"), F.max("trade_date").alias(
        "last_date"
    )
    return union_all(dfs).groupBy("file_id").agg(*date_range, *counts)


def lock_coverage(
    bars: DataFrame, symbols: DataFrame, exchanges: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the rows loads may overwrite, per table and source. Bars with no registered file are also protected."""
    tables = {"bars": bars, "symbols": symbols, "exchanges": exchanges}
    lineage = union_all(
        df.select(F.lit(name).alias("table_name"), "source_id", "file_id")
        for name, df in tables.items()
    )
    file_counts = lineage.groupBy(*lineage.columns).agg(F.count("*").alias("n"))
    return (
        file_counts.join(
            files.selectExpr("file_id", "is_locked AS file_locked"), "file_id", "left"
        )
        .groupBy("table_name", "source_id")
        .agg(
            F.expr("sum(n) AS total_rows"),
            F.expr("sum(if(file_locked, n, 0)) AS locked_rows"),
            F.expr("sum(if(file_locked IS NULL, n, 0)) AS unfiled_rows"),
            F.expr(
                "sum(if(coalesce(file_locked, table_name = 'bars'), 0, n)) AS updatable_rows"
            ),
        )
    )


def build_file_audit(
    files: DataFrame, sources: DataFrame, bars: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Report each registered file's load number for its path, its current row counts and its arrival delay."""
    loads = number_in_groups(
        files.select("file_id", "file_name", "is_locked", "source_id", "changed_at"),
        "load_number",
        key=["file_name"],
        order=["changed_at", "file_id"],
    )
    bar_stats = bars.groupBy("file_id").agg(
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    symbol_counts = symbols.groupBy("file_id").agg(F.count("*").alias("symbol_count"))
    return (
        loads.join(
            sources.selectExpr("source_id", "name AS source_name"), "source_id", "left"
        )
        .join(bar_stats, "file_id", "left")
        .join(symbol_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "file_name",
            "is_locked",
            "source_name",
            "int(load_number) AS load_number",
            "coalesce(bar_count, 0) AS bar_count",
            "coalesce(symbol_count, 0) AS symbol_count",
            "first_date",
            "last_date",
            "datediff(date(changed_at), last_date) AS delay_days",
        )
    )


def roll_up_sources(sources: DataFrame, files: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each source's root and depth, with bar and file counts rolled up over it and its descendants."""
    row_flags = bars.selectExpr("source_id", "1 AS bars", "0 AS files").union(
        files.selectExpr("source_id", "0", "1")
    )
    direct_counts = row_flags.groupBy(F.col("source_id").alias("node")).agg(
        F.sum("bars").alias("bars"), F.sum("files").alias("files")
    )
    ancestors = find_ancestors(
        sources.selectExpr("source_id AS node", "parent_id AS parent")
    )
    totals = (
        ancestors.join(direct_counts, "node", "left")
        .groupBy(F.col("ancestor").alias("source_id"))
        .agg(
            F.expr("coalesce(sum(bars) FILTER (WHERE steps = 0), 0) AS own_bars"),
            F.expr("coalesce(sum(bars), 0) AS total_bars"),
            F.expr("coalesce(sum(files), 0) AS total_files"),
        )
    )
    root_ids = sources.filter("parent_id IS NULL").selectExpr("source_id AS ancestor")
    roots = ancestors.join(root_ids, "ancestor").selectExpr(
        "node AS source_id", "ancestor AS root_id", "steps AS depth"
    )
    return (
        sources.select("source_id", "name")
        .join(roots, "source_id", "left")
        .join(totals, "source_id")
    )
