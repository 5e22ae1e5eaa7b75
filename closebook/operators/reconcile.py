"""Reconciliation reports for manually reviewing which symbols refer to the same entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions import paths
from closebook.functions.text import is_blank, normalize_text
from closebook.operators.graphs import connected_components
from closebook.operators.numbering import number_in_groups, number_rows
from closebook.operators.relational import last_per_key
from closebook.operators.skew import lookup_join
from closebook.operators.symbol_merge import with_ticker
from closebook.schema import UNKNOWN_EXCHANGE
from closebook.scratch import materialize


def _with_exchange(symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    exchange_lookup = exchanges.selectExpr(
        "exchange_id", "code AS exchange_code", "description AS exchange_description"
    )
    return with_ticker(symbols).join(exchange_lookup, "exchange_id")


def match_files_to_symbols(
    staged_rows: DataFrame, files: DataFrame, symbols: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the listings that each staged per-ticker file would load into."""
    columns = ["exchange_code", "symbol", "file_token", "file_name"]
    staged_files = (
        files.join(staged_rows.select("file_id").distinct(), "file_id")
        .select("file_name")
        .distinct()
        .withColumn("file_token", paths.first_token("file_name"))
        .withColumn("ticker", normalize_text("file_token"))
    )
    # Deduplicate both sides before the join so that duplicate files and listings don't cause fan-out.
    listings = (
        _with_exchange(symbols, exchanges)
        .select("ticker", "exchange_code", "symbol")
        .distinct()
    )
    return staged_files.join(listings, "ticker").select(*columns).orderBy(*columns)


def find_duplicate_tickers(symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return all listings of duplicate tickers. Listings without an exchange are counted but not returned."""
    duplicates = with_ticker(symbols).groupBy("ticker").count().filter("count > 1")
    return (
        lookup_join(
            _with_exchange(symbols, exchanges),
            duplicates,
            "ticker",
            spread_by="symbol_id",
            how="left_semi",
        )
        .orderBy("ticker", "name", "exchange_code", "exchange_description", "symbol_id")
        .select("symbol_id", "symbol", "name", "exchange_code", "exchange_description")
    )


def match_unknown_exchange_symbols(
    symbols: DataFrame, exchanges: DataFrame, sources: DataFrame, files: DataFrame
) -> DataFrame:
    """Join unknown-exchange symbols to known listings by ticker, including the source and file of each side."""
    symbol_lineage = (
        _with_exchange(symbols, exchanges)
        .join(files.select("file_id", "file_name"), "file_id")
        .join(
            sources.selectExpr("source_id", "name AS source_name"), "source_id", "left"
        )
    )
    output_cols = {
        "id": "symbol_id",
        "source": "source_name",
        "exchange": "exchange_code",
        "symbol": "symbol",
        "file": "file_name",
    }

    def select_side(prefix: str, comparison: str) -> DataFrame:
        columns = [
            f"{column} AS {prefix}_{label}" for label, column in output_cols.items()
        ]
        return symbol_lineage.filter(
            f"exchange_id {comparison} {UNKNOWN_EXCHANGE}"
        ).selectExpr("ticker", *columns)

    return (
        select_side("unknown", "=")
        .join(select_side("known", ">"), "ticker")
        .select(
            *[
                f"{prefix}_{label}"
                for label in output_cols
                for prefix in ("unknown", "known")
            ]
        )
        .orderBy(
            "unknown_source",
            "known_source",
            "unknown_exchange",
            "known_exchange",
            "unknown_id",
            "known_id",
        )
    )


def find_symbols_without_source(symbols: DataFrame) -> DataFrame:
    """Return symbols with a null source. Orphaned source ids are reported by the foreign key check."""
    return symbols.filter("source_id IS NULL").drop("source_id")


def match_staged_symbols(symbols: DataFrame, manual_rows: DataFrame) -> DataFrame:
    """Join existing symbols to staged manual-list rows by ticker."""
    existing_cols = ["symbol", "name", "exchange_id", "source_id"]
    staged_aliases = {
        name: f"staged_{name}"
        for name in ("symbol", "description", "source_id", "file_id")
    }
    staged_rows = (
        with_ticker(manual_rows)
        .select("ticker", "row_id", *staged_aliases)
        .withColumnsRenamed(staged_aliases)
    )
    return (
        with_ticker(symbols)
        .join(staged_rows, "ticker")
        .select("symbol_id", "row_id", *existing_cols, *staged_aliases.values())
    )


def build_name_history(list_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Build each listing's name history from the staged symbol lists, as versioned validity periods (SCD Type 2).

    The number of rows per listing is unbounded, so adjacent rows are compared with a self-join on consecutive
    row numbers rather than a window partitioned by listing.
    """
    listing_key = ["exchange_code", "symbol"]
    file_exchanges = files.select(
        "file_id",
        normalize_text(paths.parent_folder("file_name")).alias("exchange_code"),
    )
    listing_names = (
        list_rows.filter(~is_blank("code") & F.isnotnull("name"))
        .join(file_exchanges.filter("exchange_code IS NOT NULL"), "file_id")
        .select(
            "exchange_code",
            normalize_text("code").alias("symbol"),
            "changed_at",
            "row_id",
            "name",
            "file_id",
        )
    )
    snapshot_key = [*listing_key, "changed_at"]
    snapshots = number_rows(
        last_per_key(listing_names, snapshot_key, ["row_id"]), "edition", snapshot_key
    ).rows
    previous_names = snapshots.selectExpr(
        *listing_key, "name", "edition + 1 AS edition"
    )
    name_changes = snapshots.join(previous_names, previous_names.columns, "left_anti")
    versions = number_in_groups(name_changes, "version", listing_key, ["changed_at"])
    end_times = versions.selectExpr(
        *listing_key, "version - 1 AS version", "changed_at AS valid_to"
    )
    return versions.join(end_times, [*listing_key, "version"], "left").selectExpr(
        *listing_key,
        "int(version) AS version",
        "name",
        "changed_at AS valid_from",
        "valid_to",
        "file_id",
    )


def company_groups(symbols: DataFrame, max_symbols_per_name: int = 20) -> DataFrame:
    """Group symbols into connected components by shared ticker or name, using the lowest symbol id as the group id.

    A name shared by more than ``max_symbols_per_name`` symbols is treated as a placeholder and creates no edges. To avoid
    enumerating all pairs, each ticker's symbols are collapsed into one node, and each name links its nodes in a star.
    """
    ticker, name = (
        F.nullif(normalize_text(column), F.lit("")).alias(column)
        for column in ("symbol", "name")
    )
    match_keys = symbols.select("symbol_id", ticker, name)
    ticker_nodes = (
        match_keys.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.min("symbol_id").alias("node"))
    )
    nodes = lookup_join(
        match_keys, ticker_nodes, "symbol", spread_by="symbol_id", how="left"
    )
    nodes = materialize(
        nodes.selectExpr("symbol_id", "name", "coalesce(node, symbol_id) AS node")
    )

    name_stats = nodes.groupBy("name").agg(
        F.min("node").alias("hub"), F.count("*").alias("bearers")
    )
    hubs = name_stats.filter(F.col("bearers").between(2, max_symbols_per_name))
    edges = lookup_join(nodes, hubs, "name", spread_by="symbol_id").selectExpr(
        "node AS a", "hub AS b"
    )
    grouped = lookup_join(
        nodes, connected_components(edges), "node", spread_by="symbol_id", how="left"
    )
    grouped = materialize(
        grouped.selectExpr("symbol_id", "coalesce(component, node) AS group_id")
    )

    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(grouped, group_sizes, "group_id", spread_by="symbol_id").select(
        "symbol_id", "group_id", "group_size"
    )
