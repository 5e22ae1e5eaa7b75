"""Company-level reports. A company is the set of listings that share a name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import company_key, normalize_text
from closebook.operators.relational import prefilter_by_ids
from closebook.operators.skew import lookup_join


def bar_count(bars: DataFrame) -> DataFrame:
    """Return the bar count, both as a number and formatted with thousands separators."""
    return bars.agg(F.count("*").alias("bar_count")).withColumn(
        "formatted", F.format_number("bar_count", 0)
    )


def to_single_bar_summaries(bars: DataFrame) -> DataFrame:
    """Convert each bar to a price history summary that covers only that bar."""
    return bars.selectExpr(
        "*", "1L AS bar_count", "trade_date AS first_date", "trade_date AS last_date"
    )


def pool_summaries(
    summaries: DataFrame, key: str | list[str], *totals: Column
) -> DataFrame:
    """Aggregate price history summaries by ``key``, along with any extra aggregates in ``totals``."""
    return summaries.groupBy(key).agg(
        F.sum("bar_count").alias("bar_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("volume").alias("volume"),
        *totals,
    )


def company_summary(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each company's bar count, date range, lowest low, highest high and total volume.

    Bars are pre-aggregated by symbol, so the join processes one row per symbol.
    """
    return aggregate_by_company(to_single_bar_summaries(bars), symbols)


def aggregate_by_company(summaries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Aggregate summaries that have a ``symbol_id`` into one row per company."""
    companies = symbols.select("symbol_id", company_key().alias("company"))
    return pool_summaries(
        pool_summaries(summaries, "symbol_id").join(companies, "symbol_id"), "company"
    )


def get_company_listings(symbols: DataFrame, company: str) -> DataFrame:
    return symbols.filter(normalize_text("name") == normalize_text(F.lit(company)))


def get_price_history(
    bars: DataFrame,
    symbols: DataFrame,
    sources: DataFrame,
    exchanges: DataFrame,
    company: str,
) -> DataFrame:
    """Return every bar of the listings named ``company``, with its exchange and source, ordered by date."""
    listings = get_company_listings(symbols, company)
    measures = ("open", "close", "high", "low", "volume")
    exchange_codes = exchanges.selectExpr("exchange_id", "code AS exchange_code")
    listing_lookup = listings.select("symbol_id", "exchange_id", "name").join(
        exchange_codes, "exchange_id"
    )
    company_bars = lookup_join(
        prefilter_by_ids(bars, listings.select("symbol_id")),
        listing_lookup,
        "symbol_id",
        spread_by="bar_id",
    )
    return (
        lookup_join(
            company_bars,
            sources.selectExpr("source_id", "name AS source_name"),
            "source_id",
            spread_by="bar_id",
        )
        .select(
            "bar_id", "exchange_code", "source_name", "name", "trade_date", *measures
        )
        .orderBy("trade_date", "bar_id")
    )
