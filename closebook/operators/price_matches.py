"""Match listings by price history, using an exact set-similarity join on dates and closes.

Two histories match if at most m quotes of the shorter one are missing from the other. When it is split into disjoint
chunks, at most m contain a mismatch, so one of any m + 1 chunks appears in full in the other history. Each symbol thus
probes with only its m + 1 chunks that are rarest on the other side (prefix filtering), and only the resulting
candidate pairs are compared.

A chunk (the ``piece`` column) holds the quotes of two adjacent days. Many symbols share a close on one day, but few do
on two consecutive days, so chunks stay selective in a market of any size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.text import normalize_text
from closebook.operators.relational import last_per_key
from closebook.operators.series import build_daily_series
from closebook.operators.skew import lookup_join
from closebook.schema import UNKNOWN_EXCHANGE
from closebook.scratch import materialize


def find_matching_histories(
    symbols: DataFrame, bars: DataFrame, min_percent: int = 80, min_closes: int = 20
) -> DataFrame:
    """Return every pair of an unknown-exchange symbol and a known listing with matching daily closes.

    Closes must be identical on at least ``min_percent`` of the shorter series' days. Tickers do not affect matching.
    Series with fewer than ``min_closes`` distinct closes are excluded, since flat prices can't identify a listing.
    """
    histories = materialize(collect_price_histories(symbols, bars, min_closes))
    unknown = histories.selectExpr(
        "symbol_id AS unknown_id", "symbol AS unknown_symbol", "quotes AS unknown"
    )
    known = histories.selectExpr(
        "symbol_id AS known_id",
        "exchange_id",
        "symbol AS known_symbol",
        "quotes AS known",
    )
    pairs = (
        find_candidate_pairs(histories, min_percent)
        .join(unknown, "unknown_id")
        .join(known, "known_id")
    )
    # Cast to strings because array_intersect uses a hash table for strings but not for structs.
    shared_quotes = F.array_intersect(
        *(F.col(side).cast("array<string>") for side in ("unknown", "known"))
    )
    quote_arrays = {
        "unknown_days": "unknown",
        "known_days": "known",
        "shared_days": shared_quotes,
    }
    return pairs.select(
        *("unknown_id", "known_id", "exchange_id", "unknown_symbol", "known_symbol"),
        (normalize_text("unknown_symbol") == normalize_text("known_symbol")).alias(
            "same_ticker"
        ),
        *(
            F.size(quotes).cast("bigint").alias(name)
            for name, quotes in quote_arrays.items()
        ),
    ).filter(f"100 * shared_days >= {min_percent} * least(unknown_days, known_days)")


def select_merge_targets(
    symbols: DataFrame, bars: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each unknown-exchange symbol's merge target, if any, from the output of ``find_matching_histories``.

    Matches are ranked by most shared days, then by ticker equality. Tied listings can't be distinguished by price,
    so the symbol's ``status`` is ambiguous and its ``target_id`` is null. A symbol with no match is unmatched.
    """
    rank_cols = ["shared_days", "same_ticker"]
    score_groups = matches.groupBy(
        F.col("unknown_id").alias("symbol_id"), *rank_cols
    ).agg(
        F.count("*").alias("listings"),
        F.expr("if(count(*) = 1, min(known_id), NULL) AS target_id"),
    )
    best_matches = last_per_key(
        score_groups, ["symbol_id"], rank_cols, F.sum("listings").alias("matches")
    )
    bar_counts = bars.groupBy("symbol_id").agg(F.count("*").alias("bars"))
    unknown = symbols.filter(F.col("exchange_id") == UNKNOWN_EXCHANGE).join(
        bar_counts, "symbol_id", "left"
    )
    return unknown.join(best_matches, "symbol_id", "left").selectExpr(
        "symbol_id",
        "symbol",
        "coalesce(matches, 0) AS matches",
        "CASE WHEN matches IS NULL THEN 'unmatched' WHEN target_id IS NULL THEN 'ambiguous' ELSE 'merged' END status",
        "target_id",
        "shared_days",
        "if(target_id IS NULL, 0, bars) AS bars_moved",
    )


def collect_price_histories(
    symbols: DataFrame, bars: DataFrame, min_closes: int
) -> DataFrame:
    """Collect each symbol's ``quotes`` in date order. Arrays are bounded at one quote per day, whatever the bar count."""
    quotes = F.expr(
        "sort_array(collect_list(struct(unix_date(trade_date) AS day, close))) AS quotes"
    )
    series = build_daily_series(bars).groupBy("symbol_id").agg(quotes)
    listings = symbols.filter(F.col("exchange_id") >= UNKNOWN_EXCHANGE).select(
        "symbol_id", "exchange_id", "symbol"
    )
    return series.filter(F.size(F.array_distinct("quotes.close")) >= min_closes).join(
        listings, "symbol_id"
    )


def find_candidate_pairs(histories: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate (``unknown_id``, ``known_id``) pairs: all true matches and few false positives."""
    if not 50 < min_percent <= 100:
        raise ValueError(
            "Histories must share more than half of their days, or no piece need stay whole."
        )
    chunks = _hash_chunks(histories)
    chunk_counts = chunks.groupBy("piece").agg(
        F.count_if("is_unknown").alias("unknown"), F.count("*").alias("holders")
    )
    shared_counts = materialize(
        chunk_counts.filter("0 < unknown AND unknown < holders")
    )
    shared_chunks = materialize(
        lookup_join(chunks, shared_counts, "piece", spread_by="symbol_id")
    )

    # Chunks absent from the other side rank as the rarest, so they fill prefix slots without adding candidates.
    symbol_window = Window.partitionBy("symbol_id")
    other_side_count = F.expr("if(is_unknown, holders - unknown, unknown)")
    rank = (
        F.col("pieces")
        - F.count("*").over(symbol_window)
        + F.row_number().over(symbol_window.orderBy(other_side_count, "piece"))
    )
    ranked = shared_chunks.filter("is_whole").withColumn("place", rank)
    prefixes = materialize(
        ranked.filter(f"place <= days * {100 - min_percent} div 100 + 1")
    )

    other_side = shared_chunks.selectExpr(
        "piece",
        "NOT is_unknown AS is_unknown",
        "symbol_id AS other_id",
        "days AS other_days",
    )
    candidates = prefixes.join(other_side, ["piece", "is_unknown"]).filter(
        "days <= other_days"
    )
    return candidates.selectExpr(
        "if(is_unknown, symbol_id, other_id) AS unknown_id",
        "if(is_unknown, other_id, symbol_id) AS known_id",
    ).distinct()


def _hash_chunks(histories: DataFrame) -> DataFrame:
    """Hash each history's chunks and its individual quotes, since one quote may be a whole chunk of another history."""
    chunk_id = "shiftright(quote.day, 1)"
    starts_pair, ends_pair = (
        f"(shiftright(get(quotes, {index}).day, 1) <=> {chunk_id})"
        for index in ("i + 1", "i - 1")
    )
    quote_hash = f"struct(xxhash64(quote) AS piece, NOT ({starts_pair} OR {ends_pair}) AS is_whole)"
    pair_hash = "struct(xxhash64(quote, quotes[i + 1]) AS piece, true AS is_whole)"
    hashes = f"flatten(transform(quotes, (quote, i) -> if({starts_pair}, array({quote_hash}, {pair_hash}), array({quote_hash}))))"
    hashed_histories = histories.selectExpr(
        "symbol_id",
        f"exchange_id = {UNKNOWN_EXCHANGE} AS is_unknown",
        "size(quotes) AS days",
        f"size(array_distinct(transform(quotes, quote -> {chunk_id}))) AS pieces",
        f"{hashes} AS hashes",
    )
    return hashed_histories.selectExpr("*", "inline_outer(hashes)").drop("hashes")
