"""Tests for the as-of and similarity joins, checked against brute-force results and under data skew."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from closebook.operators import price_matches
from closebook.operators.as_of import range_partitioned_as_of_join
from closebook.plans import calendar, maintenance
from closebook.queries import reports, sql, symbols
from closebook.schema import BARS, SYMBOLS
from closebook.scratch import materialize
from tests.support.compare import assert_matches_sql, values
from tests.support.rows import bar, day, series, staged, symbol

pytestmark = pytest.mark.usefixtures("scalable_plans", "many_partitions")


def test_as_of_join_distributes_skewed_key_and_timestamp_and_matches_brute_force(spark):
    rng = random.Random(1)
    keys = ["hot"] * 18 + ["rare", None]

    def sample_timestamp(*hot_timestamps):
        return rng.choice([*hot_timestamps, rng.randrange(1000), rng.randrange(1000)])

    # Long gaps on the right side force values to be forward-filled across several partition boundaries.
    right_rows = [
        (rng.choice(keys), sample_timestamp(100) // 100 * 100 or None, i)
        for i in range(600)
    ]
    right_rows = [row for row in right_rows if row[1] not in range(300, 800)]
    left_rows = [
        (i, rng.choice([*keys, "absent"]), sample_timestamp(100, 100) or None)
        for i in range(3000)
    ]
    joined_df = range_partitioned_as_of_join(
        spark.createDataFrame(left_rows, "id int, key string, asked int"),
        spark.createDataFrame(right_rows, "key string, known int, turn int"),
        *(["key"], "asked", "known", "turn"),
    )

    def find_latest_match(key, as_of_ts):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and None not in (row[1], as_of_ts) and row[1] <= as_of_ts
        ]
        return max(candidates, default=(None, None))

    actual = values(joined_df, "*", "spark_partition_id()")
    assert [row[:-1] for row in actual] == [
        (*left_row, *find_latest_match(*left_row[1:])) for left_row in left_rows
    ]
    assert max(Counter(row[-1] for row in actual).values()) < len(left_rows) / 2
    assert len({row[-1] for row in actual if row[1:3] == ("hot", 100)}) > 1


def test_intraday_lookbacks_clamp_to_month_end_and_ignore_dst(spark, snapshot_of):
    end_times = [
        datetime(2018, *parts)
        for parts in ((2, 28, 9), (8, 31, 9), (11, 4, 0, 30), (11, 4, 1, 30))
    ]
    periods = [
        staged(key, None, None, 3 + key, end_ts=end_ts)
        for key, end_ts in enumerate(end_times)
    ]
    growth_df = reports.coin_intraday_growth(
        spark, snapshot_of(stage_crypto=periods).folder
    )
    actual = {
        row[:2]: row[2:]
        for row in values(
            growth_df, "row_id", "lookback", "historic_row_id", "percent_growth"
        )
    }
    assert actual[0, "hour"] == (None, None) and actual[1, "six_months"] == (
        0,
        Decimal("0.333333"),
    )
    assert actual[3, "hour"] == (2, Decimal("0.2")) and actual[3, "day"] == (
        1,
        Decimal("0.5"),
    )


def test_similarity_join_finds_all_matches_at_threshold_and_prunes_candidate_pairs(
    spark, snapshot_of
):
    rng, histories = random.Random(2), []
    for i in range(60):
        days = sorted(
            rng.sample(range(-30, 300 if i % 4 == 0 else 50), rng.choice([30, 45, 60]))
        )
        # Every symbol closes at 1 on every tenth day, and the other prices have low cardinality.
        known_closes = {
            offset: 1 if offset % 10 == 0 else rng.randrange(2, 120) for offset in days
        }
        unknown_closes = dict(list(known_closes.items())[i % 3 * 5 :]) | dict.fromkeys(
            range(400, 400 + i % 2 * 40), 500
        )
        min_length = min(len(known_closes), len(unknown_closes))
        mismatched_days = [
            offset for offset in unknown_closes if offset in known_closes
        ][::3][: min_length // 5 + (i % 5 == 0)]
        histories += [
            known_closes,
            unknown_closes | dict.fromkeys(mismatched_days, 1000 + i),
        ]
    quotes = [
        (key, day(offset), close)
        for key, closes in enumerate(histories)
        for offset, close in closes.items()
    ]
    snapshot = snapshot_of(
        symbols=[
            symbol(key, f" t{key // 4}" if key % 3 else f"T{key // 4}", 1 - key % 2)
            for key in range(120)
        ],
        bars=[bar(key, *quote) for key, quote in enumerate(quotes)],
    )
    matches_df = materialize(symbols.match_symbols_by_prices(spark, snapshot.folder))
    assert_matches_sql(
        matches_df, sql.render_sql("match_symbols_by_prices"), snapshot.folder
    )
    assert (
        matches_df.filter(
            "5 * shared_days = 4 * least(unknown_days, known_days)"
        ).count()
        > 20
    )

    histories_df = materialize(
        price_matches.collect_price_histories(
            snapshot.read(SYMBOLS), snapshot.read(BARS), 20
        )
    )
    assert price_matches.find_candidate_pairs(histories_df, 80).count() < 60 * 60 / 10


def test_symbols_merge_only_into_unambiguous_best_match(warehouse_of):
    # Each symbol's ticker, exchange, first close and number of days.
    listings = {
        1: ("BRK-B", 0, 100, 34),
        2: ("BRK.B", 1, 100, 30),
        3: ("BRK-B", 2, 100, 25),
    }
    listings |= {
        4: ("DUAL", 0, 200, 30),
        5: ("OTHER", 1, 200, 30),
        6: (" dual", 2, 200, 30),
    }
    listings |= {
        7: ("TWIN", 0, 300, 30),
        8: ("TWA", 1, 300, 30),
        9: ("TWB", 2, 300, 30),
        10: ("NEW", 0, 400, 0),
    }
    warehouse = warehouse_of(
        symbols=[
            symbol(key, ticker, exchange_id)
            for key, (ticker, exchange_id, _, _) in listings.items()
        ],
        bars=[
            row
            for key, (_, _, first_close, days) in listings.items()
            for row in series(key, range(first_close, first_close + days))
        ],
    )
    calendar.publish_calendar(warehouse)
    original_bars = values(warehouse.read(BARS))
    unmerged = [
        (7, "TWIN", 2, "ambiguous", None, 30, 0),
        (10, "NEW", 0, "unmatched", None, None, 0),
    ]
    merged = [(1, "BRK-B", 2, "merged", 2, 30, 34), (4, "DUAL", 2, "merged", 6, 30, 30)]
    for expected_decisions in (merged + unmerged, unmerged):
        assert (
            values(maintenance.merge_symbols_by_prices(warehouse)) == expected_decisions
        )
        assert values(warehouse.read(BARS)) == [
            (*row[:2], {1: 2, 4: 6}.get(row[2], row[2]), *row[3:])
            for row in original_bars
        ]
        assert values(warehouse.read(SYMBOLS), "symbol_id") == [
            (key,) for key in listings if key not in (1, 4)
        ]

    symbol_counts = Counter(
        (listings[key][1], trade_date)
        for key, trade_date in set(
            values(warehouse.read(BARS), "symbol_id", "trade_date")
        )
    )
    calendar_rows = values(
        warehouse.read(calendar.CALENDAR), "exchange_id", "trade_date", "symbol_count"
    )
    assert calendar_rows == sorted(
        (*key, count) for key, count in symbol_counts.items()
    )
