"""Validate approximations against exact results and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from closebook import Snapshot, Warehouse
from closebook.analytics import kernels, peers, sketches
from closebook.models import anomalies, segments, symbol_types, volume
from closebook.plans import reports
from closebook.queries import analytics, sql
from closebook.schema import BARS, SYMBOLS
from tests.support.compare import assert_matches_sql, connect, values
from tests.support.rows import day, series, symbol

pytestmark = pytest.mark.usefixtures("scalable_plans")
LISTED_BARS = "bars JOIN symbols USING (symbol_id) WHERE exchange_id IS NOT NULL"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir, tmp_path):
    return Warehouse.adopt(Snapshot(spark, sample_dir), str(tmp_path), [BARS, SYMBOLS])


def test_approx_active_symbols_are_within_tolerance_of_exact_counts(spark, folder):
    expected = connect(folder).execute(
        f"""SELECT exchange_id, date_trunc('month', trade_date)::DATE AS month, count(*), count(DISTINCT symbol_id)
            FROM {LISTED_BARS} GROUP BY ROLLUP (exchange_id, month) ORDER BY 1, 2"""
    )
    actual = values(
        analytics.approx_active_symbols(spark, folder),
        "exchange_id",
        "month_start",
        "bar_count",
        "active_symbols",
        "level",
    )
    for (*key, estimate, level), (*expected_key, exact_count) in zip(
        actual, expected.fetchall(), strict=True
    ):
        assert key == expected_key and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )
        assert level == ("month", "exchange", "all")[key.count(None)]


def test_approx_active_symbols_stay_accurate_at_high_cardinality(spark):
    symbols = spark.range(300_000).selectExpr(
        "id AS symbol_id", "id % 2 AS exchange_id"
    )
    estimates = sketches.active_symbols(
        symbols.selectExpr("symbol_id", "DATE '2024-01-05' AS trade_date"), symbols
    )
    assert all(
        row.active_symbols == pytest.approx(row.bar_count, rel=0.05)
        for row in estimates.collect()
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    groups = connect(folder).execute(
        f"""SELECT exchange_id, year(trade_date), measure, list(value ORDER BY value)
            FROM (FROM {LISTED_BARS}) UNPIVOT (value FOR measure IN (close, volume)) GROUP BY ALL ORDER BY 1, 2, 3"""
    )
    actual = values(analytics.approx_price_volume_quantiles(spark, folder))
    for row, (*key, sorted_values) in zip(actual, groups.fetchall(), strict=True):
        assert list(row[:4]) == [*key, len(sorted_values)] and list(row[4:]) == sorted(
            row[4:]
        )
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(sorted_values, value) + 1,
                bisect_right(sorted_values, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_values))
                <= 0.01 * len(sorted_values) + 1
                for rank in ranks
            )


def test_quantiles_preserve_decimal_precision(snapshot_of):
    price = Decimal("123456789012345678901.23456789")
    snapshot = snapshot_of(symbols=[symbol(1, "A")], bars=series(1, [price]))
    quantiles = sketches.price_volume_quantiles(
        snapshot.read(BARS), snapshot.read(SYMBOLS)
    )
    assert values(quantiles, "measure", "p10", "p99") == [
        ("close", price, price),
        ("volume", 100, 100),
    ]


@pytest.mark.parametrize(
    ("block_size", "slack", "share"), [(1024, 1e-9, 1), (32, 0.1, 0.9)]
)
def test_correlated_peers_are_within_tolerance_of_brute_force(
    snapshot_of, block_size, slack, share
):
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(0, 0.02, (12, 61))[rng.integers(12, size=400)]
    closes = (
        50 * np.cumprod(1 + sector_returns + rng.normal(0, 0.02, (400, 61)), axis=1)
    ).round(2)
    closes[300:] = closes[300]
    closes_by_symbol = {
        **dict(enumerate(closes)),
        400: [7] * 61,
        401: closes[0][:60],
        402: closes[0],
        403: closes[1],
        404: closes[2],
    }
    exchange_by_symbol = {402: 2, 403: 2, 404: 3}
    snapshot = snapshot_of(
        symbols=[
            symbol(symbol_id, "T", exchange_by_symbol.get(symbol_id, 1))
            for symbol_id in closes_by_symbol
        ],
        bars=[
            row
            for symbol_id, prices in closes_by_symbol.items()
            for row in series(symbol_id, prices)
        ],
    )
    pairs = peers.correlated_peers(
        snapshot.read(BARS), snapshot.read(SYMBOLS), block_size=block_size
    )
    actual_peers = defaultdict(list)
    for symbol_id, *peer in values(pairs):
        actual_peers[symbol_id].append(peer)

    assert sorted(actual_peers) == [*range(400), 402, 403] and [
        peer[:3] for peer in actual_peers[402]
    ] == [[1, 2, 403]]
    exact = np.corrcoef((closes[:, 1:] / closes[:, :-1] - 1).clip(-0.25, 0.25))
    np.fill_diagonal(exact, -2)
    within_tolerance = []
    for symbol_id in range(400):
        ranks, _, peer_ids, correlations = map(list, zip(*actual_peers[symbol_id]))
        assert ranks == [1, 2, 3, 4, 5] and len(set(peer_ids)) == 5
        assert (
            correlations
            == sorted(correlations, reverse=True)
            == pytest.approx(exact[symbol_id, peer_ids], abs=1e-6)
        )
        within_tolerance += list(
            correlations >= np.sort(exact[symbol_id])[:-6:-1] - slack
        )
    assert np.mean(within_tolerance) >= share


def test_small_peer_groups_have_high_recall_with_thousands_of_blocks():
    rng = np.random.default_rng(1)
    num_blocks = 2000
    block_size = 32
    returns = np.repeat(rng.normal(size=(num_blocks * block_size // 8, 60)), 8, axis=0)
    returns += 0.65 * rng.normal(size=returns.shape)
    returns_pdf = pd.DataFrame(
        {
            "exchange_id": 1,
            "symbol_id": range(len(returns)),
            "returns": list(returns),
            "blocks": num_blocks,
        }
    )
    shares_block = np.zeros((len(returns) // 8, 8, 8), bool)
    for codes_pdf in kernels.direction_codes([returns_pdf]):
        block_ids = (
            codes_pdf["code"].to_numpy().argsort().argsort() // block_size
        ).reshape(-1, 8)
        shares_block |= block_ids[:, :, None] == block_ids[:, None, :]
    assert np.minimum(shares_block.sum(axis=2) - 1, 5).mean() >= 0.95 * 5


def test_proposed_types_beat_majority_class_baseline(sample):
    symbol_files = sample.files(SYMBOLS)
    predictions = reports.publish_proposed_types(sample)
    [(labeled_count, accuracy, baseline_accuracy)] = values(
        sample.read("proposed_types_accuracy")
    )
    assert labeled_count >= 50 and accuracy >= baseline_accuracy + 0.1
    assert (
        accuracy
        == predictions.where("known_type = predicted_type").count() / labeled_count
    )
    assert sample.files(SYMBOLS) == symbol_files


def test_every_symbol_with_bars_is_classified(spark, folder):
    predictions = analytics.classify_symbol_types(spark, folder)
    assert predictions.where(
        "(predicted_type BETWEEN 0 AND 3 AND confidence BETWEEN 0 AND 1) IS NOT TRUE"
    ).isEmpty()
    reference_sql = """SELECT symbol_id, CASE WHEN type_id BETWEEN 0 AND 3 THEN type_id END AS known_type
        FROM symbols SEMI JOIN bars USING (symbol_id)"""
    assert_matches_sql(
        predictions.select("symbol_id", "known_type"), reference_sql, folder
    )


def test_type_prediction_has_no_label_leakage(sample):
    [(max_symbol_id,)] = values(
        sample.read(BARS).join(sample.read(SYMBOLS), "symbol_id"), "max(symbol_id)"
    )
    predicate = f"symbol_id = {max_symbol_id}"
    results = set()
    for label in (0, 3, "NULL"):
        relabelled = sample.read(SYMBOLS).withColumn(
            "type_id", F.expr(f"if({predicate}, {label}, type_id)")
        )
        predictions = symbol_types.predict_types(relabelled, sample.read(BARS))
        results.update(
            values(
                predictions.where(predicate), "predicted_type", "round(confidence, 8)"
            )
        )
    assert len(results) == 1


@pytest.mark.parametrize("type_id", [4, 2])
def test_type_prediction_defaults_to_share_without_training_labels(
    snapshot_of, type_id
):
    snapshot = snapshot_of(
        symbols=[symbol(1, "A", type_id=type_id)], bars=series(1, [None])
    )
    assert values(
        symbol_types.predict_types(snapshot.read(SYMBOLS), snapshot.read(BARS)),
        "predicted_type",
    ) == [(0,)]


def test_clusters_are_compact_around_their_centroids(spark, folder):
    segmented = analytics.cluster_symbols(spark, folder)
    reference_sql = f"""WITH {sql.render_sql("parts/returns")}
        SELECT symbol_id, stddev_samp(move) AS volatility, ln(avg(close)) AS log_price,
               ln(1 + avg(greatest(volume, 0))) AS log_volume
        FROM moves GROUP BY 1 HAVING count(move) >= 20"""
    assert_matches_sql(segmented.drop("cluster"), reference_sql, folder)

    rows = np.array(values(segmented))
    points = rows[:, 1:4] / rows[:, 1:4].std(axis=0)
    clusters = rows[:, 4].astype(int)
    distances = np.stack(
        [
            ((points - points[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ],
        1,
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        distances[np.arange(len(rows)), clusters].sum()
        <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("symbols", [1, 7])
def test_segmentation_handles_fewer_distinct_points_than_clusters(snapshot_of, symbols):
    bars = snapshot_of(
        bars=[
            row for symbol_id in range(symbols) for row in series(symbol_id, [3] * 21)
        ]
    ).read(BARS)
    assert values(segments.segment_symbols(bars), "cluster") == [(0,)] * symbols


def test_forecasts_cover_the_last_sixty_days(spark, folder):
    forecasts = analytics.forecast_volume(spark, folder)
    assert all(
        0 < predicted < np.inf for (predicted,) in values(forecasts, "predicted_volume")
    )
    reference_sql = f"""WITH {sql.render_sql("parts/series")}
        SELECT symbol_id, trade_date, volume, lag(volume) OVER by_date AS previous_volume
        FROM series WHERE volume > 0 WINDOW by_date AS (PARTITION BY symbol_id ORDER BY trade_date)
        QUALIFY row_number() OVER by_date > 20 AND trade_date > (SELECT max(trade_date) - 60 FROM bars)"""
    assert_matches_sql(forecasts.drop("predicted_volume"), reference_sql, folder)


def test_forecasts_beat_previous_volume_baseline(sample):
    reports.publish_volume_forecasts(sample)
    [(_, model_error, baseline_error)] = values(sample.read("volume_forecast_errors"))
    assert model_error <= 0.9 * baseline_error


def test_forecasts_have_no_lookahead_bias(snapshot_of):
    volumes = np.random.default_rng(2).integers(100, 900, 150)
    results = []
    for factor in (1, 1000):
        scaled_volumes = np.concatenate([volumes[:120], volumes[120:] * factor])
        forecasts = volume.forecast_volume(
            snapshot_of(bars=series(1, [1] * 150, volume=scaled_volumes)).read(BARS)
        )
        results.append(
            values(
                forecasts.where(F.col("trade_date") <= day(120)),
                "trade_date",
                "round(predicted_volume, 6)",
            )
        )
    assert len(results[0]) == 31 and results[0] == results[1]


@pytest.mark.parametrize("days", [30, 81, 120])
def test_forecast_falls_back_to_recent_mean_without_training_signal(snapshot_of, days):
    forecasts = volume.forecast_volume(
        snapshot_of(bars=series(1, [1] * days)).read(BARS)
    )
    assert set(values(forecasts, "round(predicted_volume, 6)")) == {(100,)}


def test_anomaly_ranking_flags_injected_errors_but_not_splits_crashes_or_one_tick_moves(
    snapshot_of,
):
    rng = np.random.default_rng(3)
    closes = 50 * np.cumprod(1 + rng.normal(0, 0.01, (20, 120)), axis=1)
    volumes = rng.lognormal(10, 0.3, (20, 120)).round()
    closes[:, 30] *= 0.7
    closes[4, 60:] /= 2
    closes[1, 50] *= 100
    volumes[2, 70] *= 100
    highs = closes * rng.uniform(1.005, 1.02, closes.shape)
    highs[3, 90] *= 10
    bars = [
        row
        for symbol_id in range(20)
        for row in series(
            symbol_id,
            closes[symbol_id].round(4),
            high=highs[symbol_id].round(4),
            volume=volumes[symbol_id],
        )
    ]
    one_tick_bars = series(
        20, ["0.00000005"] * 50 + ["0.00000006"] + ["0.00000005"] * 50
    )
    snapshot = snapshot_of(
        symbols=[symbol(symbol_id, "T") for symbol_id in range(21)],
        bars=bars + one_tick_bars,
    )
    ranked = anomalies.rank_anomalies(snapshot.read(BARS), snapshot.read(SYMBOLS))
    assert values(ranked, "place", "symbol_id", "trade_date", "reason") == [
        (1, 1, day(50), "price_spike"),
        (2, 3, day(90), "wide_range"),
        (3, 2, day(70), "odd_volume"),
    ]
