import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import anchor_trees, hard_negatives, queries
from closebook.llm.anchor_trees import ROOT, LabeledVectors, ScoreWindows
from closebook.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import values
from tests.support.rows import read_rows

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def reference_triples(
    rows, anchor_stride, num_positives=5, num_negatives=3, window_pct=(50, 95)
):
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    }
    triples = []
    for anchor_id, (anchor_label, anchor_vector) in vectors.items():
        if anchor_id % anchor_stride:
            continue
        scored = [
            (
                sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in vectors.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        ]
        scored.sort(key=lambda candidate: (-candidate[0], candidate[1]))
        for positive_score, positive_id, _ in [
            candidate for candidate in scored if candidate[2]
        ][:num_positives]:
            low, high = (pct * positive_score for pct in window_pct)
            negatives = [
                (vec_id, score)
                for score, vec_id, same_label in scored
                if not same_label and low <= 100 * score <= high
            ]
            for rank, (vec_id, score) in enumerate(negatives[:num_negatives], 1):
                triples.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return sorted(triples)


def generate_clustered_vectors(count, dim, noise_std, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(6, dim))[
        rng.integers(6, size=count)
    ] + noise_std * rng.normal(size=(count, dim))


def test_sample_triples_match_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_rows(sample_dir, "embeddings")
    ]
    actual = values(
        queries.training_triples(queries.read_table(spark, sample_dir, "embeddings"))
    )
    assert actual == reference_triples(rows, 50) and len(actual) > 100


def test_handles_label_skew_and_duplicates_across_tiles_and_trees(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_TREE", 16)
    points = generate_clustered_vectors(600, 6, 0.3)
    points[::3] = points[0]
    rows = [
        (i - 300, 0 if i % 2 else i % 7, point.tolist())
        for i, point in enumerate(points)
    ]
    triples_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        F.col("vec_id") % 4 == 0,
        2,
        4,
        (20, 100),
        tile_values=300,
    )
    assert values(triples_df) == reference_triples(rows, 4, 2, 4, (20, 100))


def test_positive_search_replicates_rows_only_to_blocks_with_same_label(
    spark, monkeypatch
):
    original_search = hard_negatives._search
    row_counts = {}

    def search_spy(trees, rows, count, same_label, row_blocks):
        row_counts[same_label] = rows.count()
        return original_search(trees, rows, count, same_label, row_blocks)

    monkeypatch.setattr(hard_negatives, "_search", search_spy)
    monkeypatch.setattr(hard_negatives, "_ANCHORS_PER_TREE", 20)
    rows = [
        (vec_id, vec_id % 11, point.tolist())
        for vec_id, point in enumerate(generate_clustered_vectors(200, 4, 0.3))
    ]
    triples_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        F.col("vec_id") % 2 == 0,
        tile_values=150,
    )
    assert values(triples_df) == reference_triples(rows, 2)
    assert row_counts[False] == 5 * len(rows) and len(rows) < row_counts[
        True
    ] < 1.5 * len(rows)


def test_score_window_is_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {2: 96, 3: 95, 4: 49, 6: 50, 5: 50, 7: 50}
    rows = [
        (0, 1, [1.0]),
        (1, 1, [100.0]),
        *((vec_id, 2, [float(score)]) for vec_id, score in scores.items()),
    ]
    triples_df = mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), F.col("vec_id") == 0, scale=1
    )
    assert values(triples_df) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 5, 100, 50),
        (0, 1, 3, 6, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (vec_id, vec_id % 3, point.tolist())
        for vec_id, point in enumerate(generate_clustered_vectors(40, 3, 1))
    ]
    valid_rows += [
        (41, 0, [0.0] * 3),
        (42, 9, [1.0] * 3),
        (43, 0, [4e6, 1.0, -3e6]),
        (44, 0, [4e6 + 0.3, 1.0, -3e6]),
    ]
    valid_rows += [
        (45, 1, [3e6 + 0.1, 1.0, -3e6]),
        (50, 0, []),
        (51, 0, []),
        (52, 1, []),
    ]
    valid_rows += [(60, 0, [1.0]), (61, 0, [1.0]), (62, 1, [0.7]), (63, 0, [-1.0])]
    invalid_rows = [
        (None, 0, [1.0] * 3),
        (70, None, [1.0] * 3),
        (71, 0, None),
        (60, 0, [0.5]),
    ]
    invalid_rows += [
        (80 + i, 0, [1.0, x, 1.0])
        for i, x in enumerate([None, math.nan, math.inf, -math.inf, 1e300])
    ]
    df = spark.createDataFrame(
        valid_rows + valid_rows[:5] + invalid_rows, EMBEDDINGS_SCHEMA
    )
    df = with_conflicting_columns(
        df, "vector", "width", "row", "is_anchor", "score", "rank", "windows"
    )
    assert values(mine_hard_negatives(df, F.lit(True))) == reference_triples(
        valid_rows, 1
    )
    assert values(mine_hard_negatives(df, F.lit(False))) == []
    assert values(mine_hard_negatives(df.filter("false"), F.lit(True))) == []


def test_builds_minimum_spanning_tree():
    points = np.array([[0, 10], [50, 10], [1, 10], [52, 10], [4, 14]])
    order, tree = anchor_trees.build_spanning_tree(points)
    assert order.tolist() == [0, 2, 4, 1, 3] and tree.parents.tolist() == [
        ROOT,
        0,
        1,
        2,
        3,
    ]
    assert tree.distances == pytest.approx([10, 1, 5, math.hypot(46, 4), 2])


def test_pruning_skips_most_scores_for_similar_anchors_without_losing_recall(
    monkeypatch,
):
    monkeypatch.setattr(anchor_trees, "CANDIDATES_AT_ONCE", 500)
    points = np.floor(256 * generate_clustered_vectors(3000, 32, 0.05)).astype(np.int64)
    candidates = LabeledVectors(np.arange(3000), np.arange(3000) % 5, points)
    order, tree = anchor_trees.build_spanning_tree(points[:200])
    anchors = LabeledVectors(*(column[order] for column in candidates))
    highs = (anchors.values**2).sum(axis=1)
    windows = [
        ScoreWindows(np.array([high // 2]), np.array([high]), 3) for high in highs
    ]

    assert (
        anchor_trees.search(anchors, tree, windows, candidates, same_label=False)
        < 200 * 3000 / 4
    )
    for label, scores, high, anchor_windows in zip(
        anchors.labels, anchors.values @ points.T, highs, windows
    ):
        eligible = np.flatnonzero(
            (candidates.labels != label) & (high // 2 <= scores) & (scores <= high)
        )
        assert (
            anchor_windows.found()[1].tolist()
            == sorted(eligible, key=lambda vec_id: (-scores[vec_id], vec_id))[:3]
        )


@pytest.mark.parametrize("same_label", [True, False])
def test_pruning_bounds_hold_when_anchor_has_no_matches_in_batch(
    monkeypatch, same_label
):
    monkeypatch.setattr(anchor_trees, "CANDIDATES_AT_ONCE", 70)
    points = np.floor(4 * generate_clustered_vectors(900, 5, 0.4)).astype(np.int64)
    candidates = LabeledVectors(
        np.arange(900), np.minimum(np.arange(900) % 6, 3), points
    )
    order, tree = anchor_trees.build_spanning_tree(points[:150])
    anchors = LabeledVectors(*(column[order] for column in candidates))
    window_bounds = [
        (
            np.array([self_score // 4, self_score // 2]),
            np.array([self_score // 2, self_score]),
        )
        for self_score in (anchors.values**2).sum(axis=1)
    ]
    windows = [ScoreWindows(lows, highs, 3) for lows, highs in window_bounds]

    anchor_trees.search(anchors, tree, windows, candidates, same_label)
    for anchor_id, label, scores, (lows, highs), anchor_windows in zip(
        *anchors[:2], anchors.values @ points.T, window_bounds, windows
    ):
        eligible = np.flatnonzero(
            ((candidates.labels == label) == same_label) & (candidates.ids != anchor_id)
        )
        ranked = sorted(eligible, key=lambda vec_id: (-scores[vec_id], vec_id))
        expected = (
            [vec_id for vec_id in ranked if low <= scores[vec_id] <= high][:3]
            for low, high in zip(lows, highs)
        )
        assert anchor_windows.found()[1].tolist() == sum(expected, [])
