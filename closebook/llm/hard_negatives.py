"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Spanning trees of similar anchors are built once. Blocks of trees are then cogrouped with blocks of candidates into
tiles of bounded size, where the trees' bounds prune unnecessary score computations (see ``anchor_trees``). The first
search finds the positives, whose scores define the score windows for a second search for negatives. Both are exact.
Vectors are never broadcast or collected, and blocks are split by size only, so frequent labels and duplicate vectors
cannot skew a task. When searching for positives, a row is replicated only to blocks with anchors of its label.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm import anchor_trees, ragged
from closebook.llm.anchor_trees import ROOT, AnchorTree, LabeledVectors, ScoreWindows
from closebook.operators.numbering import number_rows
from closebook.operators.skew import lookup_join
from closebook.scratch import materialize, materialize_with_metrics

# Upper bound on the score between any two valid vectors.
MAX_SCORE = 1 << 62

_ANCHORS_PER_TREE = 1024
_TREE_SCHEMA = "anchor_id long, label string, vector array<long>, width int, tree long, node long, parent long, distance double"
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), pa.int64()
    )
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: float = 256,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Build (anchor, positive, negative) training triplets from rows of ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to ``floor(scale * x)``, and a score is the inner product with the anchor, so scores
    are exact integers. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives
    are the top ``num_positives`` other rows with the same label. Each positive is paired with the top
    ``num_negatives`` rows with a different label whose score, as a percentage of the positive's, lies within
    ``percent_range`` (inclusive). Rows that score higher are likely to be mislabelled positives.

    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Each task holds about ``tile_values`` components per side; this does not affect the result.

    Rows are dropped if their id, label or vector is null, if a component is null or non-finite, or if their
    self-score exceeds ``MAX_SCORE``. Rows are deduplicated by id, keeping the one that sorts last. Only vectors of
    the same dimension are compared. Other columns are ignored. The result is empty if there are no anchors or rows.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for.")
    rows, metrics = materialize_with_metrics(
        _quantize_embeddings(embeddings, is_anchor, scale),
        values="coalesce(sum(width), 0)",
        widest="greatest(max(width), 1)",
    )
    trees, tree_count = _build_anchor_trees(rows.filter("is_anchor"))
    trees_per_block = max(1, tile_values // (metrics["widest"] * _ANCHORS_PER_TREE))
    anchor_blocks = max(1, math.ceil(tree_count / trees_per_block))
    min_row_blocks = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / anchor_blocks
    )
    search = partial(
        _search,
        row_blocks=max(math.ceil(metrics["values"] / tile_values), min_row_blocks),
    )
    trees = trees.withColumn(
        "anchor_block", F.expr(f"tree * {anchor_blocks} div {max(tree_count, 1)}")
    )
    all_candidates = rows.withColumn(
        "anchor_block", F.expr(f"explode(sequence(0L, {anchor_blocks - 1}))")
    )
    positive_candidates = (
        _join_same_label_blocks(rows, trees) if anchor_blocks > 1 else all_candidates
    )

    unbounded_trees = trees.withColumn(
        "windows", F.expr(f"array({_score_window_sql(-MAX_SCORE, MAX_SCORE)})")
    )
    positives = search(
        unbounded_trees, positive_candidates, num_positives, same_label=True
    )
    low, high = (
        f"CAST(score AS decimal(19)) * {int(percent)} / 100"
        for percent in percent_range
    )
    window_sql = _score_window_sql(f"ceil({low})", f"floor({high})", "vec_id", "score")
    windows = materialize(
        positives.groupBy("anchor_id").agg(
            F.expr(f"collect_list({window_sql}) AS windows")
        )
    )
    # Keep anchors without positives, with an empty score window, because their children's bounds depend on them.
    windows_or_empty = F.expr(
        f"coalesce(windows, array({_score_window_sql(MAX_SCORE, -MAX_SCORE)}))"
    )
    bounded_trees = trees.join(windows, "anchor_id", "left").withColumn(
        "windows", windows_or_empty
    )
    return search(
        bounded_trees, all_candidates, num_negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_window_sql(
    low: int | str,
    high: int | str,
    positive_id: str = "NULL",
    positive_score: str = "NULL",
) -> str:
    low, high = (
        f"least(greatest({bound}, {-MAX_SCORE - 1}), {MAX_SCORE + 1})"
        for bound in (low, high)
    )
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return f"struct({', '.join(f'bigint({value}) AS {name}' for name, value in fields.items())})"


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Quantize the embeddings, drop invalid rows and deduplicate by id.

    Null, non-finite and out-of-range components are replaced with a sentinel that fails the ``MAX_SCORE`` check.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**32, F.floor(scaled)).otherwise(1 << 32)

    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform("embedding", quantize).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    non_null_rows = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL")
    # The explode blocks predicate pushdown of the next filter, which would otherwise quantize each vector twice.
    rows = non_null_rows.select(
        F.col("vec_id").cast("long"), F.explode(F.array(row)).alias("row")
    )
    valid_rows = rows.filter(
        f"aggregate(row.vector, 0D, (total, x) -> total + double(x) * x) <= {MAX_SCORE}"
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(F.max("row").alias("row"))
    return deduplicated.selectExpr("vec_id", "row.*", "size(row.vector) AS width")


def _build_anchor_trees(anchors: DataFrame) -> tuple[DataFrame, int]:
    """Build spanning trees over the anchors and return them with the tree count.

    Anchors are sorted by label and component signs so that similar anchors share a tree, which keeps edges short.
    """
    signs = F.transform("vector", lambda x: x < 0)
    numbered, count = number_rows(
        anchors, "place", ["width", "label", signs, "vec_id"], after=-1
    )
    grouped = numbered.withColumn(
        "tree", F.expr(f"place div {_ANCHORS_PER_TREE}")
    ).groupBy("width", "tree")
    return materialize(
        grouped.applyInArrow(_build_anchor_tree, _TREE_SCHEMA)
    ), math.ceil(count / _ANCHORS_PER_TREE)


def _build_anchor_tree(anchors: pa.Table) -> pa.Table:
    anchors = anchors.sort_by("place")
    order, tree = anchor_trees.build_spanning_tree(_to_matrix(anchors))
    anchors = anchors.take(order)
    anchor_columns = {
        name: anchors[name] for name in ("label", "vector", "width", "tree")
    }
    edge_columns = {
        "node": np.arange(len(order)),
        "parent": tree.parents,
        "distance": tree.distances,
    }
    return pa.table({"anchor_id": anchors["vec_id"], **anchor_columns, **edge_columns})


def _join_same_label_blocks(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Replicate each row to every ``anchor_block`` with anchors of its width and label. These blocks are contiguous."""
    blocks = F.sequence(F.min("anchor_block"), F.max("anchor_block")).alias(
        "anchor_block"
    )
    routed = lookup_join(
        rows,
        materialize(trees.groupBy("width", "label").agg(blocks)),
        ["width", "label"],
        "vec_id",
    )
    return routed.withColumn("anchor_block", F.explode("anchor_block"))


def _search(
    trees: DataFrame, rows: DataFrame, count: int, same_label: bool, row_blocks: int
) -> DataFrame:
    """Return the top ``count`` rows in each of the anchors' score ``windows``, ranking per tile and then globally."""
    tile_keys = ("width", "anchor_block", "row_block")
    candidates = rows.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {row_blocks}) AS row_block"
    )
    anchors = trees.selectExpr(
        "*", f"explode(sequence(0L, {row_blocks - 1})) AS row_block"
    )
    tiles = anchors.groupBy(*tile_keys).cogroup(candidates.groupBy(*tile_keys))
    tile_results = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, count, same_label),
        ", ".join(f"{name} long" for name in _SEARCH_RESULT_SCHEMA.names),
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return tile_results.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, count: int, same_label: bool
) -> pa.Table:
    if not len(anchors) or not len(candidates):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    anchors = anchors.sort_by([("tree", "ascending"), ("node", "ascending")])
    parents = anchors["parent"].to_numpy()
    tree_offsets = np.arange(len(anchors)) - anchors["node"].to_numpy()
    forest = AnchorTree(
        np.where(parents == ROOT, ROOT, parents + tree_offsets),
        anchors["distance"].to_numpy(),
    )

    flat_windows = pa.Table.from_struct_array(pc.list_flatten(anchors["windows"]))
    anchor_idx = pc.list_parent_indices(anchors["windows"]).to_numpy()
    starts, _ = ragged.runs(anchor_idx)
    bounds = (
        np.split(flat_windows[name].to_numpy(), starts[1:]) for name in ("low", "high")
    )
    windows = [ScoreWindows(lows, highs, count) for lows, highs in zip(*bounds)]

    labels = anchors["label"].unique()
    queries = _vectors(anchors, "anchor_id", labels)
    candidate_vectors = _vectors(candidates, "vec_id", labels)
    anchor_trees.search(queries, forest, windows, candidate_vectors, same_label)

    window_idx, ids, scores = zip(
        *(anchor_windows.found() for anchor_windows in windows)
    )
    window_idx = np.concatenate(
        [start + local_idx for start, local_idx in zip(starts, window_idx)]
    )
    positives = (
        flat_windows.select(["positive_id", "positive_score"]).take(window_idx).columns
    )
    columns = [
        queries.ids[anchor_idx[window_idx]],
        *positives,
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, _SEARCH_RESULT_SCHEMA.names)


def _vectors(rows: pa.Table, id_column: str, labels: pa.Array) -> LabeledVectors:
    label_codes = pc.index_in(rows["label"], labels).fill_null(-1)
    return LabeledVectors(
        rows[id_column].to_numpy(), label_codes.to_numpy(), _to_matrix(rows)
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values, lengths = ragged.from_lists(rows["vector"])
    return values.reshape(len(rows), lengths[0])
