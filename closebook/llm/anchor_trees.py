"""Task-local similarity search over a block of candidates, pruned with a spanning tree of anchors.

For a child anchor a, its parent p and a candidate c, ``|a.c - p.c| <= |a - p| * |c|``. A candidate's score bounds
at the parent therefore bound its score at the child, and the dot product is recomputed only for candidates whose
bounds overlap the child's score windows. The other candidates propagate their widened bounds down the tree.

Candidates are sorted by label, so each anchor scans only the slices with eligible labels. If a batch has none, the
anchor just adds its edge length to the accumulated distance passed to its children.
"""

from typing import NamedTuple

import numpy as np

ROOT = -1
# Candidate batch size per tree traversal. A batch fits in the CPU cache and narrows the windows for the next batch.
CANDIDATES_AT_ONCE = 4096
# Edge lengths are padded by this fraction of their endpoints' norms, which far exceeds the bounds' rounding error.
_ROUNDING_TOLERANCE = 1e-9


class LabeledVectors(NamedTuple):
    """Integer vectors, one per row, with their ids and numerically encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


class AnchorTree(NamedTuple):
    """Each anchor's parent index and distance to that parent, in topological order. A root's parent is the origin."""

    parents: np.ndarray
    distances: np.ndarray


def build_spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, AnchorTree]:
    """Run Prim's algorithm and return the row visit order and the minimum spanning tree indexed in that order."""
    points = vectors.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    sq_distances = norms[:, None] ** 2 + norms**2 - 2 * points @ points.T
    min_sq_distances = np.full(len(points), np.inf)
    parents = np.full(len(points), ROOT)
    order = []
    for position in range(len(points)):
        order.append(node := int(min_sq_distances.argmin()))
        sq_distances[:, node] = min_sq_distances[node] = np.inf
        is_closer = sq_distances[node] < min_sq_distances
        min_sq_distances[is_closer], parents[is_closer] = (
            sq_distances[node, is_closer],
            position,
        )
    points, parents = points[order], parents[order]
    parent_points = np.where((parents == ROOT)[:, None], 0, points[parents])
    margin = _ROUNDING_TOLERANCE * (
        norms[order] + np.linalg.norm(parent_points, axis=1)
    )
    return np.array(order), AnchorTree(
        parents, np.linalg.norm(points - parent_points, axis=1) + margin
    )


class ScoreWindows:
    """One anchor's target score ranges, each tracking the ``top_k`` highest-scoring candidates seen so far."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, top_k: int):
        self._lows = lows.copy()
        self._highs = highs
        self._count = top_k
        self._ids = self._scores = np.zeros(0, np.int64)
        self.low = lows.min()
        self.high = highs.max()
        self._lowest_high = highs.min()

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into each window's top k, and raise each full window's lower bound to its k-th score."""
        in_range = (self.low <= scores) & (scores <= self.high)
        if not in_range.any():
            return
        ids = np.concatenate([self._ids, ids[in_range]])
        scores = np.concatenate([self._scores, scores[in_range]])
        # The top k scores within every upper bound outrank lower scores in all windows, so prune before sorting.
        if len(bounded_scores := scores[scores <= self._lowest_high]) > self._count:
            meets_cutoff = (
                scores >= np.partition(bounded_scores, -self._count)[-self._count]
            )
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((ids, -scores))
        self._ids, self._scores = ids[order], scores[order]
        indices, is_filled = self._places()
        is_full = is_filled[:, -1]
        self._lows[is_full] = self._scores[indices[is_full, -1]]
        top_indices = np.flatnonzero(np.bincount(indices[is_filled]))
        self._ids, self._scores, self.low = (
            self._ids[top_indices],
            self._scores[top_indices],
            self._lows.min(),
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, candidate id and score of each match."""
        indices, is_filled = self._places()
        return (
            is_filled.nonzero()[0],
            self._ids[indices[is_filled]],
            self._scores[indices[is_filled]],
        )

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        negated_scores = -self._scores
        indices = negated_scores.searchsorted(-self._highs)[:, None] + np.arange(
            self._count
        )
        return (
            indices,
            indices < negated_scores.searchsorted(-self._lows, "right")[:, None],
        )


def search(
    anchors: LabeledVectors,
    tree: AnchorTree,
    windows: list[ScoreWindows],
    candidates: LabeledVectors,
    same_label: bool,
) -> int:
    """Fill each anchor's windows with matching candidates and return the number of scores computed.

    If ``same_label`` is true, match other rows with the anchor's label. Otherwise match rows with a different label.
    """
    order = np.argsort(candidates.labels, kind="stable")
    batches = np.array_split(order, -(-len(order) // CANDIDATES_AT_ONCE))
    return sum(
        _traverse_tree(
            anchors,
            tree,
            windows,
            LabeledVectors(*(array[batch] for array in candidates)),
            same_label,
        )
        for batch in batches
    )


def _traverse_tree(
    anchors: LabeledVectors,
    tree: AnchorTree,
    windows: list[ScoreWindows],
    batch: LabeledVectors,
    same_label: bool,
) -> int:
    """Search one batch of candidates along the tree and return the number of scores computed.

    Each node passes its children every candidate's last computed score, the path length since that score, and a
    pending distance shared by all candidates.
    """
    norms = np.linalg.norm(batch.values, axis=1)
    dtype = _select_exact_dtype(
        norms.max() * np.linalg.norm(anchors.values, axis=1).max()
    )
    queries = anchors.values.astype(dtype)
    values = batch.values.astype(dtype)
    num_scores = 0
    parents, distances = (array.tolist() for array in tree)
    starts, stops = (
        batch.labels.searchsorted(anchors.labels, side).tolist()
        for side in ("left", "right")
    )
    last_child = {parent: child for child, parent in enumerate(parents)}
    bounds = {ROOT: (np.zeros(len(norms)), np.zeros(len(norms)), 0.0)}
    for node, (parent, distance, node_windows, start, stop) in enumerate(
        zip(parents, distances, windows, starts, stops)
    ):
        last_scores, path_lengths, shared_distance = (
            bounds.pop(parent) if last_child[parent] == node else bounds[parent]
        )
        shared_distance += distance
        label_ranges = (
            [(start, stop)] if same_label else [(0, start), (stop, len(norms))]
        )
        if spans := [
            slice(first, last) for first, last in label_ranges if first < last
        ]:
            last_scores = last_scores.copy()
            path_lengths = path_lengths + shared_distance
            shared_distance = 0.0
        for span in spans:
            max_delta = path_lengths[span] * norms[span]
            overlaps = (last_scores[span] + max_delta >= node_windows.low) & (
                last_scores[span] - max_delta <= node_windows.high
            )
            if same_label:
                overlaps &= batch.ids[span] != anchors.ids[node]
            # If every row overlaps, index with the slice to avoid copying the vectors.
            rows = span if overlaps.all() else span.start + np.flatnonzero(overlaps)
            scores = values[rows] @ queries[node]
            last_scores[rows], path_lengths[rows] = scores, 0
            node_windows.offer(batch.ids[rows], scores.astype(np.int64))
            num_scores += len(scores)
        if node in last_child:
            bounds[node] = last_scores, path_lengths, shared_distance
    return num_scores


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that exactly represents every partial sum of a score up to ``max_score``."""
    return (
        np.float32
        if max_score < 2**23
        else np.float64 if max_score < 2**52 else np.int64
    )
