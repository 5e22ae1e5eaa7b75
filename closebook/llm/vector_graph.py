"""A flat proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019)."""

from collections.abc import Iterator

import numpy as np

from closebook.llm.ragged import lengths_to_offsets, ranges, runs

_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 128, 480
_ROWS_PER_MEDOID = 64


def iter_query_blocks(count: int) -> Iterator[np.ndarray]:
    """Yield row indices in batches that limit the memory use of ``NeighbourGraph.search``."""
    return (
        np.arange(start, min(start + _QUERIES_AT_ONCE, count))
        for start in range(0, count, _QUERIES_AT_ONCE)
    )


class NeighbourGraph:
    """A proximity graph whose nodes are the rows of ``vectors``. Searches treat its edges as undirected."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self._vectors = vectors.astype(np.float32, copy=False)
        size = len(vectors)
        edges = np.sort(
            np.concatenate([sources * size + targets, targets * size + sources])
        )
        sources, self._targets = np.divmod(edges[runs(edges)[0]], size)
        self._degrees = np.bincount(sources, minlength=size)
        self._starts = lengths_to_offsets(self._degrees)
        # Use several medoids: a single one would lie in the largest near-duplicate cluster and could trap the search.
        centres = spherical_centres(
            self._vectors, size // _ROWS_PER_MEDOID + 1, steps=2
        )
        self._medoids = np.unique((centres @ self._vectors.T).argmax(axis=1))

    def search(
        self,
        queries: np.ndarray,
        beam: int,
        min_cosine: float = np.inf,
        entry_points: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run a greedy beam search from the medoids and return query-node cosines, with -inf for unvisited nodes.

        A node is expanded while it ranks in the top ``beam``. The beam also grows to include every node at or above
        ``min_cosine``, so the search ends only when the whole range has been explored. Searches continued from
        another shard also start from their ``entry_points``. Cosines are computed only for visited nodes.
        """
        queries = queries.astype(np.float32, copy=False)
        size = len(self._vectors)
        cosines = np.full((len(queries), size), -np.inf, np.float32)
        flat_cosines = cosines.reshape(-1)
        top_cosines = np.full((len(queries), beam), -np.inf, np.float32)
        is_reached = np.zeros(cosines.shape, bool)
        is_reached[:, self._medoids] = True
        if entry_points is not None:
            is_reached[np.arange(len(queries)), entry_points] = True
        discovered = np.flatnonzero(is_reached)
        queue = np.zeros(0, np.int64)
        width = 1
        while len(discovered) or len(queue):
            query_ids, nodes = np.divmod(discovered, size)
            flat_cosines[discovered] = new_cosines = _pair_cosines(
                queries, query_ids, self._vectors, nodes
            )
            is_better = new_cosines > top_cosines[:, 0][query_ids]
            top_cosines = _merge_top_k(
                top_cosines, query_ids[is_better], new_cosines[is_better]
            )

            # Expand the closest nodes first, since their neighbours evict most other candidates from the beam.
            queue = np.concatenate([queue, discovered])
            queue = queue[
                flat_cosines[queue]
                >= np.minimum(top_cosines[:, 0], min_cosine)[queue // size]
            ]
            is_next = (
                flat_cosines[queue]
                >= np.minimum(top_cosines[:, -width], min_cosine)[queue // size]
            )
            (query_ids, nodes), queue, width = (
                np.divmod(queue[is_next], size),
                queue[~is_next],
                min(2 * width, beam),
            )
            degrees = self._degrees[nodes]
            reached = (
                np.repeat(query_ids * size, degrees)
                + self._targets[ranges(self._starts[nodes], degrees)]
            )
            is_reached = np.zeros(cosines.size, bool)
            is_reached[reached] = True
            discovered = np.flatnonzero(is_reached & (flat_cosines == -np.inf))
        return cosines


def _pair_cosines(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each query-node pair, in batches that fit in the CPU cache."""
    cosines = np.empty(len(nodes), np.float32)
    for start in range(0, len(nodes), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        np.vecdot(
            queries.take(query_ids[batch], axis=0),
            vectors.take(nodes[batch], axis=0),
            out=cosines[batch],
        )
    return cosines


def _merge_top_k(
    top_cosines: np.ndarray, query_ids: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Merge new cosines into each query's top k, returned in ascending order. ``query_ids`` must be sorted."""
    counts = np.bincount(query_ids, minlength=len(top_cosines))
    new_cosines = np.full((len(top_cosines), counts.max()), -np.inf, np.float32)
    new_cosines[query_ids, ranges(0, counts)] = cosines
    return np.sort(np.hstack([top_cosines, new_cosines]), axis=1)[
        :, -top_cosines.shape[1] :
    ]


def build_neighbours(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists of up to ``degree`` out-neighbours per node, padded with -1.

    Nodes are inserted in random order, in batches no larger than the current graph (Manohar et al., 2024). Each
    node's neighbours are selected from the nodes visited while searching for it. Every node links to an earlier one,
    so the graph is connected even if near-duplicates are numerous enough to fill each other's adjacency lists.
    """
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order].astype(np.float32)
    neighbours = np.full((len(order), degree), -1)
    size = 1
    while size < len(vectors):
        nodes = np.arange(size, min(2 * size, size + _QUERIES_AT_ONCE, len(vectors)))
        graph = NeighbourGraph(
            vectors[:size], np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
        )
        candidates = _nearest_visited(graph.search(vectors[nodes], beam), 2 * degree)
        neighbours[nodes] = robust_prune(vectors, nodes, candidates, degree, alpha)
        size += len(nodes)
    return np.where(neighbours >= 0, order[neighbours], -1)[np.argsort(order)]


def _nearest_visited(cosines: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` nearest visited nodes for each query, nearest first and padded with -1."""
    cutoffs = np.sort(cosines, axis=1)[:, -count:][:, :1]
    query_ids, nodes = np.divmod(
        np.flatnonzero((cosines >= cutoffs) & (cosines > -np.inf)), cosines.shape[1]
    )
    nodes = nodes[np.lexsort((-cosines[query_ids, nodes], query_ids))]
    ranks = ranges(0, np.bincount(query_ids))
    nearest = np.full((len(cosines), count), -1)
    in_top_k = ranks < count
    nearest[query_ids[in_top_k], ranks[in_top_k]] = nodes[in_top_k]
    return nearest


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to it than to the node."""
    candidate_vectors = vectors[candidates]
    rows = np.arange(len(nodes))
    sq_dists = np.maximum(
        2 - 2 * (candidate_vectors @ vectors[nodes, :, None])[:, :, 0], 0
    )
    sq_dists[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    scaled_pair_sq_dists = alpha**2 * (
        2 - 2 * candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    )
    neighbours = np.full((len(nodes), degree), -1)
    for rank in range(degree):
        nearest = sq_dists.argmin(axis=1)
        neighbours[:, rank] = np.where(
            sq_dists[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        sq_dists[
            (scaled_pair_sq_dists[rows, nearest] <= sq_dists)
            | (candidates == neighbours[:, rank, None])
        ] = np.inf
    return neighbours


def spherical_centres(vectors: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Fit up to ``count`` unit-length centres with spherical k-means (Lloyd's algorithm)."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:count]]
    for _ in range(steps):
        cluster_sums = (
            np.eye(len(centres))[(vectors @ centres.T).argmax(axis=1)].T @ vectors
        )
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        centres = np.divide(cluster_sums, norms, out=centres, where=norms > 0)
    return centres
