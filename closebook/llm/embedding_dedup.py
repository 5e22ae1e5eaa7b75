"""Find near-duplicate embeddings using a robust-pruned neighbour graph built on overlapping shards.

A graph is built per shard, and each vector's adjacency lists are merged across its shards. Every vector is then
queried from the medoids of each of its shards. Cross-shard edges are followed in the next pass by routing the query
to the target shard. All such edges of in-range rows are followed, so a large group is covered however it was
partitioned. The most promising edges of the beam are followed too, so an isolated pair need not share a shard. Hits
are verified in double precision, and recall is measured against brute force.

Tasks never emit pairs. Each pair is counted once, in the home shard of the member with the smaller id, and tasks
output only link counts and a spanning forest.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closebook.llm.linking import UnionFind, assign_tiles, split_tile_sides
from closebook.llm.ragged import from_lists, parent_indices, to_lists
from closebook.llm.vector_graph import (
    NeighbourGraph,
    build_neighbours,
    iter_query_blocks,
)
from closebook.llm.vector_shards import assign_overlapping_shards, unit_vectors
from closebook.operators.graphs import connected_components
from closebook.operators.skew import lookup_join, get_shuffle_partitions
from closebook.scratch import materialize

# The search runs in single precision, so candidates within this margin of the threshold also go to verification.
_SEARCH_MARGIN = 1e-4
_SEARCH_RESULT_SCHEMA = (
    "point long, links long, root long, onward array<struct<shard: long, entry: long>>"
)


@dataclass(frozen=True)
class GraphIndex:
    """Graph build and search parameters. Lower values are faster but may reduce recall.

    ``crossings`` is the number of additional shards a beam search probes even without an in-range hit.
    """

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    crossings: int = 1

    def widened(self) -> "GraphIndex":
        return replace(
            self,
            shard_size=2 * self.shard_size,
            overlap=self.overlap + 2,
            beam=2 * self.beam,
        )


def find_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float,
    index: GraphIndex = GraphIndex(),
    audit_every: int = 50,
    min_recall: float = 0.9,
    max_attempts: int = 3,
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id``, a ``kept`` flag and the run's ``recall``.

    Two ``embedding`` values with the same ``label`` and dimension are linked if their cosine similarity is at least
    ``min_cosine``. Each connected component is identified by its smallest id, and that vector is kept. Vectors whose
    id is divisible by ``audit_every`` are also checked by brute force. If their overall or mean per-vector recall is
    below ``min_recall``, the search is retried with a wider index. After ``max_attempts`` it falls back to an exact
    tiled search, so the target is always met. ``recall`` is the overall recall, or 1 if there are no links to find.

    Rows are never linked if the label is null, or if the vector is null, empty, zero or has a null or non-finite
    element. Rows with a null id are not linked either, and get a null component. Rows are deduplicated by id,
    keeping the greatest. Identical vectors are searched once. Other columns are ignored, and empty input gives
    empty output.
    """
    if not -1 < min_cosine <= 1 or max_attempts < 1:
        raise ValueError(
            "The cosine must be above -1 and at most 1, and there must be an attempt."
        )
    hashed = materialize(_with_content_digest(embeddings))
    points = materialize(_deduplicate_vectors(hashed, audit_every))
    ground_truth = materialize(
        count_exact_links(points.filter("is_audited"), points, min_cosine)
    )
    for _ in range(max_attempts):
        results = search_graph(build_graph(points, index), points, min_cosine, index)
        link_counts = materialize(
            results.groupBy("point").agg(F.sum("links").alias("links"))
        )
        recall, mean_recall = _compute_recall(link_counts, ground_truth)
        if min(recall, mean_recall) >= min_recall:
            break
        index = index.widened()
    else:
        results = materialize(exact_search(points, min_cosine))
        recall = 1.0
        link_counts = results.groupBy("point").agg(F.sum("links").alias("links"))

    components = connected_components(
        results.selectExpr("point AS a", "root AS b")
    ).withColumnRenamed("node", "point")
    groups = points.join(link_counts, "point", "left").join(components, "point", "left")
    groups = groups.selectExpr(
        "content",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, point) AS component",
    )
    return lookup_join(
        hashed.select("vec_id", "content"),
        materialize(groups),
        "content",
        "vec_id",
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("recall"),
    )


def _with_content_digest(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a ``content`` hash of the label and vector, null for rows that cannot be linked."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding_sql = "embedding" if is_float32 else "CAST(embedding AS array<double>)"
    df = embeddings.selectExpr(
        "bigint(vec_id)", f"struct(label, {embedding_sql} AS embedding) AS value"
    )
    deduplicated = (
        df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("value").alias("value"))
    )
    df = deduplicated.union(df.filter("vec_id IS NULL"))
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    can_link = f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    digest_sql = (
        f"if({can_link}, md5(to_json(struct(label, embedding))), NULL) AS content"
    )
    return df.select("vec_id", "value.*").selectExpr("*", digest_sql)


def _deduplicate_vectors(df: DataFrame, audit_every: int) -> DataFrame:
    """Collapse identical vectors into one point, identified by the smallest id."""
    return (
        df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("point"),
            F.count("*").alias("copies"),
            F.bool_or(F.col("vec_id") % audit_every == 0).alias("is_audited"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
            F.first("embedding").alias("vector"),
        )
    )


def build_graph(points: DataFrame, index: GraphIndex) -> DataFrame:
    """Return one row per point and shard, with the point's merged ``neighbours`` and the list of its ``shards``."""

    def build_adjacency_lists(members: pa.Table) -> pa.Table:
        members = members.sort_by("point")
        neighbour_idx = build_neighbours(
            unit_vectors(members), index.degree, index.beam, index.alpha
        )
        neighbours = to_lists(
            members["point"].to_numpy()[neighbour_idx[neighbour_idx >= 0]],
            (neighbour_idx >= 0).sum(axis=1),
        )
        return members.select(["point", "shard"]).append_column(
            "neighbours", neighbours
        )

    members = assign_overlapping_shards(points, index.shard_size, index.overlap)
    adjacency = _repartition_and_group(members, "shard").applyInArrow(
        build_adjacency_lists, "point long, shard long, neighbours array<long>"
    )
    neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    merged = adjacency.groupBy("point").agg(
        neighbours.alias("neighbours"), F.collect_list("shard").alias("shards")
    )
    return materialize(members.join(merged, "point"))


def search_graph(
    graph: DataFrame, points: DataFrame, min_cosine: float, index: GraphIndex
) -> DataFrame:
    """Search the graph and return rows of ``point``, ``links`` and ``root``.

    ``links`` is a partial count of links to other points, including their exact duplicates. ``root`` is a point in
    the same connected component.
    """

    def search_local_queries(shard: pa.Table) -> pa.Table:
        members = shard.sort_by("point")
        return _search_shard(members, members, min_cosine, index.beam, index.crossings)

    def search_routed_queries(tile: pa.Table) -> pa.Table:
        return _search_shard(
            *split_tile_sides(tile, "point"), min_cosine, index.beam, crossings=0
        )

    pass_results = [
        materialize(
            _repartition_and_group(graph, "shard").applyInArrow(
                search_local_queries, _SEARCH_RESULT_SCHEMA
            )
        )
    ]
    visited = graph.select("shard", "point")
    while True:
        unvisited = (
            pass_results[-1]
            .select("point", F.inline("onward"))
            .join(visited, ["shard", "point"], "anti")
        )
        frontier = materialize(
            unvisited.groupBy("shard", "point").agg(F.min("entry").alias("entry"))
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, pass_results).drop("onward")
        routed_queries = frontier.join(
            points.select("point", "vector", "copies"), "point"
        )
        target_shards = graph.join(frontier.select("shard").distinct(), "shard", "semi")
        tiles = _repartition_and_group(
            assign_tiles(
                target_shards, routed_queries, "shard", "point", index.shard_size
            ),
            "tile",
        )
        pass_results.append(
            materialize(
                tiles.applyInArrow(search_routed_queries, _SEARCH_RESULT_SCHEMA)
            )
        )
        visited = visited.union(frontier.drop("entry"))


def _repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` using all shuffle partitions.

    The groups are small but compute-heavy, so coalescing partitions would leave cores idle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key).groupBy(key)


def _build_shard_graph(members: pa.Table) -> NeighbourGraph:
    """Build a graph from the intra-shard edges of the merged adjacency lists. ``members`` must be sorted by point.

    A member's remaining edges all lie in its other shards, so the search follows them by using that member as the
    entry point to those shards.
    """
    ids, (neighbours, degrees) = members["point"].to_numpy(), from_lists(
        members["neighbours"]
    )
    is_local = np.isin(neighbours, ids)
    return NeighbourGraph(
        unit_vectors(members),
        parent_indices(degrees)[is_local],
        np.searchsorted(ids, neighbours[is_local]),
    )


def _build_membership_matrix(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the members' distinct shard ids and a binary member-by-shard membership matrix."""
    flat_shards, counts = from_lists(members["shards"])
    shards, columns = np.unique(flat_shards, return_inverse=True)
    is_member = np.zeros((len(members), len(shards)), np.float32)
    is_member[parent_indices(counts), columns] = 1
    return shards, is_member


def _search_shard(
    members: pa.Table,
    queries: pa.Table,
    min_cosine: float,
    beam_width: int,
    crossings: int,
) -> pa.Table:
    """Search a shard and verify the hits. Return the links it owns and each query's next shards in ``onward``."""
    graph, (shards, is_member) = _build_shard_graph(members), _build_membership_matrix(
        members
    )
    ids = members["point"].to_numpy()
    is_home = members["is_home"].to_numpy()
    vectors = unit_vectors(members)
    query_vectors = unit_vectors(queries)
    is_self_search = queries is members
    search_threshold = min_cosine - _SEARCH_MARGIN
    entry_points = np.searchsorted(
        ids, queries["point" if is_self_search else "entry"].to_numpy()
    )
    links = _LinkAccumulator(members, queries)
    routes = []
    for block in iter_query_blocks(len(queries)):
        query_ids = queries["point"].to_numpy()[block, None]
        cosines = np.where(
            query_ids != ids,
            graph.search(
                query_vectors[block], beam_width, search_threshold, entry_points[block]
            ),
            -np.inf,
        )
        is_hit = cosines >= search_threshold
        candidates = np.flatnonzero(is_hit.any(axis=0))
        is_hit[:, candidates] &= (
            query_vectors[block] @ vectors[candidates].T >= min_cosine
        )
        query_idx, member_idx = np.nonzero(is_hit & is_home & (ids < query_ids))
        links.add(member_idx, block[query_idx])

        is_new_shard = (
            is_member[block] == 0 if is_self_search else ~is_member.all(axis=0)
        )
        should_route = is_new_shard & (
            is_hit[:, candidates] @ is_member[candidates] > 0
        )
        if crossings:
            should_route |= is_home[block, None] & _select_next_shards(
                cosines, is_member, is_new_shard, beam_width, crossings
            )
        query_idx, shard_idx = np.nonzero(should_route)
        routes.append(
            (
                block[query_idx],
                shards[shard_idx],
                ids[_select_entry_points(cosines, is_member, query_idx, shard_idx)],
            )
        )
    return links.table(*map(np.concatenate, zip(*routes)))


def _select_next_shards(
    cosines: np.ndarray,
    is_member: np.ndarray,
    is_new_shard: np.ndarray,
    beam_width: int,
    max_shards: int,
) -> np.ndarray:
    """Return a mask of each query's top ``max_shards`` new shards, ranked by how many final-beam rows they contain."""
    beam_cutoffs = np.sort(cosines, axis=1)[:, -beam_width:][:, :1]
    votes = ((cosines >= beam_cutoffs) & (cosines > -np.inf)) @ is_member * is_new_shard
    return (votes > 0) & (
        np.argsort(np.argsort(-votes, axis=1, kind="stable"), axis=1) < max_shards
    )


def _select_entry_points(
    cosines: np.ndarray,
    is_member: np.ndarray,
    query_idx: np.ndarray,
    shard_idx: np.ndarray,
) -> np.ndarray:
    """For each (query, shard) pair, return the nearest visited row that also belongs to that shard."""
    entry_points = np.zeros(len(query_idx), np.int64)
    for block in iter_query_blocks(len(query_idx)):
        entry_points[block] = np.where(
            is_member.T[shard_idx[block]], cosines[query_idx[block]], -np.inf
        ).argmax(axis=1)
    return entry_points


class _LinkAccumulator:
    """Accumulates the links between a task's members and queries as per-point counts and a spanning forest."""

    def __init__(self, members: pa.Table, queries: pa.Table):
        all_points = pa.concat_tables([members, queries])
        self._first_query = len(members)
        self._copies = all_points["copies"].to_numpy()
        self._forest = UnionFind(all_points["point"].to_numpy())
        self._counts = np.zeros(len(self._forest.nodes), np.int64)

    def add(self, member_idx: np.ndarray, query_idx: np.ndarray) -> None:
        query_idx = query_idx + self._first_query
        np.add.at(
            self._counts, self._forest.node_of_row[query_idx], self._copies[member_idx]
        )
        np.add.at(
            self._counts, self._forest.node_of_row[member_idx], self._copies[query_idx]
        )
        self._forest.link(query_idx, member_idx)

    def table(
        self, query_idx: np.ndarray, shard_ids: np.ndarray, entry_ids: np.ndarray
    ) -> pa.Table:
        """Return the points that have links or are routed to another shard.

        The arguments are parallel arrays of query, target shard and entry point, sorted by ascending ``query_idx``.
        """
        forest = self._forest
        routes = pa.StructArray.from_arrays([shard_ids, entry_ids], ["shard", "entry"])
        route_counts = np.bincount(
            forest.node_of_row[query_idx + self._first_query],
            minlength=len(forest.nodes),
        )
        columns = {
            "point": forest.nodes,
            "links": self._counts,
            "root": forest.roots,
            "onward": to_lists(routes, route_counts),
        }
        return pa.table(columns).filter(
            pa.array((self._counts > 0) | (route_counts > 0))
        )


def exact_search(
    points: DataFrame, min_cosine: float, block_rows: int = 2048
) -> DataFrame:
    """Compute the exact equivalent of ``search_graph`` by blockwise all-pairs comparison within each ``space``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        members, queries = split_tile_sides(tile, "point")
        links = _LinkAccumulator(members, queries)
        if len(members) and len(queries):
            has_smaller_id = (
                members["point"].to_numpy()[:, None] < queries["point"].to_numpy()
            )
            links.add(
                *np.nonzero(
                    has_smaller_id
                    & (unit_vectors(members) @ unit_vectors(queries).T >= min_cosine)
                )
            )
        return links.table(*np.zeros((3, 0), np.int64))

    vectors = points.select("space", "point", "vector", "copies")
    tiles = assign_tiles(vectors, vectors, "space", "point", block_rows)
    return (
        tiles.groupBy("tile")
        .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
        .drop("onward")
    )


def count_exact_links(
    queries: DataFrame, points: DataFrame, min_cosine: float, block_rows: int = 2048
) -> DataFrame:
    """Count each query's ``true_links`` to all other points and their exact duplicates by blockwise brute force."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        candidates, tile_queries = split_tile_sides(tile, "point")
        counts = np.zeros(len(tile_queries), np.int64)
        if len(candidates) and len(tile_queries):
            is_not_self = (
                tile_queries["point"].to_numpy()[:, None]
                != candidates["point"].to_numpy()
            )
            is_similar = (
                unit_vectors(tile_queries) @ unit_vectors(candidates).T >= min_cosine
            )
            counts = (is_not_self & is_similar) @ candidates["copies"].to_numpy()
        return pa.table({"point": tile_queries["point"], "true_links": counts})

    columns = "space", "point", "vector", "copies"
    tiles = assign_tiles(
        points.select(*columns), queries.select(*columns), "space", "point", block_rows
    )
    partial_counts = tiles.groupBy("tile").applyInArrow(
        count_tile_links, "point long, true_links long"
    )
    return partial_counts.groupBy("point").agg(F.sum("true_links").alias("true_links"))


def _compute_recall(
    link_counts: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the overall (micro) recall and the mean (macro) recall over points that have true links.

    Every reported link is verified, so recall is a ratio of counts. A group's link count is quadratic in its size,
    so overall recall alone would let one large group mask missed isolated pairs.
    """
    audited = (
        ground_truth.filter("true_links > 0")
        .join(link_counts, "point", "left")
        .fillna(0, "links")
    )
    found_links, true_links, mean_recall = audited.agg(
        F.sum("links"), F.sum("true_links"), F.avg(F.expr("links / true_links"))
    ).first()
    return (found_links / true_links, mean_recall) if true_links else (1.0, 1.0)
