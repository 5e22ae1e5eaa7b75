"""Partition vectors into overlapping shards of bounded size with hierarchical spherical k-means."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.linking import assign_tiles, split_tile_sides
from closebook.llm.ragged import from_lists, to_lists
from closebook.llm.vector_graph import spherical_centres
from closebook.llm.words import hash_pairs
from closebook.operators.skew import lookup_join
from closebook.scratch import materialize

# Approximate sample size for fitting the centres that split a shard. All of the shard's vectors are then assigned.
_SAMPLE_ROWS = 8192
_MAX_CENTRES = 128
# With more centres than this, a point lies near more cluster boundaries, so it gets one extra replica.
_MANY_CENTRES_THRESHOLD = 32
# Centres are stored in single precision, so cosines that differ by less than this are treated as ties.
_TIE_TOLERANCE = 1e-6


def unit_vectors(table: pa.Table) -> np.ndarray:
    """Return the ``vector`` column of a non-empty table as an L2-normalized float64 matrix.

    Vectors are stored and shuffled in their input type, which takes half the bytes for single precision. They are
    scaled by their largest absolute component first to keep the norm from overflowing.
    """
    vectors = from_lists(table["vector"])[0].reshape(len(table), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Shard rows of ``point``, ``space``, ``copies`` and ``vector``, returning one row per point and ``shard``.

    A shard never spans spaces. Each space is split once, and oversized shards are then split recursively with no
    depth limit. At each level, a point's ``is_home`` row is assigned to the nearest centre and replicated to the
    next ``overlap - 1``, so that nearby points on opposite sides of a cluster boundary share a shard.
    """
    if shard_size < 16 * overlap:
        raise ValueError("A shard must hold at least 16 times the overlap.")
    members = points.selectExpr(
        "point",
        "vector",
        "copies",
        "space AS shard",
        "true AS is_home",
        "bigint(NULL) AS parent_size",
    )
    leaf_shards, size_limit = [], 0
    while True:
        shard_sizes = members.groupBy("shard").agg(F.count("*").alias("size"))
        shard_sizes = materialize(shard_sizes.filter(F.col("size") > size_limit))
        if shard_sizes.isEmpty():
            return reduce(DataFrame.union, leaf_shards, members).drop("parent_size")
        joined = lookup_join(members, shard_sizes, "shard", "point", "left")
        if size_limit:
            leaf_shards.append(
                materialize(joined.filter("size IS NULL").select(*members.columns))
            )
        members = materialize(
            _split_shards(joined.filter("size IS NOT NULL"), shard_size, overlap)
        )
        size_limit = shard_size


def _split_shards(members: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    def fit_centres(sample: pa.Table) -> pa.Table:
        count = np.clip(
            3 * overlap * sample["size"][0].as_py() // (2 * shard_size) + 1,
            2 * overlap,
            _MAX_CENTRES,
        )
        [shard] = sample.select(["size", "parent_size"])[:1].to_pylist()
        is_skewed = shard["parent_size"] and shard["size"] > 0.9 * shard["parent_size"]
        find_centres = _dense_cluster_centres if is_skewed else spherical_centres
        centres = find_centres(unit_vectors(sample.sort_by("point")), count)
        vectors = to_lists(centres.ravel(), np.full(len(centres), centres.shape[1]))
        return pa.table(
            {
                "shard": sample["shard"][: len(centres)],
                "point": np.arange(len(centres)),
                "vector": vectors,
            }
        )

    def assign_members(tile: pa.Table) -> pa.Table:
        return _assign_to_centres(*split_tile_sides(tile, "point"), overlap)

    sample = members.filter(F.pmod(F.xxhash64("point", "shard"), "size") < _SAMPLE_ROWS)
    centres = sample.groupBy("shard").applyInArrow(
        fit_centres, "shard long, point long, vector array<double>"
    )
    vector_type = members.schema["vector"].dataType.simpleString()
    tiles = assign_tiles(
        centres.withColumn("vector", F.col("vector").cast(vector_type)),
        members,
        "shard",
        "point",
        _SAMPLE_ROWS,
    )
    return tiles.groupBy("tile").applyInArrow(
        assign_members,
        f"point long, vector {vector_type}, copies long, shard long, is_home boolean, parent_size long",
    )


def _dense_cluster_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit centres for a shard dominated by one dense cluster, using the residual directions around its median."""
    median = np.median(vectors, axis=0)
    median = median / np.linalg.norm(median) if median.any() else vectors[0]
    residuals = vectors - np.outer(vectors @ median, median)
    norms = np.linalg.norm(residuals, axis=1)
    directions = residuals[norms > _TIE_TOLERANCE] / norms[norms > _TIE_TOLERANCE, None]
    return (
        spherical_centres(directions, count)
        if len(directions) >= count
        else np.tile(median, (count, 1))
    )


def _assign_to_centres(centres: pa.Table, members: pa.Table, overlap: int) -> pa.Table:
    """Assign each vector to its nearest centres, using hash-based jitter only to break ties."""
    [shard] = members.select(["shard", "size"])[:1].to_pylist()
    child_shard_ids = hash_pairs(
        np.full(len(centres), shard["shard"]), np.arange(len(centres))
    )
    jitter = hash_pairs(members["point"].to_numpy()[:, None], child_shard_ids) / 2.0**64
    cosines = unit_vectors(members) @ unit_vectors(centres).T + _TIE_TOLERANCE * jitter
    nearest = np.argsort(-cosines, axis=1, kind="stable")[
        :, : overlap + (len(centres) > _MANY_CENTRES_THRESHOLD)
    ]
    is_home = members["is_home"].to_numpy()
    rows, ranks = np.nonzero(is_home[:, None] | (np.arange(nearest.shape[1]) == 0))
    assignments = {
        "shard": child_shard_ids.view(np.int64)[nearest[rows, ranks]],
        "is_home": is_home[rows] & (ranks == 0),
        "parent_size": np.full(len(rows), shard["size"]),
    }
    return pa.table(
        {name: members[name].take(rows) for name in ("point", "vector", "copies")}
        | assignments
    )
