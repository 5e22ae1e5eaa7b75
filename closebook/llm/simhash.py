"""SimHash near-duplicate detection using a grid range join on the bit counts of fingerprint segments.

Counting the set bits in each segment maps a fingerprint to a point in a small lattice. Flipping one bit moves the
point by one step, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. A range join on the points thus has no false negatives, and an exact comparison removes false positives.

A single grid over all axes would give each cell too many neighbours to probe. The axes are therefore divided into
groups, and each grid spans some of them. For example, two points within distance four can't be two steps apart in
each of three groups, so they lie in the same or adjacent cells in at least one of the three grids. Larger corpora
use more and finer grids to keep cells small. Every layout finds the same pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.linking import UnionFind, assign_tiles
from closebook.llm.ragged import ranges, runs, slice_by_size, sums
from closebook.operators.graphs import connected_components
from closebook.operators.skew import lookup_join, get_shuffle_partitions
from closebook.scratch import materialize, materialize_with_metrics

_SEED = 42
_PAIR_BATCH_SIZE = 1 << 18
# Cost of shuffling one row, measured in comparisons.
_ROW_COST = 300


def simhash(text: bytes | None, shingle_size: int) -> int:
    """Compute the 64-bit SimHash of UTF-8 text by strict bitwise majority over its word shingles' XXH64 hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


def compute_fingerprint(text: Column, shingle_size: int) -> Column:
    """Compute the ``simhash`` of a text column as a signed long."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (simhash(text.as_py(), shingle_size) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return simhash_udf(text.cast("binary"))


@dataclass(frozen=True)
class SegmentGrids:
    """Range join layout that splits the axes into ``groups``, with one grid per combination of ``spanned`` groups.

    Only ``radius`` affects which fingerprints are linked.
    """

    radius: int
    groups: int
    spanned: int = 1
    segment_bits: int = 2
    tile_side: int = 4096

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8, 16, 32)
            or self.radius < 0
            or not 0 < self.spanned <= self.groups
        ):
            raise ValueError(
                "Segments have 2 to 32 bits, the radius isn't negative, and a grid spans some groups."
            )

    @classmethod
    def for_corpus(cls, radius: int, points: int) -> "SegmentGrids":
        """Choose the lowest-cost layout. At radius 4, this is 3 grids for a few million points and 70 for a billion."""
        finer_layouts = (
            cls(radius, radius + spanned, spanned) for spanned in range(3, 13)
        )
        return min(
            [cls(radius, radius // 2 + 1), *finer_layouts],
            key=lambda layout: layout.cost(points),
        )

    @property
    def reach(self) -> int:
        """Maximum distance between two linked points in the grid where they are closest.

        The worst case occurs when their differences are spread evenly across the groups.
        """
        per_group, remainder = divmod(self.radius, self.groups)
        return per_group * self.spanned + max(
            remainder - (self.groups - self.spanned), 0
        )

    def cost(self, points: int) -> float:
        """Estimate the shuffle and comparison cost per point, assuming random fingerprints."""
        num_axes = 64 / self.segment_bits * self.spanned / self.groups
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        num_probes = math.comb(round(num_axes) + self.reach, self.reach)
        return math.comb(self.groups, self.spanned) * (
            _ROW_COST + num_probes * (_ROW_COST + points * collision_prob**num_axes)
        )

    def counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lattice embedding: one row per fingerprint, with one bit count per segment."""
        return np.bitwise_count(
            fingerprints[:, None] >> self._shifts()
            & np.uint64((1 << self.segment_bits) - 1)
        )

    def unary_counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack the counts in unary into 64-bit words whose Hamming distance equals the points' Manhattan distance."""
        unary_codes = (np.uint64(1) << self.counts(fingerprints)) - np.uint64(1)
        return np.bitwise_or.reduce(unary_codes << self._shifts(), axis=1)

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.segment_bits, dtype=np.uint64)

    def grids(self) -> list[np.ndarray]:
        """Return the axis indices of each grid."""
        groups = np.array_split(np.arange(64 // self.segment_bits), self.groups)
        return [np.concatenate(subset) for subset in combinations(groups, self.spanned)]

    def place(
        self, batches: Iterable[pa.RecordBatch], visiting: bool
    ) -> Iterator[pa.RecordBatch]:
        """Emit each fingerprint with its cell in every grid, plus the neighbouring cells to probe if ``visiting``."""
        grids = self.grids()
        neighbour_offsets = {
            num_axes: _forward_neighbour_offsets(num_axes, self.reach * visiting)
            for num_axes in set(map(len, grids))
        }
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.counts(fingerprints.view(np.uint64)).astype(np.int8)
            for grid_index, axes in enumerate(grids):
                coords = points[:, axes]
                strides = len(grids) * (self.segment_bits + 1) ** np.arange(len(axes))
                cell_ids = coords @ strides + grid_index
                output_batches = []
                for offset in neighbour_offsets[len(axes)]:
                    shifted = coords[:, offset != 0] + offset[offset != 0]
                    in_bounds = ((shifted >= 0) & (shifted <= self.segment_bits)).all(
                        axis=1
                    )
                    cell_batch = pa.record_batch(
                        {
                            "cell": cell_ids + offset @ strides,
                            "fingerprint": fingerprints,
                        }
                    )
                    output_batches.append(cell_batch.filter(in_bounds))
                yield pa.concat_batches(output_batches)

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest of the verified pairs.

        Input must be sorted by tile, with build-side (``resident``) rows first within each tile.
        """
        for table in _rebatch_by_tile(batches):
            forest, is_build_side = (
                UnionFind(table["fingerprint"].to_numpy()),
                table["resident"].to_numpy(),
            )
            fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
            points = self.unary_counts(fingerprints)
            tile_starts, tile_sizes = runs(table["tile"].to_numpy())
            probe_indices = np.flatnonzero(~is_build_side)
            build_starts, build_counts = (
                np.repeat(values, tile_sizes)[probe_indices]
                for values in (tile_starts, sums(is_build_side, tile_sizes))
            )
            for chunk in slice_by_size(build_counts, _PAIR_BATCH_SIZE):
                left = np.repeat(probe_indices[chunk], build_counts[chunk])
                right = ranges(build_starts[chunk], build_counts[chunk])
                in_range = np.bitwise_count(points[left] ^ points[right]) <= self.radius
                left, right = left[in_range], right[in_range]
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= self.radius
                )
                forest.link(left[is_match], right[is_match])
            yield pa.record_batch({"a": forest.nodes, "b": forest.roots}).filter(
                forest.nodes != forest.roots
            )


def _forward_neighbour_offsets(num_axes: int, max_distance: int) -> list[np.ndarray]:
    """Return the offsets within Manhattan distance ``max_distance``. By symmetry, one per opposite pair is enough."""
    offsets = [()]
    for _ in range(num_axes):
        extended = (
            (*offset, step)
            for offset in offsets
            for step in range(-max_distance, max_distance + 1)
        )
        offsets = [
            offset for offset in extended if sum(map(abs, offset)) <= max_distance
        ]
    return [
        np.array(offset, np.int64) for offset in offsets if offset >= (0,) * num_axes
    ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def link_fingerprints(fingerprints: DataFrame, grids: SegmentGrids) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within the radius.
    """
    repartitioned = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints.sparkSession)
    )
    build_side = repartitioned.mapInArrow(
        partial(grids.place, visiting=False), "cell long, fingerprint long"
    )
    probe_side = repartitioned.mapInArrow(
        partial(grids.place, visiting=True), "cell long, fingerprint long"
    )
    tiles = assign_tiles(
        build_side, probe_side, "cell", "fingerprint", grids.tile_side
    ).drop("cell")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", F.desc("resident")
    )
    return sorted_tiles.mapInArrow(grids.link, "a long, b long")


def find_simhash_groups(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search, so each exact
    duplicate costs only one row.

    Texts are hashed without truncation. Null and blank texts have fingerprint zero and are linked normally.
    Rows with a null id are also linked, and ``component_id`` is null only if every id in the component is null.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    fingerprint = compute_fingerprint(F.col("text"), shingle_size).alias("fingerprint")
    hashed = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    distinct_fingerprints = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints, metrics = materialize_with_metrics(
        distinct_fingerprints, points="count(*)"
    )
    grids = SegmentGrids.for_corpus(max_distance, metrics["points"])
    components = connected_components(
        link_fingerprints(distinct_fingerprints, grids)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct_fingerprints.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = materialize(
        lookup_join(members, component_ids, "component", "fingerprint").select(
            "fingerprint", "component_id"
        )
    )
    return lookup_join(hashed, component_lookup, "fingerprint", "doc_id").select(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_simhash_groups``, preserving all columns.

    Duplicate rows are kept once. If different texts tie for the smallest id, or all have null ids, one row is kept
    per text.
    """
    groups = find_simhash_groups(docs, shingle_size, max_distance)
    keep_flags = groups.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.expr("bool_and(doc_id <=> component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        keep_flags.filter("NOT stays OR rows > 1"), repeated="count_if(stays)"
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed.join(duplicate_keys, "key", "anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            keyed.join(duplicate_keys.filter("stays"), "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")
