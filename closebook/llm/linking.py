"""Shared helpers for near-duplicate detection: bounded tiles for comparing skewed keys, and redundant edge pruning."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import lookup_join
from closebook.scratch import materialize


def assign_tiles(
    left: DataFrame, right: DataFrame, key: str, salt_col: str, block_size: int
) -> DataFrame:
    """Union two DataFrames so that each left/right row pair with the same ``key`` shares exactly one ``tile``.

    The ``resident`` column is true for left rows. A key with at most ``block_size`` rows on each side forms one tile.
    For larger keys, both sides are hashed on ``salt_col`` into blocks of about that size, with one tile per block pair.
    """
    left = left.withColumn("resident", F.lit(True))
    right = right.withColumn("resident", F.lit(False))
    combined = left.unionByName(right, allowMissingColumns=True)
    block_counts = combined.groupBy(key).agg(
        F.ceil(F.count_if("resident") / block_size).alias("_resident_blocks"),
        F.ceil(F.count_if(~F.col("resident")) / block_size).alias("_visitor_blocks"),
    )
    skewed_keys = materialize(
        block_counts.filter("_resident_blocks > 1 OR _visitor_blocks > 1")
    )
    salted = lookup_join(combined, skewed_keys, key, salt_col, "left").selectExpr(
        *combined.columns,
        f"pmod(xxhash64({salt_col}), greatest(if(resident, _resident_blocks, _visitor_blocks), 1)) AS _own",
        "explode(sequence(0L, greatest(if(resident, _visitor_blocks, _resident_blocks), 1) - 1)) AS _other",
    )
    tile_expr = f"xxhash64({key}, if(resident, _own, _other), if(resident, _other, _own)) AS tile"
    return salted.selectExpr(*combined.columns, tile_expr)


def split_tile_sides(tile: pa.Table, order: str) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its left (``resident``) and right rows, sorted so that task retries are deterministic."""
    tile = tile.sort_by(order)
    return tile.filter(tile["resident"]), tile.filter(pc.invert(tile["resident"]))


class UnionFind:
    """Union-find over the rows of a task. Reduces any number of input edges to one edge per node."""

    def __init__(self, row_nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(row_nodes, return_inverse=True)
        self._parents = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while len(left):
            left = self._parents[left]
            right = self._parents[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents

    @property
    def roots(self) -> np.ndarray:
        """The smallest node in the connected component of each of ``nodes``."""
        return self.nodes[self._parents]
