"""Graph algorithms for paths of any length, with an iteration count that is logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import lookup_join
from closebook.scratch import materialize


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` to pair each ``node`` with every ``ancestor``, itself included, and the distance in ``steps``.

    Each iteration doubles the search depth. Only the shortest distance per pair is kept, so cycles terminate too.
    """
    self_pairs = nodes.selectExpr("node", "node AS ancestor", "0 AS steps")
    parent_pairs = nodes.filter("parent != node").selectExpr(
        "node", "parent AS ancestor", "1 AS steps"
    )
    closure, depth = self_pairs.union(parent_pairs), 1
    while True:
        frontier = closure.filter(F.col("steps") == depth).selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended = frontier.join(closure, "node").selectExpr(
            "start", "ancestor", f"steps + {depth}"
        )
        closure = materialize(
            closure.union(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
        if closure.filter(F.col("steps") == depth).isEmpty():
            return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, label each ``node`` with the minimum node of its ``component``, omitting that root.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until only stars remain. Neither step adds edges or collects a node's neighbours into one row.
    """
    oriented_edges = materialize(_orient_edges(edges, "a", "b"))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _orient_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    oriented_edges = edges.filter(f"{a} != {b}").selectExpr(
        f"greatest({a}, {b}) AS high", f"least({a}, {b}) AS low"
    )
    return oriented_edges.distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    with_min_neighbour = lookup_join(
        edges, min_neighbours, "low", spread_by="high", how="left"
    )
    return with_min_neighbour.selectExpr(
        "high", "coalesce(lowest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    with_min_neighbour = lookup_join(
        edges, _find_min_neighbours(edges), "high", spread_by="low"
    )
    return _orient_edges(with_min_neighbour, "if(low = lowest, high, low)", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("high AS node", "true AS links_down").union(
        edges.selectExpr("low", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("links_down").alias("links_down")
    )
    return degrees.filter("links_down AND degree > 1").isEmpty()
