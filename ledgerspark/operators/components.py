"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import join_groups


def smallest_linked(edges: DataFrame) -> DataFrame:
    """For each node of the undirected edges (a, b), both long and not null, the smallest node it can reach.

    Returns node and root, without the roots themselves. Each round links every node's neighbours to the smallest of them,
    first the larger neighbours, then the smaller ones, until all point to the root; the number of rounds grows with
    the logarithm of the longest path. Nodes with very many neighbours are handled by `join_groups`.
    """
    edges = _downward(edges).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both, 2 * state[0]).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _downward(large).checkpoint()
        linked = _with_smallest(large, state[0])
        small = linked.select("a", F.col("least").alias("b")).unionByName(linked.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = _downward(small).checkpoint()


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _with_smallest(edges: DataFrame, total: int) -> DataFrame:
    """Add to each edge the smallest of a and all its neighbours."""
    nodes = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"), F.count("*").alias("degree"))
    return join_groups(edges, nodes, "a", "degree", total, F.xxhash64("b"))
