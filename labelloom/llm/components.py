"""Connected components: distributed over an edge table, or in memory for a small graph within one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.llm.joins import salted_join
from labelloom.llm.steps import checkpoint_rows


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components in `roots` along the given edges and return the smallest node in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column edge table `pairs`; root is the component minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond",
    until only stars remain. Neither step increases the edge count, and neighbours are min-aggregated, never collected.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    while True:
        edges = checkpoint_rows(edges.filter("node != root").distinct())
        symmetric_edges = edges.union(edges.select("root", "node"))
        stats = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("degree")
        )
        internal_nodes = checkpoint_rows(
            stats.filter("lowest < node AND degree > 1").select(
                F.col("node").alias("root"), "lowest"
            )
        )
        if not internal_nodes.count():
            return edges
        joined_edges = salted_join(
            edges, internal_nodes, "root", "left", spread_by="node"
        )
        large_star_edges = checkpoint_rows(
            joined_edges.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        parents = checkpoint_rows(
            large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        siblings = large_star_edges.join(parents, "node").select("root", "lowest")
        edges = parents.union(siblings).toDF("node", "root")
