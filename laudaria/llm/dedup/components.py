"""Connected components: union-find within a task, and star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.llm.support.rows import save
from laudaria.plans.skew import look_up


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair of rows in place. `roots` maps every row to the smallest row in its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, root) for each non-root node; a root is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a
    logarithmic number of rounds in practice. A node's neighbours are only ever aggregated to their
    minimum and joined back, so even a node with a third of all edges is spread across many tasks.
    """
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = save(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = save(_small_star(save(_large_star(edges), "links")), "links")
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = look_up(edges, _min_neighbours(edges, "root"), ["root"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined_df = look_up(edges, _min_neighbours(edges, "node"), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_higher", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_higher").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
