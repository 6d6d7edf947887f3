"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from baseload.operators.joins import join_lookup
from baseload.sources.scratch import measured


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Roots have no row of their own. Alternates large-star and small-star steps until the graph is a
    star forest (Kiveris et al., 2014), which takes a logarithmic number of iterations. Neighbours
    are never collected into a list, so high-degree nodes are aggregated map-side and split across
    tasks in the joins. Each iteration is materialized to the shared directory.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = measured(edges.distinct())
    while not _is_star_forest(edges):
        edges = measured(_small_star(_large_star(edges)).distinct())
    return edges


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a single task's edges to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_lookup(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    non_min_edges = join_lookup(edges, min_neighbours, "node", "inner").where(
        "root != least"
    )
    return (
        non_min_edges.select("root", "least").union(min_neighbours).toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_greater)"
    )
    degrees = endpoints.groupBy("id").agg(
        expr("bool_or(is_greater) AND count(*) > 1 AS unsettled")
    )
    return degrees.where("unsettled").count() == 0
