"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators.joins import join_skewed_keys
from ledgerscore.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``node`` to a smaller ``parent``, return one edge per node to the minimum node in its component.

    Component roots have no output row. Neighbourhoods are only aggregated or used in salted joins, never collected.
    """
    edges = materialize(edges.distinct())
    while True:
        endpoints = edges.selectExpr("node", "parent", "1 AS is_child").unionByName(
            edges.selectExpr("parent AS node", "parent", "0 AS is_child")
        )
        nodes = materialize(
            _aggregate_min_parents(endpoints, F.sum("is_child").alias("n_parents"))
        )
        if nodes.filter("n_parents > 0 AND degree > 1").isEmpty():
            return edges
        edges = _small_star(_large_star(edges, nodes))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory over a single task's edges to reduce shuffle volume."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    parents = nodes.selectExpr("node AS parent", "lowest", "degree")
    joined_df = join_skewed_keys(edges, parents, "parent", "degree", "node")
    return materialize(joined_df.selectExpr("node", "lowest AS parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_skewed_keys(
        edges, _aggregate_min_parents(edges), "node", "degree", "parent"
    )
    return materialize(
        joined_df.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        ).distinct()
    )


def _aggregate_min_parents(edges: DataFrame, *extra_aggs) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("degree"), *extra_aggs
    )
