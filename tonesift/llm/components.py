"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, least, lit, when

from tonesift.llm.frames import compute_salt, with_group_total
from tonesift.sources.scratch import Store


def find_component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Map nodes to their component's smallest node, given ``edges`` as ``node, root`` rows with ``root < node``.

    The result has exactly one row per non-root node. Iterations alternate the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and shorten paths geometrically.
    """
    edges = store(edges.distinct())
    while not _has_converged(edges):
        edges = store(_small_star(store(_large_star(edges))).distinct())
    return edges


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a spanning forest, returned as the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root][is_non_root]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "center", "neighbour"
    )
    with_min = with_group_total(
        symmetric_edges,
        "center",
        compute_salt("neighbour"),
        "least",
        F.min("neighbour"),
    )
    larger = with_min.filter(col("neighbour") > col("center"))
    return larger.select(
        col("neighbour").alias("node"), least("center", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root."""
    with_min = with_group_total(
        edges, "node", compute_salt("root"), "least", F.min("root")
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min.select(source_node.alias("node"), col("least").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("has_root")).union(
        edges.select("root", lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (bool_or("has_root") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").count() == 0
