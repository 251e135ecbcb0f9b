"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollcast.llm.scratch import Scratch


def find_connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, given edges as two long columns.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a polylogarithmic
    number of passes even for a chain. A node's neighbours are reduced to their minimum within each task and are
    never collected. The edges in each batch are first replaced by stars, which is often enough to converge.
    """
    edges = edge_list.toDF("node", "root")
    while True:
        edges = scratch.store(
            edges.mapInArrow(_find_local_components, "node long, root long").distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(scratch.store(_large_star(edges)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Rebalancing gives this join side its own shuffle, which Spark needs to split a hub node's skewed partition.
    min_node = F.least(F.min(edges.columns[1]), F.col("node")).alias("least")
    return edges.groupBy("node").agg(min_node).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "node", "root"
    )
    return (
        edges.join(min_neighbours, "root")
        .select("node", F.col("least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    neighbours = (
        edges.join(min_neighbours, "node")
        .filter(F.col("root") != F.col("least"))
        .select("root", "least")
    )
    return min_neighbours.union(neighbours).toDF("node", "root")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        parent = np.arange(len(nodes))
        while np.any(np.not_equal(*(roots := parent[endpoints.reshape(2, -1)]))):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while np.any(parent != (grandparent := parent[parent])):
                parent = grandparent
        leaves = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch({"node": nodes[leaves], "root": nodes[parent[leaves]]})
