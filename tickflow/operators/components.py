"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter. Each task first
collapses its own partition's edges into stars, which reduces the work in later iterations.
"""

import math
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tickflow.session import get_shuffle_partitions
from tickflow.storage.workspace import Workspace, staged

LINKS_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edges to the smallest node in its component.

    The smallest node of a component has no row of its own.
    """
    workspace = Workspace(input_edges.sparkSession, "components")
    with staged(input_edges.select("node", "root"), "links") as staged_edges:
        num_partitions = max(1, math.ceil(staged_edges.count() / LINKS_PER_TASK))
        stars = staged_edges.repartition(num_partitions).mapInArrow(
            _compute_local_stars, staged_edges.schema
        )
        edges = workspace.write(stars, "0")
    for iteration, step in enumerate(cycle((_large_star, _small_star))):
        if _is_star_forest(edges):
            break
        edges = workspace.write(step(edges), str(iteration + 1))
        workspace.remove(workspace.path(str(iteration)))
    return edges


def compute_star_edges(
    nodes: np.ndarray, endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within one task and return the non-root nodes and their roots.

    A root is the smallest node in its component. The two rows of ``endpoints`` define the edges as
    indexes into ``nodes``, which may contain duplicates.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    endpoints = inverse[endpoints]
    roots = np.arange(len(unique_nodes))
    # Merge each edge's larger root into the smaller one, then apply path compression.
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(unique_nodes))
    return unique_nodes[is_leaf], unique_nodes[roots[is_leaf]]


def _compute_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes = np.concatenate([column.to_numpy() for column in edges.columns])
        stars = compute_star_edges(nodes, np.arange(len(nodes)).reshape(2, -1))
        yield pa.record_batch(list(stars), schema=edges.schema)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter(col("node") != col("root")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _salt_edges(edges: DataFrame) -> DataFrame:
    """Salt edges into as many buckets as shuffle partitions to limit skew from hub nodes."""
    num_salts = lit(get_shuffle_partitions(edges.sparkSession))
    return edges.withColumn("salt", pmod(xxhash64("root"), num_salts))


def _min_neighbour(salted_edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and all its neighbours, with one row per node and salt."""
    partial_mins = salted_edges.groupBy("node", "salt").agg(
        F.min("root").alias("least")
    )
    min_node = least(F.min("least").over(Window.partitionBy("node")), "node")
    return partial_mins.withColumn("least", min_node)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _salt_edges(_symmetrize_edges(edges))
    larger_neighbours = neighbours.filter(col("root") > col("node"))
    new_edges = larger_neighbours.join(
        _min_neighbour(neighbours), ["node", "salt"]
    ).select("root", "least")
    return _canonicalize_edges(new_edges.toDF("node", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _salt_edges(edges)
    joined = smaller_neighbours.join(
        _min_neighbour(smaller_neighbours), ["node", "salt"]
    )
    new_edges = joined.select(explode(array("node", "root")), "least")
    return _canonicalize_edges(new_edges.toDF("node", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("neighbours"),
            bool_or(col("root") < col("node")).alias("leaf"),
        )
    )
    return degrees.filter(col("leaf") & (col("neighbours") > 1)).isEmpty()
