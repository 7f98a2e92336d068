"""Cluster near-duplicate documents using SetSketch LSH banding and exact verification.

Identical shingle sets are deduplicated into one node. Nodes that match on a band of registers share
a bucket, and buckets are processed in two passes over tiles of bounded size:

1. Each node is compared with some other nodes assigned to its most frequent bucket leader. In hot
   bucket groups, it is also compared with some nodes that differ from the group's core in the same
   way. This takes linear work and connects most of a near-duplicate cluster of any size.
2. In buckets that still contain several components, each node outside the largest is compared with
   all others. Hot groups are rebucketed first, using the strategy with the fewest tile assignments.
   A candidate pair is skipped only if its nodes are already connected or provably too dissimilar.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from tickflow.llm.batches import byte_lengths, slice_by_size
from tickflow.llm.buckets import (
    bucket_members,
    assign_hot_group_blocks,
    find_hot_bucket_groups,
    assign_leader_blocks,
    remaining_seats,
    with_component,
)
from tickflow.llm.corpus import pack_rows, row_key, unpack_rows
from tickflow.llm.joins import lookup
from tickflow.llm.repeated_rows import join_once
from tickflow.llm.setsketch import build_set_sketches
from tickflow.llm.shingles import build_shingle_sets
from tickflow.llm.staging import ScratchTables, materialize_result
from tickflow.llm.tiles import Similarity, confirm, screen
from tickflow.operators.components import connected_components

# Per-document memory overhead of building a sketch, in equivalent bytes of text.
_SKETCH_BYTES = 4096

_LINK_SCHEMA = "node bigint, root bigint"


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row of ``docs`` to a cluster: its connected component in the similarity graph.

    The output columns are ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's
    minimum id), ``kept`` (whether the row has that id) and ``first`` (the cluster's first row key).

    Null and empty texts have no shingles and form singleton clusters. Texts are compared in full,
    regardless of length. Duplicate rows get the same result, and rows that share an id are each
    clustered by their own text. Null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    with ScratchTables(docs.sparkSession, "near-duplicates") as scratch:
        doc_sketches = scratch.write(_sketch_documents(docs, similarity))
        nodes = scratch.write(_deduplicate_shingle_sets(doc_sketches))
        labelled_nodes = with_component(
            nodes, _find_components(docs, doc_sketches, nodes, similarity, scratch)
        )

        clusters = labelled_nodes.groupBy("component").agg(
            count("*").alias("nodes"),
            F.sum("copies").alias("rows"),
            _min_key().alias("first"),
        )
        duplicate_clusters = scratch.write(clusters.filter(col("rows") > 1))
        canonical_keys = lookup(
            labelled_nodes, duplicate_clusters, "component", "nodes"
        ).select("digest", "copies", "first")
        clustered_docs = lookup(
            doc_sketches, scratch.write(canonical_keys), "digest", "copies", "left"
        )
        canonical_key = coalesce("first", "key")
        result = clustered_docs.select(
            "key",
            "key.doc_id",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            canonical_key["doc_id"].eqNullSafe(col("key.doc_id")).alias("kept"),
            canonical_key.alias("first"),
        )
        return materialize_result(result, "duplicate-classes")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one copy of each ``cluster_near_duplicates`` cluster's first row, with all columns."""
    clusters = cluster_near_duplicates(docs, similarity)
    canonical_keys = (
        clusters.filter(col("key") == col("first")).select("key").distinct()
    )
    return unpack_rows(
        join_once(pack_rows(docs, key=row_key()), canonical_keys, clusters)
    )


def _sketch_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    schema = (
        f"key {texts.dtypes[0][1]}, n_shingles bigint, digest binary, registers binary"
    )
    return texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_size(byte_lengths(batch["text"]) + _SKETCH_BYTES):
            shingles, sizes = build_shingle_sets(
                batch["text"][batch_slice], similarity.words
            )
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            registers = build_set_sketches(shingles, sizes, similarity.registers)
            yield pa.record_batch(
                {
                    "key": batch["key"][batch_slice],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set.tobytes())
                        for shingle_set in shingle_sets
                    ],
                    "registers": [row.tobytes() for row in registers],
                }
            )


def _min_key() -> Column:
    """Return the minimum ``key`` in a group, with null ids sorted last."""
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    non_empty = doc_sketches.filter(col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy("digest", "n_shingles", "registers").agg(
        _min_key().alias("key"), count("*").alias("copies")
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _find_components(
    docs: DataFrame,
    doc_sketches: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to a node with a smaller id."""

    def map_tiles(
        assignments: DataFrame, tile_func: Callable, schema: StructType | str
    ) -> DataFrame:
        partitioned = assignments.repartition("tile").sortWithinPartitions(
            "tile", "node"
        )
        return partitioned.mapInArrow(partial(tile_func, similarity=similarity), schema)

    members = scratch.write(bucket_members(nodes, similarity, scratch))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "semi")
    texts = join_once(
        docs.select(row_key().alias("key"), "text"), candidate_nodes, doc_sketches
    )
    node_data = scratch.write(texts.select("node", "n_shingles", "registers", "text"))

    assignments = assign_leader_blocks(members)
    if hot_groups := find_hot_bucket_groups(members, node_data, similarity, scratch):
        assignments = assignments.unionByName(
            assign_hot_group_blocks(hot_groups, scratch)
        )
    components = connected_components(
        map_tiles(assignments.join(node_data, "node"), confirm, _LINK_SCHEMA)
    )

    assignments = remaining_seats(members, hot_groups, components, scratch)
    tile_sketches = assignments.join(node_data.drop("text"), "node")
    screened = map_tiles(tile_sketches, screen, tile_sketches.schema).select(
        *assignments.columns
    )
    edges = scratch.write(
        map_tiles(screened.join(node_data, "node"), confirm, _LINK_SCHEMA)
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(components.unionByName(edges))
    )
