"""Group the shingle sets in hot buckets and encode each as deviations from its group's core.

Near duplicates and pages built from one template share many LSH bands, so banding cannot tell which
pairs are similar. Their deviations can: the shingles that a set adds to or omits from the core. Two
sets differ only in the deviations they do not share, so they meet a Jaccard threshold of ``p``
percent if and only if

    2 * (100 + p) * shared deviations >= excess(a) + excess(b),

where a set's excess is ``(100 + p) * deviations - (100 - p) * shingles``. This holds for any core,
so the sample used to choose the core affects only the running time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickflow.llm.batches import byte_lengths, slice_by_size
from tickflow.llm.joins import lookup
from tickflow.llm.shingles import build_shingle_sets
from tickflow.llm.staging import ScratchTables
from tickflow.llm.tiles import Similarity

# Target number of members sampled to compute a core. The sample can be up to twice this size.
_CORE_SAMPLE_SIZE = 64


class HotBucketGroups(NamedTuple):
    """Materialized tables describing each group (``crowd``) and ``node``."""

    # One row for each hot bucket that the node belongs to.
    members: DataFrame
    # One row per group and node, with the node's ``excess`` and its ``block`` within the group.
    profiles: DataFrame
    # Prefix filter entries: one row per deviation that could be the rarest one the node shares
    # with a similar set. Rows with the same deviation form a ``bucket``.
    marks: DataFrame


def build_hot_bucket_groups(
    members: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    block_load: int,
    scratch: ScratchTables,
) -> HotBucketGroups:
    """Assign each whole bucket to a group, keyed by the highest-load bucket of any member."""
    heaviest_bucket = F.max(struct("bucket_load", "bucket")).over(
        Window.partitionBy("node")
    )
    bucket_groups = (
        members.withColumn("heaviest", heaviest_bucket)
        .groupBy("bucket")
        .agg(count("*").alias("size"), F.max("heaviest")["bucket"].alias("crowd"))
    )
    assigned_members = lookup(members, scratch.write(bucket_groups), "bucket", "size")
    members = scratch.write(
        assigned_members.select("crowd", "bucket", "band", "node", "load")
    )

    nodes = members.select("crowd", "node", "load").distinct()
    group_sizes = nodes.groupBy("crowd").agg(
        count("*").alias("size"), ceil(F.sum("load") / block_load).alias("blocks")
    )
    nodes_with_sizes = lookup(nodes, scratch.write(group_sizes), "crowd", "size")
    shingled = scratch.write(_with_shingles(nodes_with_sizes, sets, similarity.words))
    profiles = scratch.write(_compute_deviation_profiles(shingled, similarity.percent))
    scratch.drop(shingled)
    return HotBucketGroups(
        members,
        profiles,
        scratch.write(_build_prefix_filter(profiles, similarity.percent, scratch)),
    )


def _with_shingles(nodes: DataFrame, sets: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["text"])):
                shingles, sizes = build_shingle_sets(batch["text"][chunk], shingle_size)
                offsets = np.append(0, np.cumsum(sizes))
                shingle_lists = pa.ListArray.from_arrays(
                    offsets, shingles.view(np.int64)
                )
                yield batch[chunk].drop_columns("text").append_column(
                    "shingles", shingle_lists
                )

    texts = nodes.join(sets.select("node", "text"), "node").select(
        *nodes.columns, "text"
    )
    return texts.mapInArrow(
        shingle_batches, f"{nodes.schema.toDDL()}, shingles array<bigint>"
    )


def _compute_core_shingles(shingled: DataFrame) -> DataFrame:
    """Return the shingles found in a majority of a group's sampled members, once per ``block``."""
    stride = greatest(floor(col("size") / _CORE_SAMPLE_SIZE), lit(1))
    sampled = shingled.filter(pmod(xxhash64("crowd", "node"), stride) == 0).select(
        "crowd", "blocks", (col("size") / stride).alias("voters"), explode("shingles")
    )
    majority = (
        sampled.groupBy(*sampled.columns)
        .count()
        .filter(2 * col("count") > col("voters"))
    )
    cores = majority.groupBy("crowd", "blocks").agg(collect_list("col").alias("core"))
    block = explode(sequence(lit(0), col("blocks") - 1))
    return cores.select("crowd", "core", block.alias("block"))


def _compute_deviation_profiles(shingled: DataFrame, percent: int) -> DataFrame:
    with_blocks = shingled.withColumn("block", pmod(xxhash64("node"), col("blocks")))
    core = coalesce("core", array().cast("array<bigint>"))
    deviations = concat(array_except("shingles", core), array_except(core, "shingles"))
    n_deviations, n_shingles = (
        size(name).cast("bigint") for name in ("deviations", "shingles")
    )
    excess = (100 + percent) * n_deviations - (100 - percent) * n_shingles
    return (
        with_blocks.join(_compute_core_shingles(shingled), ["crowd", "block"], "left")
        .withColumn("deviations", deviations)
        .select("crowd", "block", "node", "load", "deviations", excess.alias("excess"))
    )


def _build_prefix_filter(
    profiles: DataFrame, percent: int, scratch: ScratchTables
) -> DataFrame:
    """Build a prefix filter over each set's deviations, ordered by ascending frequency.

    Two sets can share at most their rarest shared deviation and those ranked after it.
    """
    postings = profiles.select("crowd", "node", "load", "excess", explode("deviations"))
    postings = postings.withColumn("bucket", xxhash64("crowd", "col"))
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("size"),
        F.sum("load").alias("bucket_load"),
        F.min("excess").alias("least_excess"),
    )
    shared = lookup(
        postings, scratch.write(bucket_stats.filter(col("size") > 1)), "bucket", "size"
    )

    node_window = Window.partitionBy("crowd", "node")
    ranked = shared.withColumn(
        "place", row_number().over(node_window.orderBy("size", "bucket")) - 1
    )
    bounded = ranked.withColumn(
        "most_shared", count("*").over(node_window) - col("place")
    )
    can_match = 2 * (100 + percent) * col("most_shared") >= col("excess") + col(
        "least_excess"
    )
    return bounded.filter(can_match).select(
        "crowd", "bucket", "bucket_load", "node", "load", "place"
    )
