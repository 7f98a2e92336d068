"""Assignment of LSH bucket members to bounded-size tiles, so skewed buckets cannot overload a task.

An assignment row holds a ``node``, its ``tile``, its currently known connected ``component``, its
``side`` of the tile and the tile's ``band``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from tickflow.llm.bloom import BloomFilter
from tickflow.llm.crowds import HotBucketGroups, build_hot_bucket_groups
from tickflow.llm.joins import lookup
from tickflow.llm.setsketch import REGISTER
from tickflow.llm.staging import ScratchTables
from tickflow.llm.tiles import ANY_BAND, EITHER_SIDE, Similarity

# Buckets are split into blocks of about this load, and a tile holds one or two blocks.
BLOCK_LOAD = 1_000_000

# A node's load is its shingle count plus this overhead, which limits a block to about 200 nodes.
_NODE_LOAD = 5000

_TIE_BITS = 30

# Deviation marks per node used in the first pass. The rest are used if edges are still missing.
_FIRST_MARKS = 4

_MEMBER_COLUMNS = ("bucket", "band", "node", "load")


def bucket_members(
    nodes: DataFrame, similarity: Similarity, scratch: ScratchTables
) -> DataFrame:
    """Return one row per node and LSH band, excluding singleton buckets.

    A bucket's ``leader`` is its smallest set, which has the fewest shingles beyond the shared ones.
    """
    band_bytes = similarity.band_width * REGISTER.itemsize
    band = explode(sequence(lit(0), lit(similarity.bands - 1)))
    band_registers = substring("registers", col("band") * band_bytes + 1, band_bytes)
    banded = nodes.withColumn("band", band).select(
        xxhash64("band", band_registers).alias("bucket"),
        "band",
        "node",
        (col("n_shingles") + _NODE_LOAD).alias("load"),
    )
    rank = shiftleft("load", _TIE_BITS) + pmod(xxhash64("node"), lit(2**_TIE_BITS))
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"),
        min_by("node", rank).alias("leader"),
        F.sum("load").alias("bucket_load"),
    )
    shared_buckets = scratch.write(buckets.filter(col("size") > 1))
    # Most rows are in singleton buckets, so prefilter them to avoid shuffling them again.
    probed = BloomFilter(shared_buckets.select("bucket")).probe(
        banded, "bucket", "possible"
    )
    return lookup(probed.filter("possible"), shared_buckets, "bucket", "size").drop(
        "possible", "size"
    )


def assign_leader_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to a tile with its most frequent leader.

    Large groups are hashed into blocks twice with different salts, so the blocks overlap and
    connect even if the leader is not similar to any of their nodes.
    """
    by_node_and_leader = members.filter(col("node") != col("leader")).groupBy(
        "node", "leader"
    )
    leader_counts = by_node_and_leader.agg(
        count("*").alias("votes"), F.max("bucket_load").alias("bucket_load")
    )
    top_leader = F.max(struct("votes", "leader", "bucket_load")).alias("choice")
    node_leaders = (
        leader_counts.groupBy("node").agg(top_leader).select("node", "choice.*")
    )

    log2_blocks = greatest(ceil(log2(col("bucket_load") / BLOCK_LOAD)), lit(0))
    salted = node_leaders.withColumn(
        "deal", explode(sequence(lit(0), (log2_blocks > 0).cast("int")))
    )
    block = pmod(xxhash64("node", "deal"), F.pow(lit(2), log2_blocks).cast("bigint"))
    assignments = salted.select(
        xxhash64("leader", "deal", block).alias("tile"),
        explode(array("node", "leader")).alias("node"),
    )
    return _with_all_pairs_columns(assignments)


def find_hot_bucket_groups(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    scratch: ScratchTables,
) -> HotBucketGroups | None:
    """Build groups from the buckets larger than one block, or return None if there are none."""
    hot_members = members.filter(col("bucket_load") > BLOCK_LOAD)
    if hot_members.isEmpty():
        return None
    return build_hot_bucket_groups(
        hot_members, shingle_sets, similarity, BLOCK_LOAD, scratch
    )


def assign_hot_group_blocks(
    crowds: HotBucketGroups, scratch: ScratchTables
) -> DataFrame:
    """Assign nodes to tiles with their hot group's anchor and with some that share a deviation.

    The anchor has the lowest ``excess``. Two sets that match without a shared deviation both match
    the anchor too, so any edges these assignments miss can be found through ``marks``.
    """
    anchors = crowds.profiles.groupBy("crowd").agg(
        count("*").alias("size"), F.min(struct("excess", "node")).alias("anchor")
    )
    profiles_with_anchor = lookup(
        crowds.profiles, scratch.write(anchors), "crowd", "size"
    )
    anchor_assignments = profiles_with_anchor.filter(
        col("excess") + col("anchor.excess") <= 0
    ).select(
        xxhash64("crowd", "block").alias("tile"),
        explode(array("node", "anchor.node")).alias("node"),
    )
    block = pmod(xxhash64("node", "bucket"), ceil(col("bucket_load") / BLOCK_LOAD))
    deviation_assignments = crowds.marks.filter(col("place") < _FIRST_MARKS).select(
        xxhash64("bucket", block).alias("tile"), "node"
    )
    return _with_all_pairs_columns(
        anchor_assignments.unionByName(deviation_assignments)
    )


def remaining_seats(
    members: DataFrame,
    crowds: HotBucketGroups | None,
    components: DataFrame,
    scratch: ScratchTables,
) -> DataFrame:
    """Assign members of still-unconnected buckets to tiles covering all remaining candidate pairs.

    Hot buckets are replaced by the minimum-cost cover of their group.
    """
    small_bucket_members = members.filter(col("bucket_load") <= BLOCK_LOAD).select(
        *_MEMBER_COLUMNS
    )
    pending = _unconnected_bucket_members(
        with_component(small_bucket_members, components), scratch
    )
    if crowds:
        cover_members = _min_cost_cover(crowds, components, scratch)
        pending = pending.unionByName(cover_members.select(*pending.columns))

    (block, num_paired_blocks), other_block = _block_assignment(), col("other")
    return pending.withColumn(
        "other", explode(sequence(lit(0), num_paired_blocks - 1))
    ).select(
        xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        "node",
        "component",
        when(block == other_block, EITHER_SIDE)
        .otherwise((block < other_block).cast("int"))
        .alias("side"),
        "band",
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``: its root, or itself if it has none."""
    joined_df = rows.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("root", "node")).drop("root")


def _with_all_pairs_columns(assignments: DataFrame) -> DataFrame:
    return assignments.distinct().withColumns(
        {"component": col("node"), "side": lit(EITHER_SIDE), "band": lit(ANY_BAND)}
    )


def _block_assignment() -> tuple[Column, Column]:
    """Return a member's block in an unconnected bucket and the number of blocks it is paired with.

    A large bucket's largest component gets the last blocks, which need no comparison to each other.
    """
    is_large = col("whole") > BLOCK_LOAD
    largest_load = when(is_large, col("largest.load")).otherwise(0)
    num_largest_blocks, num_other_blocks = (
        ceil(load / BLOCK_LOAD) for load in (largest_load, col("whole") - largest_load)
    )
    in_largest = is_large & (col("component") == col("largest.component"))
    node_hash = xxhash64("node")
    block = when(
        in_largest, num_other_blocks + pmod(node_hash, num_largest_blocks)
    ).otherwise(pmod(node_hash, num_other_blocks))
    return block, when(in_largest, num_other_blocks).otherwise(
        num_other_blocks + num_largest_blocks
    )


def _unconnected_bucket_members(
    members: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket's total load as ``whole``, and its largest component and load as ``largest``.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.sum("load").alias("whole"),
        F.max(struct("load", "component")).alias("largest"),
    )
    unconnected_buckets = scratch.write(
        buckets.filter(col("largest.load") < col("whole"))
    )
    return lookup(members, unconnected_buckets, "bucket", "size").drop("size")


def _covers(crowds: HotBucketGroups) -> list[DataFrame]:
    """Return alternative bucketings of each hot group, each covering all of its missing edges.

    Nodes are bucketed by deviation, by band, or all together. A node absent from ``marks`` has no
    missing edges.
    """
    by_deviation = crowds.marks.withColumn("band", lit(ANY_BAND))
    nodes = by_deviation.select("crowd", "band", "node", "load").distinct()
    by_band = crowds.members.join(
        nodes.select("crowd", "node"), ["crowd", "node"], "semi"
    )
    single_bucket = nodes.withColumn("bucket", xxhash64("crowd"))
    return [
        cover.select("crowd", *_MEMBER_COLUMNS)
        for cover in (by_deviation, by_band, single_bucket)
    ]


def _min_cost_cover(
    crowds: HotBucketGroups, components: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return unconnected bucket members from each hot group's cover with the fewest assignments."""
    covers = [
        cover.withColumn("cover", lit(n)) for n, cover in enumerate(_covers(crowds))
    ]
    members = scratch.write(
        with_component(reduce(DataFrame.unionByName, covers), components)
    )
    pending = _unconnected_bucket_members(members, scratch)

    cover, (_, num_paired_blocks) = col("cover"), _block_assignment()
    costs = array(
        *(
            F.sum(when(cover == n, num_paired_blocks).otherwise(0))
            for n in range(len(covers))
        )
    )
    cheapest = (array_position(costs, array_min(costs)) - 1).alias("cheapest")
    selected_covers = scratch.write(
        pending.groupBy("crowd").agg(count("*").alias("size"), cheapest)
    )
    return lookup(pending, selected_covers, "crowd", "size").filter(
        cover == col("cheapest")
    )
