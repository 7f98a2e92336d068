"""Partition documents into shards balanced by byte size, without splitting any group."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length

from tickflow.llm.corpus import digest, pack_rows, row_key, text_or_empty, unpack_rows
from tickflow.llm.minimax import minimax_cuts
from tickflow.llm.prefix_sums import tie_breaker_id, with_prefix_sums
from tickflow.llm.repeated_rows import join_numbered
from tickflow.llm.staging import ScratchTables, materialize_result

# Per-document overhead in a shard: the size of its id.
RECORD_BYTES = 8


def assign_shards(docs: DataFrame, num_shards: int, group: str = "text") -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a zero-based ``slot`` within that shard.

    Rows with the same value in the ``group`` column stay together. Groups are sorted by hash, which
    also randomizes their order, and split into contiguous ranges that minimize the largest shard.
    The other output columns are ``key``, ``doc_id``, ``size`` and ``text_crc32``.

    Null texts are sized and checksummed as empty, and nulls in ``group`` form one group. Oversized
    groups are not split, and with fewer groups than shards the trailing shards are empty. Within a
    group, rows are ordered by id (nulls first), and duplicate rows each get their own slot.
    Other input columns are ignored, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    metadata_cols = [
        (octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        digest(col(group).cast("string")).alias("group"),
    ]
    with ScratchTables(docs.sparkSession, "sharding") as scratch:
        metadata = scratch.write(
            docs.select(row_key(group).alias("key"), *metadata_cols, tie_breaker_id())
        )
        sums = {"offset": col("size"), "number": lit(1).cast("bigint")}
        numbered = with_prefix_sums(metadata, ["group", "key", "serial"], sums, scratch)
        boundaries = numbered.groupBy("group").agg(
            F.max(col("offset") + col("size")).alias("offset"),
            F.max(col("number") + 1).alias("rows"),
        )
        split_points = minimax_cuts(scratch.write(boundaries.drop("group")), num_shards)
        assignments = _assign_shards_by_range(numbered, [0, *split_points])
        columns = ["key", "key.doc_id", "size", "text_crc32", "shard", "slot"]
        return materialize_result(assignments.select(*columns), "shards")


def with_shards(docs: DataFrame, num_shards: int, group: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot`` from ``assign_shards``, replacing any columns with those names."""
    assignments = assign_shards(docs, num_shards, group)
    first_slots = assignments.groupBy("key").agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    # Rows with the same key have consecutive slots, so offset each from the key's first slot.
    rows = join_numbered(pack_rows(docs, key=row_key(group)), first_slots, assignments)
    return unpack_rows(rows, shard=col("shard"), slot=col("slot") + col("repeat"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks may write one shard. Reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_shards_by_range(numbered: DataFrame, starts: Sequence[int]) -> DataFrame:
    """Bucket rows into shards by ``number``. If shards share a start, the last one gets the rows."""
    shard_by_start = {start: shard for shard, start in enumerate(starts)}
    splits = [-float("inf"), *map(float, shard_by_start), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="number", outputCol="bucket"
    ).transform(numbered)
    range_idx = col("bucket").cast("int") - 1
    shard_start = lit([float(start) for start in shard_by_start])[range_idx].cast(
        "bigint"
    )
    return bucketed.withColumns(
        {
            "shard": lit(list(shard_by_start.values()))[range_idx],
            "slot": col("number") - shard_start,
        }
    )
