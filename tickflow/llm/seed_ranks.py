"""Initial ranks for prefix doubling, based on the first few bytes (the seed) of each suffix.

Suffixes are partitioned by the minimizer of their seed, so adjacent suffixes are shuffled as one
piece of text, and seeds are compared byte for byte within each partition. Suffixes whose minimizer
is too frequent for one task are instead exploded into rows and aggregated before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, substring

from tickflow.llm.batches import (
    byte_lengths,
    factorize,
    concat_ranges,
    run_starts,
    slice_by_size,
    rebatch_by_key,
)
from tickflow.llm.bloom import BloomFilter
from tickflow.llm.joins import hot_key_threshold, lookup
from tickflow.llm.minimizers import (
    MIN_GRAM,
    MinimizerRuns,
    flatten_binary,
    find_minimizer_runs,
)
from tickflow.llm.staging import ScratchTables

# Bounds on the skew threshold. A minimizer is skewed if it has more pieces than a task should get.
CROWD_RANGE = (1_000, 100_000)

_PIECE_SCHEMA = "label bigint, doc bigint, start bigint, data binary"
_RUN_SCHEMA = "doc bigint, start bigint, end bigint, rank_doc bigint, shift bigint"

# Batch size for seed comparison, in bytes of piece data.
_PIECE_BYTES = 256 * 1024


def compute_seed_ranks(
    regions: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    """Return rank runs, as defined in ``prefix_doubling``, for repeated seeds of ``length`` bytes."""
    pieces = regions.mapInArrow(
        partial(_split_into_pieces, length=length), _PIECE_SCHEMA
    )
    skewed_labels = _find_skewed_labels(regions, length, scratch)
    if skewed_labels.isEmpty():
        return _rank_by_piece(pieces, length)
    # False positives are harmless: both paths are exact, and a label's pieces all take the same one.
    flagged = BloomFilter(skewed_labels).probe(pieces, "label", "crowded")
    skewed_ranks = _rank_by_seed(
        scratch.write(flagged.filter("crowded")), length, scratch
    )
    return _rank_by_piece(
        flagged.filter(~col("crowded")).drop("crowded"), length
    ).union(skewed_ranks)


def _label_seeds(texts: pa.Array, length: int) -> MinimizerRuns:
    return find_minimizer_runs(texts, length, max(MIN_GRAM, 3 * length // 8))


def _find_skewed_labels(
    regions: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count labels per batch. Labels that occur only once are totalled under a null label."""
        for batch in batches:
            labels, counts = pc.value_counts(
                _label_seeds(batch["data"], length).labels
            ).flatten()
            is_repeated = pc.greater(counts, 1)
            label_counts = pa.record_batch([labels, counts], ["label", "count"])
            yield label_counts.filter(is_repeated)
            yield pa.record_batch(
                [[None], [is_repeated.false_count]], schema=label_counts.schema
            )

    partial_counts = regions.select("data").mapInArrow(
        count_labels, "label bigint, count bigint"
    )
    counts = scratch.write(
        partial_counts.groupBy("label").agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    threshold = float(
        np.clip(hot_key_threshold(regions.sparkSession, total), *CROWD_RANGE)
    )
    return counts.filter(col("label").isNotNull() & (col("count") > threshold)).select(
        "label"
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["data"])):
            regions = batch[row_slice]
            data, offsets = flatten_binary(regions["data"])
            runs = _label_seeds(regions["data"], length)
            sizes = runs.counts + length - 1
            piece_offsets = np.cumsum(np.append(0, sizes))
            piece_data = data[concat_ranges(offsets[runs.owners] + runs.starts, sizes)]
            buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(piece_data)]
            pieces = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
            yield pa.record_batch(
                {
                    "label": runs.labels,
                    "doc": regions["doc"].take(runs.owners),
                    "start": regions["start"].to_numpy()[runs.owners] + runs.starts,
                    "data": pieces.cast(regions["data"].type),
                }
            )


def _rank_by_piece(pieces: DataFrame, length: int) -> DataFrame:
    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "label", "data", _PIECE_BYTES):
            yield _rank_pieces(
                batch.sort_by([("doc", "ascending"), ("start", "ascending")]), length
            )

    return (
        pieces.repartition("label")
        .sortWithinPartitions("label")
        .mapInArrow(rank_partition, _RUN_SCHEMA)
    )


def _rank_pieces(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Rank seeds. ``pieces`` must be in text order and contain every occurrence of their seeds."""
    data, offsets = flatten_binary(pieces["data"])
    counts = np.diff(offsets) - length + 1
    docs = np.repeat(pieces["doc"].to_numpy(), counts)
    positions = concat_ranges(pieces["start"].to_numpy(), counts)
    seeds = sliding_window_view(data, length)[concat_ranges(offsets[:-1], counts)]
    buffers = [None, pa.py_buffer(seeds)]
    codes = factorize(pa.Array.from_buffers(pa.binary(length), len(seeds), buffers))

    first_idx_by_code = run_starts(np.maximum.accumulate(codes))
    repeated_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    first_idx = first_idx_by_code[codes[repeated_idx]]
    doc = docs[repeated_idx]
    start = positions[repeated_idx]
    rank_doc = docs[first_idx]
    shift = positions[first_idx] - start
    run_idx = run_starts(doc, start - np.arange(len(start)), rank_doc, shift)
    end = start[run_idx] + np.diff(run_idx, append=len(start))
    columns = [doc[run_idx], start[run_idx], end, rank_doc[run_idx], shift[run_idx]]
    return pa.record_batch(columns, ["doc", "start", "end", "rank_doc", "shift"])


def _rank_by_seed(pieces: DataFrame, length: int, scratch: ScratchTables) -> DataFrame:
    offsets = explode(sequence(lit(0), F.length("data") - length))
    suffixes = pieces.withColumn("step", offsets).select(
        "doc",
        (col("start") + col("step")).alias("start"),
        substring("data", col("step") + 1, length).alias("seed"),
    )
    seeds = suffixes.groupBy("seed").agg(
        F.min("doc").alias("rank_doc"),
        F.min(struct("doc", "start"))["start"].alias("rank_start"),
        count("*").alias("count"),
    )
    ranked = lookup(
        suffixes, scratch.write(seeds.filter(col("count") > 1)), "seed", "count"
    )
    shift = (col("rank_start") - col("start")).alias("shift")
    return ranked.select(
        "doc", "start", (col("start") + 1).alias("end"), "rank_doc", shift
    )
