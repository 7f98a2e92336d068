"""Rank the suffixes of a corpus to a given depth using distributed prefix doubling.

Two suffixes share their first ``2h`` bytes if and only if their ``h``-byte ranks match at offsets 0
and ``h`` (Manber and Myers, 1993). Each iteration sorts these rank pairs and assigns new ranks.
Suffixes with a unique rank are discarded from later iterations (Dementiev,
Kärkkäinen, Mehnert and Sanders, "Better External Memory Suffix Array Construction", 2008).

A rank is identified by the earliest position that has it. Within a repeated passage, rank and
position therefore increase together, so position-rank pairs are run-length encoded: the row
``(doc, start, end, rank_doc, shift)`` gives each position ``start <= p < end`` of ``doc`` the rank
``(rank_doc, p + shift)``. An iteration processes a few rows per passage rather than one per byte.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tickflow.llm.joins import lookup
from tickflow.llm.seed_ranks import compute_seed_ranks
from tickflow.llm.staging import ScratchTables

# Much shorter seeds repeat by chance, which would fragment the runs into single positions.
SEED_BYTES = 32

# Runs are compared within cells of 2**8 ranks, which bounds the distinct runs compared together.
_CELL_BITS = 8


def rank_suffixes(regions: DataFrame, depth: int, scratch: ScratchTables) -> DataFrame:
    """Return run-length encoded ranks for suffixes whose first ``depth`` bytes occur more than once.

    ``regions`` is a materialized table of ``doc``, ``start`` and ``data``, holding byte ranges that
    are neither overlapping nor adjacent. Each suffix stops at the end of its region.
    """
    prefix_length = min(SEED_BYTES, depth // 2)
    runs = compute_seed_ranks(regions, prefix_length, scratch)
    while True:
        runs = merge_adjacent_spans(runs, ["doc"], ["rank_doc", "shift"])
        if prefix_length == depth:
            return runs
        offset = min(prefix_length, depth - prefix_length)
        runs = _rerank(scratch.write(_rank_pairs(runs, offset)), scratch)
        prefix_length += offset


def merge_adjacent_spans(
    spans: DataFrame, partition_cols: Sequence[str], match_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge consecutive spans that are adjacent or overlapping and have equal ``match_cols``.

    No input span may be contained in another.
    """
    window = Window.partitionBy(*partition_cols).orderBy("start")
    merges_with_prev = lag("end").over(window) >= col("start")
    merges_with_next = lead("start").over(window) <= col("end")
    for name in match_cols:
        merges_with_prev &= lag(name).over(window) == col(name)
        merges_with_next &= lead(name).over(window) == col(name)
    is_first = col("opens")
    is_last = col("closes")
    boundary_spans = spans.withColumns(
        {
            "opens": ~merges_with_prev.eqNullSafe(True),
            "closes": ~merges_with_next.eqNullSafe(True),
        }
    ).filter(is_first | is_last)
    end = when(is_last, col("end")).otherwise(lead("end").over(window))
    return (
        boundary_spans.withColumn("end", end)
        .filter(is_first)
        .select(*partition_cols, "start", "end", *match_cols)
    )


def _rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs of positions ``p`` that have a rank at both ``p`` and ``p + offset``.

    Both ranks increase together, so a run's pairs form an interval (``stretch``) from ``low`` to
    ``high`` in the first rank. Its grouping key (``line``) consists of the two ranks' documents,
    the distance between the ranks and the cell.
    """

    def build_event(distance: int):
        run = struct((col("end") - distance).alias("end"), "rank_doc", "shift")
        start = (col("start") - distance).alias("start")
        return struct(start, lit(distance > 0).alias("is_ahead"), run.alias("run"))

    events = runs.select("doc", inline(array(build_event(0), build_event(offset))))
    running_window = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_runs = {
        name: last(when(col("is_ahead") == is_ahead, col("run")), True).over(
            running_window
        )
        for name, is_ahead in (("own", False), ("ahead", True))
    }
    start, shift = col("start"), col("own.shift")
    has_both_ranks = (col("own.end") > start) & (col("ahead.end") > start)
    paired_runs = events.withColumns(latest_runs).filter(has_both_ranks)

    low = start + shift
    high = least("own.end", "ahead.end") + shift
    cells = sequence(shiftright(low, _CELL_BITS), shiftright(high - 1, _CELL_BITS))
    line_key = struct(
        col("own.rank_doc").alias("own_doc"),
        col("ahead.rank_doc").alias("ahead_doc"),
        (col("ahead.shift") - shift).alias("distance"),
        "cell",
    )
    interval = struct(
        line_key.alias("line"),
        greatest(low, shiftleft("cell", _CELL_BITS)).alias("low"),
        least(high, shiftleft(col("cell") + 1, _CELL_BITS)).alias("high"),
    )
    runs_by_cell = paired_runs.withColumn("cell", explode(cells))
    return runs_by_cell.select("doc", shift, interval.alias("stretch"))


def _rerank(pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign each rank pair its earliest position as its new rank, dropping pairs that occur once.

    Identical intervals are counted first. The distinct intervals of each ``line`` are then split at
    every endpoint, so any two segments are identical or disjoint, and sorting groups the identical
    segments together.
    """
    position = struct("doc", (-col("shift")).alias("back"))
    intervals = pairs.groupBy("stretch.line", "stretch.low", "stretch.high").agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    line_window = Window.partitionBy("line")
    split_points = sort_array(
        array_union(
            *(collect_set(bound).over(line_window) for bound in ("low", "high"))
        )
    )
    points_in_range = F.filter(
        "cuts", lambda point: point.between(col("low"), col("high"))
    )
    with_split_points = intervals.withColumn("cuts", split_points).withColumn(
        "cuts", points_in_range
    )
    endpoints = [
        F.slice("cuts", start_index, size("cuts") - 1) for start_index in (1, 2)
    ]
    bounds = arrays_zip(*endpoints).cast("array<struct<start: bigint, end: bigint>>")
    segments = with_split_points.select(*intervals.columns, inline(bounds))

    segment_window = Window.partitionBy("line", "start")
    ranked = segments.withColumns(
        {
            "earliest": F.min("earliest").over(segment_window),
            "all": F.sum("count").over(segment_window),
        }
    )
    key_cols = ["line", "low", "high"]
    new_ranks = merge_adjacent_spans(
        ranked.filter(col("all") > 1), key_cols, ["earliest", "count"]
    )
    new_ranks = scratch.write(
        new_ranks.withColumn("stretch", struct(*key_cols)).drop(*key_cols)
    )

    shift = col("shift")
    return lookup(pairs, new_ranks, "stretch", "count").select(
        "doc",
        (col("start") - shift).alias("start"),
        (col("end") - shift).alias("end"),
        col("earliest.doc").alias("rank_doc"),
        (shift + col("earliest.back")).alias("shift"),
    )
