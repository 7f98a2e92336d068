"""Range break detection: split a series when its range since the last break reaches a threshold.

Each break depends on the previous one, which would normally require one task per series. However,
the state after a break depends only on that row's level, and a block's first break can only occur
on a row that sets a new high or low for the block. This allows an exact three-step algorithm:

1. For each block, list those few candidate rows and the end state that a break at each produces.
2. Propagate state through the candidate lists of each series to get every block's start state.
3. Scan each block from its start state.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    pandas_udf,
    sort_array,
    struct,
    unix_micros,
)

from tickflow.functions.clock import DAY, floor_time
from tickflow.series.blocks import BLOCK_COL

# The lowest and highest level since the last break.
Range = tuple[float, float]

# A series starts with an infinite range, so its first row is always a break.
_INITIAL_RANGE: Range = (-math.inf, math.inf)


def find_range_breaks(
    df: DataFrame,
    key: str,
    time_col: str,
    level_col: str,
    size: float,
    width: timedelta = DAY,
) -> DataFrame:
    """Return the rows where ``level_col`` is at least ``size`` from a level since the last break.

    Adds ``move``: the rise from the lowest of those levels or, if negative, the drop from the
    highest. The first row of a series is also returned, with an infinite move. ``key`` must be a
    string column, levels must be finite, and timestamps must be unique within a series.
    """
    if size <= 0:
        raise ValueError(f"size must be positive, got {size}")

    @pandas_udf("array<array<double>>")
    def compute_candidates(block_levels: pd.Series) -> pd.Series:
        return block_levels.map(
            lambda levels: _compute_candidate_end_states(levels.tolist(), size)
        )

    def propagate_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, state = None, _INITIAL_RANGE
        for batch in batches:
            start_states = []
            for series_key, candidates in zip(batch[key], batch["_outcomes"]):
                if series_key != current_key:
                    current_key, state = series_key, _INITIAL_RANGE
                start_states.append(list(state))
                state = _resolve_end_state(state, candidates, size)
            yield batch[[key, "_number"]].assign(_entry=start_states)

    @pandas_udf("array<array<double>>")
    def find_breaks(block_levels: pd.Series, start_states: pd.Series) -> pd.Series:
        breaks = (
            _find_block_breaks(levels.tolist(), state, size)
            for levels, state in zip(block_levels, start_states)
        )
        return pd.Series(breaks, dtype=object)

    record = struct(
        time_col, *(name for name in df.columns if name not in (key, time_col))
    )
    blocks = (
        df.groupBy(key, floor_time(time_col, width).alias(BLOCK_COL))
        .agg(sort_array(collect_list(record)).alias("_rows"))
        .select(key, unix_micros(BLOCK_COL).alias("_number"), "_rows")
    )
    levels = col("_rows")[level_col].cast("array<double>")
    start_states = (
        blocks.select(key, "_number", compute_candidates(levels).alias("_outcomes"))
        .repartition(key)
        .sortWithinPartitions(key, "_number")
        .mapInPandas(
            propagate_states, f"{key} string, _number bigint, _entry array<double>"
        )
    )
    range_break = col("_cut")
    return (
        blocks.join(start_states, [key, "_number"], "left")
        .withColumn("_cut", explode(find_breaks.asNondeterministic()(levels, "_entry")))
        .select(
            key,
            get("_rows", range_break[0].cast("int")).alias("_row"),
            range_break[1].alias("move"),
        )
        .select(key, "_row.*", "move")
    )


def _find_next_break(
    levels: list[float], start: int, state: Range, size: float
) -> tuple[int, Range]:
    """Return the first break index from ``start`` (or ``len(levels)``) and the range before it."""
    low, high = state
    for index in range(start, len(levels)):
        level = levels[index]
        if level - low >= size or high - level >= size:
            return index, (low, high)
        low, high = min(low, level), max(high, level)
    return len(levels), (low, high)


def _find_block_breaks(
    levels: list[float], start_state: Range, size: float
) -> list[list[float]]:
    """Return ``[index, move]`` for each break in a block, given its start state."""
    breaks = []
    index, (low, high) = _find_next_break(levels, 0, start_state, size)
    while index < len(levels):
        level = levels[index]
        breaks.append(
            [float(index), level - low if level - low >= size else level - high]
        )
        index, (low, high) = _find_next_break(levels, index + 1, (level, level), size)
    return breaks


def _compute_candidate_end_states(
    levels: list[float], size: float
) -> list[list[float]]:
    """Return ``[level, final low, final high]`` for each row that could be a block's first break."""
    end_state_cache: dict[int, Range] = {}

    def get_end_state(index: int) -> Range:
        # Paths from different first breaks converge quickly, so memoize to visit each break once.
        path, state = [], _INITIAL_RANGE
        while index < len(levels) and index not in end_state_cache:
            path.append(index)
            index, state = _find_next_break(
                levels, index + 1, (levels[index],) * 2, size
            )
        state = end_state_cache.get(index, state)
        end_state_cache.update(dict.fromkeys(path, state))
        return state

    candidates, low, high = [], math.inf, -math.inf
    for index, level in enumerate(levels):
        if level < low or level > high:
            candidates.append([level, *get_end_state(index)])
            low, high = min(low, level), max(high, level)
            if high - low >= size:
                break
    return candidates


def _resolve_end_state(
    start_state: Range, candidates: Sequence[Sequence[float]], size: float
) -> Range:
    """Resolve a block's end state from its start state and candidate first breaks."""
    low, high = start_state
    for level, final_low, final_high in candidates:
        if level - low >= size or high - level >= size:
            return final_low, final_high
        low, high = min(low, level), max(high, level)
    return low, high
