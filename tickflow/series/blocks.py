"""Window functions over series that are partitioned into blocks.

``with_lookback`` and ``with_previous_rows`` copy the preceding rows that a block's frames need into
that block as overlap rows. Apply window functions over ``block_window``, then call
``drop_overlap_rows``. ``with_running_aggregates`` and ``with_trailing_aggregates`` are standalone
operators for frames too long to handle with overlap alone.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    reverse,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tickflow.functions.clock import DAY, floor_time, duration_micros, shift
from tickflow.functions.numbers import ColumnOrName, as_column, floor_to_multiple

BLOCK_COL = "_block"
IS_OVERLAP_COL = "_borrowed"

# An aggregate function (F.sum, F.min or F.max) and its input. Partial aggregates of these three
# can be merged by applying the same function again.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}

_SPANS_PER_BLOCK = 16

# ``with_trailing_aggregates`` duplicates its rows and sorts them twice, using up to 1 KB per row.
ROWS_PER_TASK = 200_000


def block_window(key: str, order_col: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by series key and block, including overlap rows."""
    return Window.partitionBy(key, BLOCK_COL).orderBy(order_col)


def drop_overlap_rows(blocked_df: DataFrame) -> DataFrame:
    """Drop the overlap rows, leaving every input row exactly once."""
    return blocked_df.filter(~col(IS_OVERLAP_COL)).drop(IS_OVERLAP_COL)


def with_lookback(
    df: DataFrame, time_col: ColumnOrName, lookback: timedelta, width: timedelta = DAY
) -> DataFrame:
    """Assign rows to time blocks, each overlapping the previous block by ``lookback``."""
    width = max(width, lookback)
    primary_block = floor_time(time_col, width)
    blocks = array_distinct(
        array(primary_block, floor_time(shift(time_col, lookback), width))
    )
    return df.withColumn(BLOCK_COL, explode(blocks)).withColumn(
        IS_OVERLAP_COL, col(BLOCK_COL) != primary_block
    )


def with_previous_rows(
    df: DataFrame, key: str, time_col: str, num_rows: int, width: timedelta = DAY
) -> DataFrame:
    """Assign rows to time blocks, with the preceding ``num_rows`` rows of any age as overlap.

    Only the last ``num_rows`` rows of each block are sent to a single task per series. Spark
    selects them before the shuffle. Timestamps must be unique within a series.
    """
    blocked_df = df.withColumn(BLOCK_COL, floor_time(time_col, width))
    record = struct(
        time_col, *(name for name in df.columns if name not in (key, time_col))
    )
    block_tails = (
        blocked_df.withColumn(
            "_age", row_number().over(block_window(key, desc(time_col)))
        )
        .filter(col("_age") <= num_rows)
        .groupBy(key, BLOCK_COL)
        .agg(sort_array(collect_list(record)).alias("_tail"))
    )
    # Every block has at least one row, so looking back `num_rows` blocks is sufficient.
    prior_blocks_window = (
        Window.partitionBy(key).orderBy(BLOCK_COL).rowsBetween(-num_rows, -1)
    )
    newest_first = reverse(flatten(collect_list("_tail").over(prior_blocks_window)))
    overlap_rows = block_tails.withColumn(
        "_lent", F.slice(newest_first, 1, num_rows)
    ).select(key, BLOCK_COL, inline("_lent"), lit(True).alias(IS_OVERLAP_COL))
    return blocked_df.withColumn(IS_OVERLAP_COL, lit(False)).unionByName(overlap_rows)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_exprs: Sequence[Column],
    measures: Mapping[str, Measure],
    include_current: bool = True,
) -> DataFrame:
    """Add cumulative aggregates from the start of each series up to each row.

    ``order_col`` must be non-null and unique within a series. ``block_exprs`` must be
    non-decreasing in ``order_col`` and listed from finest to coarsest. Each block receives a
    carry-in row with the total of all preceding blocks. Those totals are computed recursively as a
    running aggregate over one row per block, partitioned by the next coarser expression.
    """
    return with_running_aggregates_in_blocks(
        df, keys, order_col, block_exprs, measures, include_current
    ).drop(BLOCK_COL)


def with_running_aggregates_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_exprs: Sequence[Column],
    measures: Mapping[str, Measure],
    include_current: bool = True,
) -> DataFrame:
    """Like ``with_running_aggregates``, but keep the blocks so windows over them need no shuffle."""
    values_df = df.withColumns(
        {name: as_column(value) for name, (_, value) in measures.items()}
    )
    frame = (Window.unboundedPreceding, 0 if include_current else -1)

    def accumulate(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols).orderBy(order_col).rowsBetween(*frame)
        )
        aggregates = {
            name: agg_fn(name).over(running_window)
            for name, (agg_fn, _) in measures.items()
        }
        return input_df.withColumns(aggregates)

    if not block_exprs:
        return accumulate(values_df, *keys)

    blocked_df = values_df.withColumn(BLOCK_COL, block_exprs[0])
    block_totals = blocked_df.groupBy(*keys, BLOCK_COL).agg(
        F.min(order_col).alias(order_col),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
    )
    merge_measures = {name: (agg_fn, name) for name, (agg_fn, _) in measures.items()}
    prior_totals = with_running_aggregates(
        block_totals.drop(BLOCK_COL),
        keys,
        order_col,
        block_exprs[1:],
        merge_measures,
        include_current=False,
    )
    # The carry-in row has a null order value, so it sorts first in its block.
    carry_in_rows = prior_totals.select(
        *keys, block_exprs[0].alias(BLOCK_COL), *measures
    )
    combined_df = blocked_df.unionByName(carry_in_rows, allowMissingColumns=True)
    return accumulate(combined_df, *keys, BLOCK_COL).filter(col(order_col).isNotNull())


def with_trailing_aggregates(
    df: DataFrame,
    key: str,
    time_col: ColumnOrName,
    span: timedelta,
    measures: Mapping[str, Measure],
    include_current: bool,
    size: int | None = None,
) -> DataFrame:
    """Add aggregates over ``(t - span, t]`` if ``include_current``, else over ``[t - span, t)``.

    Spark recomputes a sliding frame for every row, which is quadratic for long frames. With time
    split into buckets of length ``span``, a frame is a suffix of one bucket plus a prefix of the
    next. Each row therefore gets a copy shifted one span later, and two expanding frames, one
    forward over the originals and one backward over the copies, give the result in linear time.
    Nothing is subtracted, so one huge value cannot degrade the precision of later sums.

    The partition count is based on the row count, because Spark coalesces partitions by compressed
    size, which greatly underestimates the memory needed. This triggers a count unless ``size``
    gives an upper bound on the number of rows.
    """
    min_partitions = math.ceil((df.count() if size is None else size) / ROWS_PER_TASK)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    is_shifted = col("_echo")
    position = unix_micros(time_col) + when(
        is_shifted, duration_micros(span)
    ).otherwise(0)
    # Create the shifted copies after repartitioning to avoid doubling the shuffle size.
    expanded_df = (
        with_lookback(df, time_col, span, _SPANS_PER_BLOCK * span)
        .repartition(num_partitions, key, BLOCK_COL)
        .withColumn("_echo", explode(lit([False, True])))
        .withColumn("_position", position)
        .withColumn("_stretch", floor_to_multiple("_position", duration_micros(span)))
    )
    forward_end, backward_end = (0, -1) if include_current else (-1, 0)
    frame_start = Window.unboundedPreceding
    # Put the bucket first: the leading sort column compares fastest, and a hot key would mostly tie.
    bucket_window = Window.partitionBy("_stretch", key, BLOCK_COL)
    forward_window = bucket_window.orderBy("_position").rangeBetween(
        frame_start, forward_end
    )
    backward_window = bucket_window.orderBy(desc("_position")).rangeBetween(
        frame_start, backward_end
    )
    aggregates = {
        name: _COMBINERS[agg_fn](
            agg_fn(when(~is_shifted, as_column(value))).over(forward_window),
            agg_fn(when(is_shifted, as_column(value))).over(backward_window),
        )
        for name, (agg_fn, value) in measures.items()
    }
    result_df = drop_overlap_rows(
        expanded_df.withColumns(aggregates).filter(~is_shifted)
    )
    return result_df.drop("_echo", "_position", "_stretch", BLOCK_COL)
